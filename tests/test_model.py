import itertools
import random

from pyspark.sql import functions as F

from matchfold.plans.model import (BoosterSettings, category_flags, category_values, roc_auc,
                                   score_rows, stratified_fold_assignment, summarize_folds, fit_stage_models)


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_roc_auc_matches_pair_counting_with_ties(spark):
    rng = random.Random(7)
    rows = [(g, float(rng.randint(0, 6)), rng.randint(0, 1)) for g in range(4) for _ in range(40)]
    rows += [(9, 1.0, 1), (9, 2.0, 1)]  # one-class group
    rows += [(3, None, 1)]  # missing score is left out
    df = spark.createDataFrame(rows, "g int, s double, y int")
    got = {r.g: r for r in roc_auc(df, ["g"], "s", "y").collect()}
    for g in range(4):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g and s is not None])
        assert abs(got[g].auc - want) < 1e-12
    assert got[9].auc is None and got[9].positives == 2 and got[9].negatives == 0


def test_summary_marks_missing_folds_skipped(spark):
    per_fold = spark.createDataFrame(
        [("a", f, 0.5 + f / 100) for f in range(5)] + [("b", f, None if f == 2 else 0.7) for f in range(5)],
        "target string, fold int, auc double")
    got = {r.target: (r.mean_auc, r.status) for r in summarize_folds(per_fold).collect()}
    assert got["a"] == (0.52, "ok")
    assert got["b"] == (None, "skipped")


def _feature_rows(spark, n=60, seed=3):
    """Made-up labelled team rows for the test: low ranks tend to win."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rank = rng.randint(1, 150)
        won = 1 if rank <= 12 and rng.random() < 0.8 else 0
        cont = rng.choice(["Europe", "Asia", None, "Africa "])
        rows.append((2000 + i % 6, "GC", f"T{i:03d}", cont, rank, float(2000 - rank * 10), won, won,
                     won or int(rank < 30), won or int(rank < 50)))
    return spark.createDataFrame(rows, "version long, competition string, team string, continent string, "
                                       "fifa_rank_pre_tournament long, fifa_points_pre_tournament double, "
                                       "winner long, finalist long, semi_finalist long, quarter_finalist long")


def test_folds_are_class_balanced_and_cover_every_row(spark):
    df = _feature_rows(spark)
    folds = stratified_fold_assignment(df, ["winner"]).collect()
    assert len(folds) == df.count()
    per_class = {}
    for r in folds:
        per_class.setdefault(r.label, []).append(r.fold)
    for label, fs in per_class.items():
        counts = [fs.count(i) for i in range(5)]
        assert max(counts) - min(counts) <= 1, (label, counts)


def test_folds_follow_row_order_in_contiguous_blocks(spark):
    # Ten rows of one class in row order: folds 0,0,1,1,2,2,3,3,4,4.
    rows = [(2000 + i, "GC", f"T{i}", 0) for i in range(10)]
    df = spark.createDataFrame(rows, "version long, competition string, team string, winner long")
    got = sorted((r.version, r.fold) for r in stratified_fold_assignment(df, ["winner"]).collect())
    assert [f for _, f in got] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_category_flags_share_one_vocabulary(spark):
    df = _feature_rows(spark)
    vocab = category_values(df)
    assert vocab == sorted(vocab) and None not in vocab
    rows = df.select("continent", category_flags(df, vocab).alias("m")).collect()
    for r in rows:
        assert set(r.m) == set(vocab)
        assert sum(r.m.values()) == (0 if r.continent is None else 1)


def test_boosters_learn_a_planted_signal(spark):
    df = _feature_rows(spark, n=120)
    # A few trees are enough to check the plumbing; the library default is 200.
    fm, models = fit_stage_models(df, BoosterSettings(trees=8))
    scored = score_rows(df.withColumn("winner", F.lit(None).cast("long")), fm, models)
    means = scored.groupBy((F.col("fifa_rank_pre_tournament") <= 10).alias("top")).agg(F.avg("p_winner").alias("p"))
    got = {r.top: r.p for r in means.collect()}
    assert got[True] > got[False]
    for r in scored.select("p_winner", "p_finalist", "p_semi_finalist", "p_quarter_finalist").collect():
        assert all(0.0 <= v <= 1.0 for v in r)


def test_one_hot_columns_keep_every_value(spark):
    from matchfold.plans.model import one_hot
    df = spark.createDataFrame([("Europe",), ("Asia",), (None,), ("Europe ",)], "continent string")
    vocab = category_values(df)
    out = one_hot(df, vocab).collect()
    assert [c for c in one_hot(df, vocab).columns if c.startswith("cont_")] == [f"cont_{v}" for v in vocab]
    for r in out:
        flags = [r[f"cont_{v}"] for v in vocab]
        assert sum(flags) == (0 if r.continent is None else 1)


def test_any_number_of_categories(spark):
    df = spark.range(10_001).selectExpr("concat('c', id) AS continent")
    vocabulary = category_values(df)
    flags = df.where("continent = 'c7'").select(category_flags(df, vocabulary).alias("flags")).first().flags
    assert len(flags) == 10_001 and [k for k, v in flags.items() if v] == ["c7"]
