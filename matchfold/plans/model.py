"""Stage classifiers: features, class-balanced folds, exact ROC-AUC, cross-validation and
scoring of the current field.

One boosted-tree classifier per tournament stage label (winner, finalist, semi-finalist,
quarter-finalist) is trained on the labelled team feature rows. The feature matrix is built once and
cached; all classifiers of a job, such as those of every label and fold, are fitted together.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.functions.expressions import null_if_nan
from matchfold.operators.keys import number_rows, number_within_groups, running_total
from matchfold.plans.boosting import ROWS_PER_PARTITION, Booster, chosen_probability, fit_boosters
from matchfold.sources.feeds import Feeds

TARGETS = ["winner", "finalist", "semi_finalist", "quarter_finalist"]
ID_COLUMNS = ["competition", "version", "team"]
CATEGORY_COLUMN = "continent"
CATEGORY_PREFIX = "cont_"
FOLDS = 5
#: Stands for a missing number; no feature is that large.
BEYOND = 1e300


@dataclass(frozen=True)
class BoosterSettings:
    """Boosted-tree settings: 200 trees of depth 3, learning rate 0.05, log loss, seed 42."""

    trees: int = 200
    depth: int = 3
    learning_rate: float = 0.05
    seed: int = 42

    def fit(self, rows: DataFrame, labels: list[Column]) -> list[Booster]:
        """One classifier per label column, fitted on the rows where it is not null."""
        return fit_boosters(rows, labels, self.trees, self.depth, self.learning_rate, self.seed)


# -- categories --------------------------------------------------------------------------

def category_values(df: DataFrame, column: str = CATEGORY_COLUMN) -> list[str]:
    """Distinct non-null values of a category column, in code-point order.

    The vocabulary becomes feature columns, so the distinct values, and only they, reach the driver.
    """
    return sorted(r[0] for r in df.where(F.col(column).isNotNull()).select(column).distinct().collect())


def indicator(column: str, value: str) -> Column:
    """1 when ``column`` equals ``value`` exactly, else 0 (null gives 0)."""
    return F.coalesce((F.col(column) == F.lit(value)).cast("int"), F.lit(0))


def one_hot(df: DataFrame, vocabulary: list[str], column: str = CATEGORY_COLUMN,
            prefix: str = CATEGORY_PREFIX) -> DataFrame:
    """Add one ``<prefix><value>`` 0/1 column per vocabulary value; none is dropped."""
    return df.withColumns({f"{prefix}{v}": indicator(column, v) for v in vocabulary})


def category_flags(df: DataFrame, vocabulary: list[str], column: str = CATEGORY_COLUMN) -> Column:
    """A map from every vocabulary value to the row's 0/1 indicator (empty map for no values)."""
    # One constant array instead of an expression per value keeps the plan short for any vocabulary.
    values = F.from_json(F.lit(json.dumps(vocabulary)), "array<string>")
    return F.map_from_arrays(values, F.transform(values, lambda v: F.coalesce((F.col(column) == v).cast("int"), F.lit(0))))


def continent_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Every feature row with its continent encoded over the continents of the whole table."""
    tf = Feeds(spark, root).team_features
    vocab = category_values(tf)
    return tf.select("version", "competition", "team", category_flags(tf, vocab).alias("continent_flags"))


ONE_HOT_CONTINENTS_SQL = """
WITH v AS (SELECT coalesce(list_sort(list(DISTINCT continent)), []) AS vals FROM team_features
           WHERE continent IS NOT NULL)
SELECT t.version, t.competition, t.team,
       map_from_entries(list_transform(v.vals, lambda x: {'k': x, 'v': CASE WHEN t.continent = x THEN 1 ELSE 0 END}))
         AS continent_flags
FROM team_features t JOIN v ON true
"""


# -- feature matrix ----------------------------------------------------------------------

def numeric_features(df: DataFrame) -> list[str]:
    """Every column except identifiers, labels and the category column."""
    skip = set(ID_COLUMNS) | set(TARGETS) | {CATEGORY_COLUMN}
    return [c for c in df.columns if c not in skip and not c.startswith("__")]


def features_with_gaps(df: DataFrame, columns: list[str]) -> set[str]:
    """The features that some row lacks, found in one pass."""
    row = df.agg(*[F.count_if(null_if_nan(F.col(c).cast("double")).isNull()).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return {c for c, missing in zip(columns, row) if missing}


def encode_features(columns: list[str], gaps: set[str], vocabulary: list[str]) -> Column:
    """The model inputs of a row as one array.

    A feature with gaps enters the model twice, its gaps filled below and above every value, so a tree can send
    missing values to either side of a split.
    """
    encoded = []
    for c in columns:
        value = null_if_nan(F.col(c).cast("double"))
        encoded += [F.coalesce(value, F.lit(fill)) for fill in ((-BEYOND, BEYOND) if c in gaps else (-BEYOND,))]
    return F.array(*encoded, *[indicator(CATEGORY_COLUMN, v).cast("double") for v in vocabulary])


def labels(df: DataFrame) -> DataFrame:
    """Stage labels as 0/1 doubles, a missing label counting as 0."""
    return df.withColumns({f"__y_{t}": F.coalesce(F.col(t), F.lit(0)).cast("int").cast("double") for t in TARGETS})


# -- folds -------------------------------------------------------------------------------

def row_order(df: DataFrame) -> list[str]:
    """Identifiers first, then every other column in table order."""
    return [*ID_COLUMNS, *[c for c in df.columns if c not in ID_COLUMNS]]


def stratified_fold_assignment(rows: DataFrame, targets: list[str] = TARGETS, k: int = FOLDS) -> DataFrame:
    """Long frame (row columns, __row, target, label, fold): unshuffled class-balanced folds.

    Rows are put in a fixed order (identifiers, then the other columns; nulls first). Classes are
    ordered by first appearance. A class of n rows following o rows of earlier classes gives fold
    i as many rows as there are j in [o, o+n) with j mod k = i, taking the class's rows in order
    as contiguous blocks, fold 0 first. All numbering is distributed.
    """
    return assign_folds(number_rows(rows, row_order(rows), "__row", start=0), targets, k)


def assign_folds(numbered: DataFrame, targets: list[str] = TARGETS, k: int = FOLDS) -> DataFrame:
    """Folds of rows already numbered 0..n-1 in row order (column ``__row``); see
    :func:`stratified_fold_assignment`."""
    long = numbered.select("*", F.explode(F.array(*[
        F.struct(F.lit(t).alias("target"), F.coalesce(F.col(t), F.lit(0)).cast("int").alias("label"))
        for t in targets])).alias("__t")).select("*", "__t.target", "__t.label").drop("__t")
    classes = long.groupBy("target", "label").agg(F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    earlier = Window.partitionBy("target").orderBy("__first").rowsBetween(Window.unboundedPreceding, -1)
    # At most a few classes per target, so this window is tiny.
    classes = classes.withColumn("__o", F.coalesce(F.sum("__n").over(earlier), F.lit(0)))
    within = number_within_groups(long, ["target", "label"], ["__row"], "__k")
    # One row per (target, class); Spark broadcasts it when its measured size allows.
    joined = within.join(classes, ["target", "label"])

    def upto(m: Column, i: int) -> Column:  # count of j in [0, m) with j mod k == i
        return F.floor((m + F.lit(k - 1 - i)) / F.lit(k))

    o, n = F.col("__o"), F.col("__n")
    cum = []
    total = F.lit(0)
    for i in range(k):
        total = total + (upto(o + n, i) - upto(o, i))
        cum.append(total)
    fold = F.lit(k - 1)
    for i in reversed(range(k - 1)):
        fold = F.when(F.col("__k") < cum[i], F.lit(i)).otherwise(fold)
    return joined.withColumn("fold", fold.cast("int")).drop("__k", "__o", "__n", "__first")


def labelled_rows(team_features: DataFrame) -> DataFrame:
    return team_features.where(F.col("winner").isNotNull())


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Fold of every labelled feature row for every stage label."""
    rows = labelled_rows(Feeds(spark, root).team_features)
    return stratified_fold_assignment(rows).select("competition", "version", "team", "target", "label", "fold")


# -- ROC-AUC -----------------------------------------------------------------------------

def roc_auc(scored: DataFrame, group: list[str], score: str, label: str) -> DataFrame:
    """Exact ROC-AUC per group: share of (positive, negative) pairs ordered correctly by
    ``score``, ties counting one half. Null when a group lacks positives or negatives; rows without a
    score count as neither, and a group without any score is still listed.

    Rows are first counted per (group, distinct score); the running count of lower-scored
    negatives is then a window over distinct scores only.
    """
    s = null_if_nan(F.col(score).cast("double"))
    per_score = (scored.select(*group, s.alias("__s"), F.col(label).cast("int").alias("__y"))
                 .groupBy(*group, "__s").agg(F.count_if(F.col("__s").isNotNull() & (F.col("__y") == 1)).alias("__pos"),
                                             F.count_if(F.col("__s").isNotNull() & (F.col("__y") == 0)).alias("__neg")))
    # Negatives scored below each distinct score: a distributed prefix sum over (group, score),
    # minus the prefix at the start of the group. A group with very many distinct scores is
    # still spread over many tasks.
    prefixed = running_total(per_score, [*group, "__s"], "__neg", "__neg_before")
    starts = prefixed.groupBy(*group).agg(F.min("__neg_before").alias("__group_start"))
    with_below = (prefixed.join(starts, [prefixed[g].eqNullSafe(starts[g]) for g in group])
                  .select(prefixed["*"], (F.col("__neg_before") - F.col("__group_start")).alias("__neg_below")))
    summed = with_below.groupBy(*group).agg(
        F.sum("__pos").alias("positives"), F.sum("__neg").alias("negatives"),
        F.sum(F.col("__pos") * (F.col("__neg_below") + F.col("__neg") * 0.5)).alias("__u"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__u") / (F.col("positives") * F.col("negatives")))
    return summed.select(*group, F.col("positives").cast("bigint").alias("positives"),
                         F.col("negatives").cast("bigint").alias("negatives"), auc.cast("double").alias("auc"))


def ranking_points_auc(team_features: DataFrame) -> DataFrame:
    """ROC-AUC of pre-tournament ranking points per stage label and fold."""
    folds = stratified_fold_assignment(labelled_rows(team_features))
    return roc_auc(folds, ["target", "fold"], "fifa_points_pre_tournament", "label")


def fold_roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return ranking_points_auc(Feeds(spark, root).team_features)


def summarize_folds(per_fold: DataFrame, k: int = FOLDS) -> DataFrame:
    """Mean fold AUC per target to three decimals (ties to even), or 'skipped' when any of the
    ``k`` folds has no AUC."""
    g = per_fold.groupBy("target").agg(F.count("auc").alias("__ok"), F.avg("auc").alias("__mean"))
    ok = F.col("__ok") == k
    return g.select("target", F.when(ok, F.bround("__mean", 3)).alias("mean_auc"),
                    F.when(ok, "ok").otherwise("skipped").alias("status"))


def mean_fold_auc(spark: SparkSession, root: str) -> DataFrame:
    return summarize_folds(ranking_points_auc(Feeds(spark, root).team_features))


# -- training ----------------------------------------------------------------------------

@dataclass
class FeatureMatrix:
    """Encoded labelled rows (with folds) and the recipe to encode new rows the same way."""

    train: DataFrame
    features: Column

    def encode(self, df: DataFrame) -> DataFrame:
        return df.withColumn("features", self.features)

    def release(self) -> None:
        """Free the cached rows once all models are fitted; encoding new rows still works."""
        self.train.unpersist()


def _partitions_for(df: DataFrame) -> int:
    return max(1, min(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_PARTITION)))


def feature_matrix(team_features: DataFrame, with_folds: bool = True, keep: list[str] | None = None) -> FeatureMatrix:
    """Labelled rows, encoded once and cached, with a fold column per target when asked and the columns ``keep``."""
    rows = labelled_rows(team_features)
    numeric = numeric_features(team_features)
    features = encode_features(numeric, features_with_gaps(rows, numeric), category_values(team_features))
    if with_folds:
        numbered = number_rows(rows, row_order(rows), "__row", start=0)
        folds = assign_folds(numbered.select("__row", *TARGETS)).groupBy("__row").pivot("target", TARGETS).agg(F.first("fold"))
        folds = folds.select("__row", *[F.col(t).alias(f"__fold_{t}") for t in TARGETS])
        base = numbered.join(folds, "__row")
    else:
        base = rows
    kept = [*[f"__y_{t}" for t in TARGETS], *([f"__fold_{t}" for t in TARGETS] if with_folds else []), *(keep or [])]
    train = labels(base).select(features.alias("features"), *kept)
    return FeatureMatrix(train.repartition(_partitions_for(rows)).cache(), features)


def held_out_scores(team_features: DataFrame, settings: BoosterSettings = BoosterSettings(),
                    k: int = FOLDS) -> tuple[DataFrame | None, list[str]]:
    """(target, fold, score, label) of every labelled row, scored by the model fitted on the other folds,
    and the targets that were skipped.

    A target whose held-out parts are not all two-class is skipped (no fits are spent on it); the models of all
    other targets and folds are fitted together. Without any other target there are no scores.
    """
    fm = feature_matrix(team_features)
    class_counts = {}
    for t in TARGETS:
        rows = (fm.train.groupBy(f"__fold_{t}").agg(F.count_if(F.col(f"__y_{t}") == 1).alias("p"),
                                                    F.count_if(F.col(f"__y_{t}") == 0).alias("n")).collect())
        class_counts[t] = {r[0]: (r["p"], r["n"]) for r in rows}
    runnable = [t for t in TARGETS if all(class_counts[t].get(f, (0, 0))[0] > 0 and class_counts[t].get(f, (0, 0))[1] > 0
                                          for f in range(k))]

    parts = [(t, f) for t in runnable for f in range(k)]
    if not parts:
        return None, TARGETS
    models = settings.fit(fm.train, [F.when(F.col(f"__fold_{t}") != f, F.col(f"__y_{t}")) for t, f in parts])
    # Models are in the order of targets and folds, so one pass over the rows finds the model of each target that left a row out.
    held_out = [F.struct(F.lit(t).alias("target"), F.col(f"__fold_{t}").alias("fold"), F.col(f"__y_{t}").alias("label"),
                         (F.col(f"__fold_{t}") + i * k).alias("model")) for i, t in enumerate(runnable)]
    scored = fm.train.select("features", F.inline(F.array(*held_out))).select(
        "target", "fold", chosen_probability(models, "model").alias("score"), "label")
    return scored, [t for t in TARGETS if t not in runnable]


def cross_validate(team_features: DataFrame, settings: BoosterSettings = BoosterSettings(),
                   k: int = FOLDS) -> DataFrame:
    """Five-fold cross-validated ROC-AUC of one booster per stage label, the mean of the held-out parts."""
    scored, left_out = held_out_scores(team_features, settings, k)
    skipped = team_features.sparkSession.createDataFrame([(t, k, None, "skipped") for t in left_out],
                                                         "target string, folds int, mean_auc double, status string")
    if scored is None:
        return skipped
    per_fold = roc_auc(scored, ["target", "fold"], "score", "label")
    ran = summarize_folds(per_fold, k).select("target", F.lit(k).alias("folds"), "mean_auc", "status")
    return ran.unionByName(skipped)


def cross_validate_stage_models(spark: SparkSession, root: str) -> DataFrame:
    return cross_validate(Feeds(spark, root).team_features)


def fit_stage_models(team_features: DataFrame, settings: BoosterSettings = BoosterSettings(), targets: list[str] = TARGETS):
    """(feature recipe, {target: fitted model}) trained together on all labelled rows."""
    fm = feature_matrix(team_features, with_folds=False)
    models = settings.fit(fm.train, [F.col(f"__y_{t}") for t in targets])
    fm.release()
    return fm, dict(zip(targets, models))


def score_rows(rows: DataFrame, fm: FeatureMatrix, models: dict) -> DataFrame:
    """``rows`` with p_<target>: each model's positive-class probability."""
    return fm.encode(rows).withColumns({f"p_{t}": model.probability() for t, model in models.items()})


def score_field(team_features: DataFrame, settings: BoosterSettings = BoosterSettings()) -> DataFrame:
    """Stage probabilities for every scoring row (null winner) of every competition."""
    fm, models = fit_stage_models(team_features, settings)
    scoring = team_features.where(F.col("winner").isNull())
    return score_rows(scoring, fm, models).select("competition", "version", "team",
                                                  *[f"p_{t}" for t in TARGETS])


def score_current_field(spark: SparkSession, root: str) -> DataFrame:
    return score_field(Feeds(spark, root).team_features)


# -- reference SQL -------------------------------------------------------------------------

_FEATURE_ROW_ORDER = ", ".join(f"{c} NULLS FIRST" for c in [
    "competition", "version", "team", "continent", "is_host", "goals_scored_last_4y",
    "goals_received_last_4y", "wins_last_4y", "losses_last_4y", "draws_last_4y", "world_cup_titles_before",
    "squad_total_market_value_eur", "fifa_rank_pre_tournament", "fifa_points_pre_tournament",
    "squad_avg_age", "world_cup_participations_before", "groups_passed_before", "round16_before",
    "quarterfinals_before", "semifinals_before", "finals_before", "winner", "finalist", "semi_finalist",
    "quarter_finalist"])


def _fold_case(k: int = FOLDS) -> str:
    sizes = [f"(floor((o + n + {k - 1 - i}) / {k}) - floor((o + {k - 1 - i}) / {k}))" for i in range(k)]
    cases = " ".join(f"WHEN pos < {' + '.join(sizes[:i + 1])} THEN {i}" for i in range(k - 1))
    return f"CAST(CASE {cases} ELSE {k - 1} END AS INTEGER)"


FOLDS_CTE = f"""r AS (SELECT *, row_number() OVER (ORDER BY {_FEATURE_ROW_ORDER}) - 1 AS rn
      FROM team_features WHERE winner IS NOT NULL),
l AS (SELECT competition, version, team, fifa_points_pre_tournament, rn,
             unnest([{{'target': 'winner', 'label': CAST(coalesce(winner, 0) AS INTEGER)}},
                     {{'target': 'finalist', 'label': CAST(coalesce(finalist, 0) AS INTEGER)}},
                     {{'target': 'semi_finalist', 'label': CAST(coalesce(semi_finalist, 0) AS INTEGER)}},
                     {{'target': 'quarter_finalist', 'label': CAST(coalesce(quarter_finalist, 0) AS INTEGER)}}],
                    recursive := true) FROM r),
c AS (SELECT target, label, count(*) AS n, min(rn) AS first FROM l GROUP BY target, label),
c2 AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY target ORDER BY first
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM c),
w AS (SELECT l.*, row_number() OVER (PARTITION BY l.target, l.label ORDER BY rn) - 1 AS pos, c2.o, c2.n
      FROM l JOIN c2 ON l.target = c2.target AND l.label = c2.label),
folds AS (SELECT competition, version, team, fifa_points_pre_tournament, target, label, {_fold_case()} AS fold FROM w)"""

STRATIFIED_FOLDS_SQL = f"WITH {FOLDS_CTE} SELECT competition, version, team, target, label, fold FROM folds"

FOLD_AUC_CTE = f"""{FOLDS_CTE},
s AS (SELECT target, fold, CASE WHEN NOT isnan(fifa_points_pre_tournament) THEN fifa_points_pre_tournament END AS score,
             label FROM folds),
pairs AS (SELECT p.target, p.fold,
                 sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS u
          FROM s p JOIN s q ON p.target = q.target AND p.fold = q.fold AND p.label = 1 AND q.label = 0
          WHERE p.score IS NOT NULL AND q.score IS NOT NULL GROUP BY p.target, p.fold),
counts AS (SELECT target, fold, count(score) FILTER (WHERE label = 1) AS positives,
                  count(score) FILTER (WHERE label = 0) AS negatives
           FROM s GROUP BY target, fold),
fold_auc AS (SELECT c.target, c.fold, c.positives, c.negatives,
                    CASE WHEN c.positives > 0 AND c.negatives > 0 THEN coalesce(p.u, 0) / (c.positives * c.negatives) END AS auc
             FROM counts c LEFT JOIN pairs p ON c.target = p.target AND c.fold = p.fold)"""

FOLD_ROC_AUC_SQL = f"WITH {FOLD_AUC_CTE} SELECT target, fold, positives, negatives, auc FROM fold_auc"

MEAN_FOLD_AUC_SQL = f"""WITH {FOLD_AUC_CTE}
SELECT target, CASE WHEN count(auc) = {FOLDS} THEN round_even(avg(auc), 3) END AS mean_auc,
       CASE WHEN count(auc) = {FOLDS} THEN 'ok' ELSE 'skipped' END AS status
FROM fold_auc GROUP BY target"""
