import math
import random

import pytest
from matchfold.plans.model import TARGETS, BoosterSettings, held_out_scores, roc_auc

# A few trees are enough to check what goes into the models and comes out; the library default is 200.
SETTINGS = BoosterSettings(trees=6)
RESULT = "competition string, year bigint, team_a string, team_b string, goals_a bigint, goals_b bigint"


def made_up_features(spark, editions=6):
    """Made-up team rows for the test: the team with the best rank wins; the last edition is still to come."""
    pick, rows = random.Random(7), []
    for version in range(2000, 2000 + 4 * editions, 4):
        for competition in ("GC", "XX", "YY", "ZZ"):
            ranks = pick.sample(range(1, 200), 16)
            for i, rank in enumerate(ranks):
                place = sorted(ranks).index(rank)
                labels = [None] * 4 if version == 2000 + 4 * (editions - 1) else [int(place < n) for n in (1, 2, 4, 8)]
                rows.append((competition, version, f"T{i}", pick.choice(["EU", "AF", None]), float(rank), pick.choice([3, 5, None]), 4, 1, 1, 2, *labels))
    names = ["competition", "version", "team", "continent", "fifa_points_pre_tournament", "goals_scored_last_4y", "goals_received_last_4y",
             "wins_last_4y", "draws_last_4y", "losses_last_4y", *TARGETS]
    types = ["string", "bigint", "string", "string", "double", *["bigint"] * 9]
    return spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types)))


def test_held_out_rows_are_scored_in_one_pass(spark, capsys):
    scored, _ = held_out_scores(made_up_features(spark), SETTINGS)
    scored.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1  # not one for each stage and fold


def plain_drift(rows, name):
    def missing(v):
        return v is None or isinstance(v, float) and math.isnan(v)
    sides = [[r[name] for r in rows if (r["winner"] is None) == current] for current in (False, True)]
    shares = [sum(map(missing, side)) / len(side) if side else None for side in sides]
    past, current = [[v for v in side if not missing(v)] for side in sides]
    if not past or not current:
        return (*shares, None)
    values = set(past) | set(current)
    if isinstance(past[0], str):
        return (*shares, sum(abs(past.count(v) / len(past) - current.count(v) / len(current)) for v in values) / 2)
    return (*shares, max(abs(sum(x <= v for x in past) / len(past) - sum(x <= v for x in current) / len(current)) for v in values))


def test_a_fold_without_scores_is_listed(spark):
    scored = spark.createDataFrame([(0, 0.5, 1), (0, 0.1, 0), (1, None, 1), (1, float("nan"), 0)], "fold int, score double, label int")
    assert sorted(map(tuple, roc_auc(scored, ["fold"], "score", "label").collect())) == [(0, 1, 1, 1.0), (1, 0, 0, None)]
