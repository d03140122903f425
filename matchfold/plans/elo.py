"""Elo ratings of national teams, updated match by match through the results history.

Each competition is its own rating pool: a team enters every competition at the starting
rating and its rating there moves only with that competition's results. Ratings depend on
every earlier match of the pool, so one pool is rated in one task (grouped-map pandas function,
one small loop per match); pools are independent and spread over the cluster. The matches are
cleaned, canonicalized and ordered by Spark beforehand.

Update rule (World Football Elo style): expected score E = 1 / (1 + 10^((R_opp - R) / 400)),
result W = 1 / 0.5 / 0 for win / draw / loss, new rating R + K * G * (W - E) with goal-difference
factor G = 1 for a margin of 0 or 1, 1.5 for 2, and (11 + margin) / 8 beyond.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.functions.expressions import strict_iso_date
from matchfold.operators.keys import number_rows
from matchfold.plans.reports import scored_matches
from matchfold.sources.feeds import Feeds

START_RATING = 1500.0
K_FACTOR = 40.0

RATING_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()), T.StructField("match_order", T.LongType()),
    T.StructField("year", T.LongType()), T.StructField("match_date", T.DateType()),
    T.StructField("stage", T.StringType()), T.StructField("team", T.StringType()),
    T.StructField("opponent", T.StringType()), T.StructField("goals_for", T.LongType()),
    T.StructField("goals_against", T.LongType()), T.StructField("rating_before", T.DoubleType()),
    T.StructField("rating_after", T.DoubleType()),
])


def goal_factor(margin: int) -> float:
    """Weight of a result by its goal difference."""
    if margin <= 1:
        return 1.0
    if margin == 2:
        return 1.5
    return (11.0 + margin) / 8.0


def _rate_pool(pdf: pd.DataFrame, start: float, k: float) -> pd.DataFrame:
    pdf = pdf.sort_values("match_order", kind="stable")
    ratings: dict[str, float] = {}
    rows = []
    for m in pdf.itertuples(index=False):
        r1 = ratings.get(m.c1, start)
        r2 = ratings.get(m.c2, start)
        e1 = 1.0 / (1.0 + 10.0 ** ((r2 - r1) / 400.0))
        w1 = 1.0 if m.score1 > m.score2 else 0.5 if m.score1 == m.score2 else 0.0
        delta = k * goal_factor(abs(int(m.score1) - int(m.score2))) * (w1 - e1)
        n1, n2 = r1 + delta, r2 - delta
        ratings[m.c1], ratings[m.c2] = n1, n2
        base = (m.competition, m.match_order, m.year, m.match_date, m.stage)
        rows.append((*base, m.c1, m.c2, m.score1, m.score2, r1, n1))
        rows.append((*base, m.c2, m.c1, m.score2, m.score1, r2, n2))
    return pd.DataFrame(rows, columns=[f.name for f in RATING_SCHEMA.fields])


def elo_ratings(match_results: DataFrame, aliases: DataFrame, start: float = START_RATING,
                k: float = K_FACTOR) -> DataFrame:
    """One row per team and match: ratings before and after the match, per competition pool.

    Matches are distinct result rows with both scores and two different canonical teams,
    ordered by year, parsed date (missing dates last within their year), stage and teams.
    """
    games = (scored_matches(match_results, aliases).where(F.col("c1") != F.col("c2"))
             .withColumn("match_date", strict_iso_date("date")))
    order = [F.col("year"), F.col("match_date").asc_nulls_last(), F.col("stage"), F.col("c1"), F.col("c2"),
             F.col("score1"), F.col("score2"), F.col("venue").asc_nulls_first(), F.col("notes").asc_nulls_first()]
    numbered = number_rows(games, ["competition", *order], "match_order")
    slim = numbered.select("competition", "match_order", "year", "match_date", "stage", "c1", "c2",
                           "score1", "score2")
    return slim.groupBy("competition").applyInPandas(lambda pdf: _rate_pool(pdf, start, k), RATING_SCHEMA)


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return elo_ratings(f.match_results, f.team_aliases)


def current_ratings(ratings: DataFrame) -> DataFrame:
    """(competition, team, rating): each team's rating after its last rated match in a pool."""
    return ratings.groupBy("competition", "team").agg(
        F.max_by("rating_after", "match_order").alias("rating"))


def kickoff_ratings(fixtures: DataFrame, ratings: DataFrame, aliases: DataFrame,
                    start: float = START_RATING) -> DataFrame:
    """Scheduled group matches with both sides' current rating in the competition's pool (the
    starting rating for a team without rated matches) and the first side's expected score."""
    from matchfold.operators.names import canonicalize, prepare_aliases
    lookup = prepare_aliases(aliases)
    group = fixtures.where(F.col("stage") == "Group Stage").select("competition", "year", "date", "team1", "team2")
    named = canonicalize(canonicalize(group, "team1", lookup, out="c1"), "team2", lookup, out="c2")
    now = current_ratings(ratings)
    r1 = now.select(F.col("competition").alias("__p1"), F.col("team").alias("__t1"), F.col("rating").alias("__r1"))
    r2 = now.select(F.col("competition").alias("__p2"), F.col("team").alias("__t2"), F.col("rating").alias("__r2"))
    joined = (named.join(r1, (F.col("competition") == F.col("__p1")) & (F.col("c1") == F.col("__t1")), "left")
              .join(r2, (F.col("competition") == F.col("__p2")) & (F.col("c2") == F.col("__t2")), "left"))
    rating1 = F.coalesce("__r1", F.lit(start))
    rating2 = F.coalesce("__r2", F.lit(start))
    return joined.select(
        "competition", "year", strict_iso_date("date").alias("match_date"), F.col("c1").alias("team1"),
        F.col("c2").alias("team2"), rating1.alias("rating1"), rating2.alias("rating2"),
        (F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (rating2 - rating1) / F.lit(400.0)))).alias("expected1"))


def team_rating_at_kickoff(spark: SparkSession, root: str) -> DataFrame:
    """Current Elo ratings of both sides of every scheduled group match of the current editions."""
    f = Feeds(spark, root)
    return kickoff_ratings(f.fixtures, elo_ratings(f.match_results, f.team_aliases), f.team_aliases)
