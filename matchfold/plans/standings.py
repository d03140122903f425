"""Group tables of the current editions, from the schedule and the results reported so far, and each
team's chance to finish in the first two of its group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.functions.expressions import null_if_nan
from matchfold.operators.latest import pick_max
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.plans.warehouse import ALIAS_CTE
from matchfold.sources.feeds import Feeds

#: A match is named by its edition and its two teams, the first by code points as team_a.
MATCH = ["competition", "year", "team_a", "team_b"]
GROUP = ["competition", "year", "group_name"]
#: Up to so many open matches of a group every outcome is counted; beyond, so many are drawn at random,
#: which leaves a standard error of at most 0.002.
COUNTED_MATCHES, DRAWN_OUTCOMES = 14, 60_000
#: Difference in ranking points at which the stronger side wins ten times as often.
POINTS_SCALE = 600.0


def with_match(rows: DataFrame, aliases: DataFrame, **goals: str) -> DataFrame:
    """Add team_a and team_b, the canonical teams of team1 and team2 in code-point order, and goals_a and
    goals_b where ``goals`` names the columns of both sides. Rows without two different teams are left out."""
    lookup = prepare_aliases(aliases)
    named = canonicalize(canonicalize(rows, "team1", lookup, out="__first"), "team2", lookup, out="__second")
    turned = F.col("__first") > F.col("__second")
    sides = {"team_a": F.least("__first", "__second"), "team_b": F.greatest("__first", "__second")}
    if goals:
        sides |= {"goals_a": F.when(turned, F.col(goals["second"])).otherwise(F.col(goals["first"])),
                  "goals_b": F.when(turned, F.col(goals["first"])).otherwise(F.col(goals["second"]))}
    return named.withColumns(sides).where(F.col("__first") != F.col("__second")).drop("__first", "__second")


def final_reports(live_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Full-time reports with both scores, by match. Works on batch and streaming frames."""
    ended = live_results.where((F.col("status") == "full-time") & F.col("score1").isNotNull() & F.col("score2").isNotNull())
    return with_match(ended, aliases, first="score1", second="score2").select(*MATCH, "reported_at", "report_id", "goals_a", "goals_b")


def match_results_so_far(live_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """The result of each match that has one: its latest full-time report, of equals the one with the highest id."""
    return pick_max(final_reports(live_results, aliases), MATCH, [F.col("reported_at"), F.col("report_id")], ["goals_a", "goals_b"])


def scheduled_matches(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """(competition, year, group_name, team_a, team_b) of every scheduled group match, each once."""
    group_stage = fixtures.where(F.col("stage") == "Group Stage").withColumnRenamed("group", "group_name")
    return with_match(group_stage, aliases).select(*GROUP, "team_a", "team_b").distinct()


def with_results(scheduled: DataFrame, results: DataFrame) -> DataFrame:
    """The scheduled matches with goals_a and goals_b, null where there is no result yet."""
    return scheduled.join(results.select(*MATCH, "goals_a", "goals_b"), MATCH, "left")


def group_tables(scheduled: DataFrame, results: DataFrame) -> DataFrame:
    """One row per group and team scheduled in it: its matches, points, goals and position. Teams that are
    equal on points, goal difference and goals share a position."""
    side = lambda team, scored, received: F.struct(F.col(team).alias("team"), F.col(scored).alias("scored"), F.col(received).alias("received"))
    sides = with_results(scheduled, results).select(*GROUP, F.explode(F.array(side("team_a", "goals_a", "goals_b"), side("team_b", "goals_b", "goals_a"))).alias("s"))
    points = F.when(F.col("s.scored") > F.col("s.received"), 3).when(F.col("s.scored") == F.col("s.received"), 1).otherwise(0)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("bigint")
    teams = sides.groupBy(*GROUP, F.col("s.team").alias("team")).agg(
        F.count(F.lit(1)).alias("scheduled"), F.count("s.scored").alias("played"), total(points).alias("points"),
        total("s.scored").alias("goals_for"), total("s.received").alias("goals_against"))
    # A window holds the teams of one group.
    best = Window.partitionBy(*GROUP).orderBy(F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"))
    return teams.withColumn("group_position", F.rank().over(best))


# -- chances to qualify --------------------------------------------------------------------

def team_strengths(team_features: DataFrame, aliases: DataFrame) -> DataFrame:
    """(competition, year, team, strength): the mean ranking points of each team before an edition."""
    named = canonicalize(team_features, "team", prepare_aliases(aliases))
    return (named.groupBy("competition", F.col("version").alias("year"), "team")
            .agg(F.avg(null_if_nan(F.col("fifa_points_pre_tournament").cast("double"))).alias("strength")))


def win_chance(own: str, other: str) -> Column:
    """The chance that a side beats another, from the strengths of both; one half if either is unknown."""
    return F.coalesce(1 / (1 + F.pow(F.lit(10.0), (F.col(other) - F.col(own)) / POINTS_SCALE)), F.lit(0.5))


def outcomes(chances: np.ndarray, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which side wins each open match (rows: outcomes, True for the first side), and the weight of each
    outcome. All outcomes where they are few, else random ones."""
    if len(chances) <= COUNTED_MATCHES:
        wins = (np.arange(1 << len(chances))[:, None] >> np.arange(len(chances)) & 1).astype(bool)
        yield wins, np.where(wins, chances, 1 - chances).prod(axis=1)
        return
    random = np.random.default_rng(seed)
    for _ in range(60):
        yield random.random((DRAWN_OUTCOMES // 60, len(chances))) < chances, np.full(DRAWN_OUTCOMES // 60, 1 / DRAWN_OUTCOMES)


def top_two_chances(matches: pd.DataFrame) -> pd.DataFrame:
    """For the matches of one group (team_a, team_b, goals_a, goals_b, chance): each team's open matches and
    its chance of place 1 or 2. An open match ends 1-0; teams level on everything share their places evenly."""
    teams = np.unique(np.concatenate([matches["team_a"], matches["team_b"]]).astype(str))
    first, second = np.searchsorted(teams, matches["team_a"].astype(str)), np.searchsorted(teams, matches["team_b"].astype(str))
    played = matches["goals_a"].notna().to_numpy()
    goals = matches[["goals_a", "goals_b"]].fillna(0).to_numpy(np.int64)
    # Points, goal difference and goals of each team, now and added by a win or a defeat.
    now = np.zeros((len(teams), 3), np.int64)
    for own, scored, received in ((first, goals[:, 0], goals[:, 1]), (second, goals[:, 1], goals[:, 0])):
        points = np.where(scored > received, 3, np.where(scored == received, 1, 0))
        np.add.at(now, own[played], np.column_stack([points, scored - received, scored])[played])
    a, b = first[~played], second[~played]
    chance, size = np.zeros(len(teams)), len(teams)
    for wins, weights in outcomes(matches["chance"].to_numpy(float)[~played], seed=len(teams)):
        table = np.broadcast_to(now, (len(wins), *now.shape)).copy()
        for match in range(len(a)):
            won = wins[:, match]
            table[won, a[match]] += (3, 1, 1)
            table[won, b[match]] += (0, -1, 0)
            table[~won, b[match]] += (3, 1, 1)
            table[~won, a[match]] += (0, -1, 0)
        for team in range(size):
            difference = table - table[:, team:team + 1]
            order = np.where(difference[..., 0] != 0, difference[..., 0], np.where(difference[..., 1] != 0, difference[..., 1], difference[..., 2]))
            ahead, level = (order > 0).sum(axis=1), (order == 0).sum(axis=1)
            chance[team] += (weights * np.clip((2 - ahead) / level, 0, 1)).sum()
    remaining = np.bincount(np.concatenate([a, b]), minlength=size)
    return pd.DataFrame({"team": teams.astype(object), "remaining": remaining, "top_two_chance": np.clip(chance, 0, 1)})


def qualification_chances(scheduled: DataFrame, results: DataFrame, strengths: DataFrame) -> DataFrame:
    """(competition, year, group_name, team, remaining, top_two_chance) of every team scheduled in a group.
    The matches of one group meet in one task, their outcomes never leave it."""
    found = with_results(scheduled, results)
    for side in ("a", "b"):
        found = found.join(strengths.withColumnsRenamed({"team": f"team_{side}", "strength": f"strength_{side}"}), ["competition", "year", f"team_{side}"], "left")
    matches = found.select(*GROUP, "team_a", "team_b", "goals_a", "goals_b", win_chance("strength_a", "strength_b").alias("chance"))

    def forecast(matches: pd.DataFrame) -> pd.DataFrame:
        group = {name: matches[name].iloc[0] for name in GROUP}
        return top_two_chances(matches).assign(**group)

    return (matches.groupBy(*GROUP).applyInPandas(forecast, "competition string, year bigint, group_name string, team string, remaining bigint, top_two_chance double"))


def qualification_odds(spark: SparkSession, root: str) -> DataFrame:
    """Each team's chance to finish in the first two of its group, in every current edition."""
    feeds = Feeds(spark, root)
    aliases = feeds.team_aliases
    return qualification_chances(scheduled_matches(feeds.fixtures, aliases), match_results_so_far(feeds.live_results, aliases),
                                 team_strengths(feeds.team_features, aliases))


# -- reference SQL -------------------------------------------------------------------------

GROUP_TABLES_SQL = f"""WITH {ALIAS_CTE},
matches AS (
  SELECT DISTINCT competition, year, "group" AS group_name, least(t1, t2) AS a, greatest(t1, t2) AS b FROM (
    SELECT f.*, coalesce(x.canonical_name, team1) AS t1, coalesce(y.canonical_name, team2) AS t2 FROM fixtures f
    LEFT JOIN alias x ON team1 = x.raw_name LEFT JOIN alias y ON team2 = y.raw_name WHERE stage = 'Group Stage') WHERE t1 <> t2),
reports AS (
  SELECT r.*, coalesce(x.canonical_name, team1) AS t1, coalesce(y.canonical_name, team2) AS t2 FROM live_results r
  LEFT JOIN alias x ON team1 = x.raw_name LEFT JOIN alias y ON team2 = y.raw_name
  WHERE status = 'full-time' AND score1 IS NOT NULL AND score2 IS NOT NULL),
results AS (
  SELECT * FROM reports WHERE t1 <> t2
  QUALIFY row_number() OVER (PARTITION BY competition, year, least(t1, t2), greatest(t1, t2) ORDER BY reported_at DESC, report_id DESC) = 1),
sides AS (
  SELECT m.competition, m.year, m.group_name, t.team, CASE WHEN r.t1 = t.team THEN score1 ELSE score2 END AS scored,
         CASE WHEN r.t1 = t.team THEN score2 ELSE score1 END AS received
  FROM matches m CROSS JOIN LATERAL (SELECT unnest([m.a, m.b]) AS team) t
  LEFT JOIN results r ON m.competition = r.competition AND m.year = r.year AND m.a = least(r.t1, r.t2) AND m.b = greatest(r.t1, r.t2)),
teams AS (
  SELECT competition, year, group_name, team, count(*) AS scheduled, count(scored) AS played,
         coalesce(sum(CASE WHEN scored > received THEN 3 WHEN scored = received THEN 1 ELSE 0 END), 0) AS points,
         coalesce(sum(scored), 0) AS goals_for, coalesce(sum(received), 0) AS goals_against
  FROM sides GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY competition, year, group_name ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS group_position
FROM teams"""
