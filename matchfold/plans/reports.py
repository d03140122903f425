"""Reports over the feeds: leaderboards, standings, head-to-head records, form, schedules,
attendance and reconciliation of reported totals.

Rankings avoid one-task windows over a whole edition: players are first counted per distinct
score, ranks are computed over those few distinct values, and the kept values are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchfold.functions.expressions import null_if_nan, strict_iso_date
from matchfold.operators.latest import latest_snapshots, pick_max, snapshot_rank
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.plans.warehouse import ALIAS_CTE, LATEST_SNAPSHOTS_CTE
from matchfold.session import require_checkpoint_dir
from matchfold.sources.feeds import Feeds


def rank_top(df: DataFrame, group: list[str], value: str, k: int | None, rank_col: str = "rank") -> DataFrame:
    """Rows of ``df`` whose competition rank by ``value`` (descending) within ``group`` is at most
    ``k`` (every row when ``k`` is None), ties included: rank = 1 + number of rows of the group
    with a strictly larger value.

    Rows with a null value are skipped. The rank is computed over (group, distinct value) counts,
    so even a group holding a third of all rows is ranked from a handful of distinct values.
    """
    valued = df.where(F.col(value).isNotNull())
    counts = valued.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    higher = Window.partitionBy(*group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.withColumn(rank_col, (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int"))
    if k is not None:
        ranks = ranks.where(F.col(rank_col) <= k)
    ranks = ranks.drop("__n")
    return valued.join(ranks, [*group, value])


# -- player leaderboards -------------------------------------------------------------------

def leaderboard(player_stats: DataFrame, aliases: DataFrame, figure: str, k: int = 10) -> DataFrame:
    """Top ``k`` players (ties included) of every competition edition by ``figure`` of their
    latest snapshot, with the canonical country name."""
    # Ranking reads the latest rows twice (counts, then the kept players); saving them once to
    # the checkpoint folder keeps the snapshot feed from being aggregated twice.
    require_checkpoint_dir(player_stats.sparkSession)
    latest = latest_snapshots(player_stats, payload=[figure]).checkpoint(eager=True)
    top = rank_top(latest, ["competition", "year"], figure, k)
    named = canonicalize(top, "team_country", prepare_aliases(aliases), out="country_name")
    return named.select("competition", "year", "player", "country_name", "club", figure, "rank")


def top_scorers_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return leaderboard(f.player_stats, f.team_aliases, "goals")


def assist_leaders(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return leaderboard(f.player_stats, f.team_aliases, "assists")


MERGE_PLAYER_SNAPSHOTS_SQL = f"""WITH {LATEST_SNAPSHOTS_CTE}
SELECT * FROM snap"""


def _leaderboard_sql(figure: str) -> str:
    return f"""WITH {ALIAS_CTE}, {LATEST_SNAPSHOTS_CTE},
ranked AS (SELECT *, rank() OVER (PARTITION BY competition, year ORDER BY {figure} DESC) AS rk
           FROM snap WHERE {figure} IS NOT NULL)
SELECT competition, year, player, coalesce(a.canonical_name, team_country) AS country_name, club, {figure},
       CAST(rk AS INTEGER) AS rank
FROM ranked LEFT JOIN alias a ON ranked.team_country = a.raw_name WHERE rk <= 10"""


TOP_SCORERS_LEADERBOARD_SQL = _leaderboard_sql("goals")
ASSIST_LEADERS_SQL = _leaderboard_sql("assists")


def approximate_distinct_players(player_stats: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (player, team_country) pairs per competition (HyperLogLog++)."""
    pair = F.xxhash64("player", "team_country")
    return player_stats.groupBy("competition").agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("players_estimate"))


def approx_distinct_players(spark: SparkSession, root: str) -> DataFrame:
    return approximate_distinct_players(Feeds(spark, root).table("player_stats", ["competition", "player",
                                                                                 "team_country"]))


def approximate_goal_quantiles(player_stats: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of the latest goal totals per competition; each estimate is a
    value of the set whose rank is within n / ``accuracy`` of the exact rank."""
    latest = latest_snapshots(player_stats, payload=["goals"]).where(F.col("goals").isNotNull())
    return latest.groupBy("competition").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("goals", 0.5, accuracy).cast("bigint").alias("median_goals"),
        F.percentile_approx("goals", 0.9, accuracy).cast("bigint").alias("p90_goals"))


def approx_goal_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approximate_goal_quantiles(Feeds(spark, root).player_stats)


# -- match results -------------------------------------------------------------------------

def scored_matches(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Distinct result rows with both scores, teams canonical (columns c1, c2)."""
    lookup = prepare_aliases(aliases)
    rows = match_results.distinct().where(F.col("score1").isNotNull() & F.col("score2").isNotNull())
    return canonicalize(canonicalize(rows, "team1", lookup, out="c1"), "team2", lookup, out="c2")


def _sides(matches: DataFrame, extra: list[str]) -> DataFrame:
    """Each match twice, once from each side: team, opponent, goals_for, goals_against."""
    home = F.struct(F.col("c1").alias("team"), F.col("c2").alias("opponent"),
                    F.col("score1").alias("gf"), F.col("score2").alias("ga"))
    away = F.struct(F.col("c2").alias("team"), F.col("c1").alias("opponent"),
                    F.col("score2").alias("gf"), F.col("score1").alias("ga"))
    return matches.select(*extra, F.explode(F.array(home, away)).alias("s")).select(*extra, "s.*")


def _results(gf: Column, ga: Column) -> list[Column]:
    return [F.count(F.lit(1)).alias("played"), F.count_if(gf > ga).alias("won"),
            F.count_if(gf == ga).alias("drawn"), F.count_if(gf < ga).alias("lost"),
            F.sum(gf).alias("goals_for"), F.sum(ga).alias("goals_against")]


def standings(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Group-stage points table per competition edition: three for a win, one for a draw."""
    group_games = scored_matches(match_results.where(F.col("stage") == "Group Stage"), aliases)
    sides = _sides(group_games, ["competition", "year"])
    table = sides.groupBy("competition", "year", "team").agg(*_results(F.col("gf"), F.col("ga")))
    return table.select("competition", "year", "team", "played", "won", "drawn", "lost", "goals_for",
                        "goals_against", (F.col("goals_for") - F.col("goals_against")).alias("goal_diff"),
                        (F.col("won") * 3 + F.col("drawn")).alias("points"))


def group_standings(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return standings(f.match_results, f.team_aliases)


SCORED_MATCHES_CTE = f"""{ALIAS_CTE},
dm AS (SELECT DISTINCT * FROM match_results),
sm AS (SELECT dm.*, coalesce(a1.canonical_name, dm.team1) AS c1, coalesce(a2.canonical_name, dm.team2) AS c2
       FROM dm LEFT JOIN alias a1 ON dm.team1 = a1.raw_name LEFT JOIN alias a2 ON dm.team2 = a2.raw_name
       WHERE score1 IS NOT NULL AND score2 IS NOT NULL),
sides AS (SELECT competition, year, stage, c1 AS team, c2 AS opponent, score1 AS gf, score2 AS ga FROM sm
          UNION ALL SELECT competition, year, stage, c2, c1, score2, score1 FROM sm)"""

GROUP_STANDINGS_SQL = f"""WITH {SCORED_MATCHES_CTE}
SELECT competition, year, team, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS won,
       count(*) FILTER (WHERE gf = ga) AS drawn, count(*) FILTER (WHERE gf < ga) AS lost,
       sum(gf) AS goals_for, sum(ga) AS goals_against, sum(gf) - sum(ga) AS goal_diff,
       3 * count(*) FILTER (WHERE gf > ga) + count(*) FILTER (WHERE gf = ga) AS points
FROM sides WHERE stage = 'Group Stage' GROUP BY competition, year, team"""


def head_to_head(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """All-time record of every unordered pair of different canonical teams that met."""
    games = scored_matches(match_results, aliases).where(F.col("c1") != F.col("c2"))
    a_first = F.col("c1") < F.col("c2")
    oriented = games.select(
        F.least("c1", "c2").alias("team_a"), F.greatest("c1", "c2").alias("team_b"),
        F.when(a_first, F.col("score1")).otherwise(F.col("score2")).alias("ga_"),
        F.when(a_first, F.col("score2")).otherwise(F.col("score1")).alias("gb_"))
    return oriented.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"), F.count_if(F.col("ga_") > F.col("gb_")).alias("a_wins"),
        F.count_if(F.col("ga_") < F.col("gb_")).alias("b_wins"), F.count_if(F.col("ga_") == F.col("gb_")).alias("draws"),
        F.sum("ga_").alias("a_goals"), F.sum("gb_").alias("b_goals"))


def head_to_head_records(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return head_to_head(f.match_results, f.team_aliases)


HEAD_TO_HEAD_RECORDS_SQL = f"""WITH {SCORED_MATCHES_CTE},
o AS (SELECT least(c1, c2) AS team_a, greatest(c1, c2) AS team_b,
             CASE WHEN c1 < c2 THEN score1 ELSE score2 END AS ga, CASE WHEN c1 < c2 THEN score2 ELSE score1 END AS gb
      FROM sm WHERE c1 <> c2)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ga > gb) AS a_wins,
       count(*) FILTER (WHERE ga < gb) AS b_wins, count(*) FILTER (WHERE ga = gb) AS draws,
       sum(ga) AS a_goals, sum(gb) AS b_goals
FROM o GROUP BY team_a, team_b"""


def form_features(team_features: DataFrame, match_results: DataFrame, aliases: DataFrame,
                  years_back: int = 4) -> DataFrame:
    """Goals, wins, draws and losses of each feature row's canonical team over the
    ``years_back`` years before its edition, recounted from results (any competition).

    Results are first totalled per (team, year); each distinct (team, edition year) then looks
    up its few preceding years by equality, so no range join is needed.
    """
    lookup = prepare_aliases(aliases)
    sides = _sides(scored_matches(match_results, aliases), ["year"])
    per_year = sides.groupBy("team", "year").agg(
        F.sum("gf").alias("gs"), F.sum("ga").alias("gr"), F.count_if(F.col("gf") > F.col("ga")).alias("w"),
        F.count_if(F.col("gf") == F.col("ga")).alias("d"), F.count_if(F.col("gf") < F.col("ga")).alias("l"))
    rows = canonicalize(team_features.select("competition", "version", "team", "goals_scored_last_4y",
                                             "wins_last_4y"), "team", lookup, out="__canon")
    wanted = (rows.select("__canon", "version").distinct()
              .withColumn("__back", F.explode(F.sequence(F.lit(1), F.lit(years_back))))
              .withColumn("__year", F.col("version") - F.col("__back")))
    window_totals = (wanted.join(per_year, (wanted["__canon"] == per_year["team"])
                                 & (wanted["__year"] == per_year["year"]), "left")
                     .groupBy("__canon", "version").agg(
                         F.coalesce(F.sum("gs"), F.lit(0)).alias("goals_scored"),
                         F.coalesce(F.sum("gr"), F.lit(0)).alias("goals_received"),
                         F.coalesce(F.sum("w"), F.lit(0)).alias("wins"),
                         F.coalesce(F.sum("d"), F.lit(0)).alias("draws"),
                         F.coalesce(F.sum("l"), F.lit(0)).alias("losses")))
    return (rows.join(window_totals, ["__canon", "version"], "left")
            .select("competition", "version", "team", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                                        ("goals_scored", "goals_received", "wins", "draws", "losses")],
                    "goals_scored_last_4y", "wins_last_4y"))


def team_form_features(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return form_features(f.team_features, f.match_results, f.team_aliases)


TEAM_FORM_FEATURES_SQL = f"""WITH {SCORED_MATCHES_CTE},
tf AS (SELECT t.*, coalesce(a.canonical_name, t.team) AS canon FROM team_features t LEFT JOIN alias a ON t.team = a.raw_name),
agg AS (SELECT tf.canon, tf.version, sum(s.gf) AS gs, sum(s.ga) AS gr, count(*) FILTER (WHERE s.gf > s.ga) AS w,
               count(*) FILTER (WHERE s.gf = s.ga) AS d, count(*) FILTER (WHERE s.gf < s.ga) AS l
        FROM (SELECT DISTINCT canon, version FROM tf) tf
        JOIN sides s ON s.team = tf.canon AND s.year BETWEEN tf.version - 4 AND tf.version - 1
        GROUP BY tf.canon, tf.version)
SELECT tf.competition, tf.version, tf.team, coalesce(agg.gs, 0) AS goals_scored, coalesce(agg.gr, 0) AS goals_received,
       coalesce(agg.w, 0) AS wins, coalesce(agg.d, 0) AS draws, coalesce(agg.l, 0) AS losses,
       tf.goals_scored_last_4y, tf.wins_last_4y
FROM tf LEFT JOIN agg ON tf.canon = agg.canon AND tf.version = agg.version"""


def edition_totals(editions: DataFrame, match_results: DataFrame) -> DataFrame:
    """Reported match and goal totals of finished editions against counts from the results
    (distinct rows, qualifiers excluded)."""
    played = match_results.distinct().where(~F.col("stage").startswith("Qualifier"))
    both = F.col("score1").isNotNull() & F.col("score2").isNotNull()
    counted = played.groupBy("competition", "year").agg(
        F.count(F.lit(1)).alias("counted_matches"),
        F.sum(F.when(both, F.col("score1") + F.col("score2"))).alias("counted_goals"))
    finished = editions.where(F.col("champion").isNotNull())
    out = finished.join(counted, ["competition", "year"], "left").select(
        "edition", "competition", "year", F.col("matches").alias("stated_matches"),
        F.coalesce("counted_matches", F.lit(0)).alias("counted_matches"), F.col("goals").alias("stated_goals"),
        F.coalesce("counted_goals", F.lit(0)).alias("counted_goals"))
    return (out.withColumn("gap_matches", F.col("counted_matches") - F.col("stated_matches"))
            .withColumn("gap_goals", F.col("counted_goals") - F.col("stated_goals")))


def edition_totals_reconcile(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return edition_totals(f.editions, f.match_results)


EDITION_TOTALS_RECONCILE_SQL = """
WITH c AS (SELECT competition, year, count(*) AS n,
                  sum(CASE WHEN score1 IS NOT NULL AND score2 IS NOT NULL THEN score1 + score2 END) AS g
           FROM (SELECT DISTINCT * FROM match_results) WHERE NOT starts_with(stage, 'Qualifier')
           GROUP BY competition, year)
SELECT e.edition, e.competition, e.year, e.matches AS stated_matches, coalesce(c.n, 0) AS counted_matches,
       e.goals AS stated_goals, coalesce(c.g, 0) AS counted_goals, coalesce(c.n, 0) - e.matches AS gap_matches,
       coalesce(c.g, 0) - e.goals AS gap_goals
FROM editions e LEFT JOIN c ON e.competition = c.competition AND e.year = c.year
WHERE e.champion IS NOT NULL
"""


def attendance(editions: DataFrame) -> DataFrame:
    """Editions, total spectators and spectators per match of every competition."""
    both = F.col("attendance").isNotNull() & F.col("matches").isNotNull() & (F.col("matches") > 0)
    return editions.groupBy("competition").agg(
        F.count(F.lit(1)).alias("editions"), F.sum("attendance").alias("total_attendance"),
        F.try_divide(F.sum(F.when(both, F.col("attendance"))).cast("double"),
                     F.sum(F.when(both, F.col("matches"))).cast("double")).alias("per_match"))


def attendance_by_competition(spark: SparkSession, root: str) -> DataFrame:
    return attendance(Feeds(spark, root).editions)


ATTENDANCE_BY_COMPETITION_SQL = """
SELECT competition, count(*) AS editions, sum(attendance) AS total_attendance,
       sum(attendance) FILTER (WHERE attendance IS NOT NULL AND matches IS NOT NULL AND matches > 0)::DOUBLE
       / sum(matches) FILTER (WHERE attendance IS NOT NULL AND matches IS NOT NULL AND matches > 0) AS per_match
FROM editions GROUP BY competition
"""


def fixture_schedule(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Scheduled group matches of each canonical team in each current edition: count, first and
    last parsable date, sorted distinct opponents."""
    lookup = prepare_aliases(aliases)
    group = fixtures.where(F.col("stage") == "Group Stage").select("competition", "year", "team1", "team2", "date")
    named = canonicalize(canonicalize(group, "team1", lookup, out="c1"), "team2", lookup, out="c2")
    both = named.select("competition", "year", strict_iso_date("date").alias("d"), F.explode(F.array(
        F.struct(F.col("c1").alias("team"), F.col("c2").alias("opponent")),
        F.struct(F.col("c2").alias("team"), F.col("c1").alias("opponent")))).alias("s")).select(
        "competition", "year", "d", "s.*")
    return both.groupBy("competition", "year", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.min("d").alias("first_date"), F.max("d").alias("last_date"),
        F.array_sort(F.collect_set("opponent")).alias("opponents"))


def fixture_schedule_by_team(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return fixture_schedule(f.fixtures, f.team_aliases)


FIXTURE_SCHEDULE_BY_TEAM_SQL = f"""WITH {ALIAS_CTE},
f AS (SELECT competition, year, coalesce(a1.canonical_name, x.team1) AS c1, coalesce(a2.canonical_name, x.team2) AS c2,
             CASE WHEN regexp_full_match(x.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  AND strftime(try_strptime(x.date, '%Y-%m-%d'), '%Y-%m-%d') = x.date
                  THEN CAST(try_strptime(x.date, '%Y-%m-%d') AS DATE) END AS d
      FROM fixtures x LEFT JOIN alias a1 ON x.team1 = a1.raw_name LEFT JOIN alias a2 ON x.team2 = a2.raw_name
      WHERE x.stage = 'Group Stage'),
sides AS (SELECT competition, year, c1 AS team, c2 AS opponent, d FROM f
          UNION ALL SELECT competition, year, c2, c1, d FROM f)
SELECT competition, year, team, count(*) AS matches, min(d) AS first_date, max(d) AS last_date,
       list_sort(list_distinct(list(opponent))) AS opponents
FROM sides GROUP BY competition, year, team"""


# -- team statistics -----------------------------------------------------------------------

def _selected_squads(squad_stats: DataFrame, aliases: DataFrame, competition: str, year: int,
                     countries: list[str] | DataFrame | None) -> DataFrame:
    lookup = prepare_aliases(aliases)
    rows = squad_stats.where((F.col("competition") == competition) & (F.col("year") == year))
    named = canonicalize(rows, "team_country", lookup, out="country_name")
    if countries is None:
        return named
    if isinstance(countries, DataFrame):
        chosen = countries.select(F.col(countries.columns[0]).alias("country_name")).distinct()
        return named.join(chosen, "country_name", "left_semi")
    return named.where(F.col("country_name").isin(list(countries)))


def deep_dive(squad_stats: DataFrame, aliases: DataFrame, competition: str, year: int,
              countries: list[str] | DataFrame | None = None) -> DataFrame:
    """Goals for and against, mean possession and squad age of chosen countries (all countries
    with rows when ``countries`` is None) in one competition edition."""
    rows = _selected_squads(squad_stats, aliases, competition, year, countries)
    return rows.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("goals").alias("goals_for"),
        F.sum("goals_against").alias("goals_against"), F.avg(null_if_nan("possession")).alias("avg_possession"),
        F.avg(null_if_nan("avg_age")).alias("avg_squad_age"))


def possession(squad_stats: DataFrame, aliases: DataFrame, competition: str, year: int,
               countries: list[str] | DataFrame | None = None) -> DataFrame:
    """One figure: mean possession over all rows of the chosen countries (not a mean of means)."""
    rows = _selected_squads(squad_stats, aliases, competition, year, countries)
    return rows.agg(F.count_distinct("country_name").alias("countries"),
                    F.avg(null_if_nan("possession")).alias("avg_possession"))


def team_deep_dive(spark: SparkSession, root: str) -> DataFrame:
    """Deep dive of every country with statistics in the current flagship edition."""
    f = Feeds(spark, root)
    return deep_dive(f.squad_stats, f.team_aliases, "GC", 2026)


def possession_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Possession gauge over every country with statistics in the current flagship edition."""
    f = Feeds(spark, root)
    return possession(f.squad_stats, f.team_aliases, "GC", 2026)


TEAM_DEEP_DIVE_SQL = f"""WITH {ALIAS_CTE},
s AS (SELECT q.*, coalesce(a.canonical_name, q.team_country) AS country_name
      FROM squad_stats q LEFT JOIN alias a ON q.team_country = a.raw_name WHERE competition = 'GC' AND year = 2026)
SELECT country_name, count(*) AS rows, sum(goals) AS goals_for, sum(goals_against) AS goals_against,
       avg(CASE WHEN NOT isnan(possession) THEN possession END) AS avg_possession,
       avg(CASE WHEN NOT isnan(avg_age) THEN avg_age END) AS avg_squad_age
FROM s GROUP BY country_name"""

POSSESSION_GAUGE_SQL = f"""WITH {ALIAS_CTE},
s AS (SELECT q.*, coalesce(a.canonical_name, q.team_country) AS country_name
      FROM squad_stats q LEFT JOIN alias a ON q.team_country = a.raw_name WHERE competition = 'GC' AND year = 2026)
SELECT count(DISTINCT country_name) AS countries, avg(CASE WHEN NOT isnan(possession) THEN possession END) AS avg_possession
FROM s"""


# -- further reports -----------------------------------------------------------------------

# Stages of a finals tournament in the order a team passes them.
STAGE_ORDER = ["Group Stage", "Round of 16", "Quarter-final", "Semi-final", "Final"]


def career_totals(player_stats: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per player name and canonical country: editions played and summed goals, assists and games
    of the latest snapshot of each edition, whatever club, position or country spelling it gives."""
    named = canonicalize(player_stats, "team_country", prepare_aliases(aliases), out="country_name")
    latest = pick_max(named, ["player", "country_name", "competition", "year"], snapshot_rank(), ["goals", "assists", "games"])
    return latest.groupBy("player", "country_name").agg(
        F.count_distinct("competition", "year").alias("editions"), F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"), F.sum("games").alias("games"))


def player_career_totals(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return career_totals(f.player_stats, f.team_aliases)


PLAYER_CAREER_TOTALS_SQL = f"""WITH {ALIAS_CTE},
latest AS (
  SELECT player, coalesce(a.canonical_name, s.team_country) AS country_name, competition, year, goals, assists, games
  FROM player_stats s LEFT JOIN alias a ON s.team_country = a.raw_name
  QUALIFY row_number() OVER (PARTITION BY player, coalesce(a.canonical_name, s.team_country), competition, year
    ORDER BY matchday DESC NULLS LAST, ingested_at DESC NULLS LAST, goals DESC NULLS LAST, assists DESC NULLS LAST,
      games DESC NULLS LAST) = 1)
SELECT player, country_name, count(*) AS editions, sum(goals) AS goals, sum(assists) AS assists, sum(games) AS games
FROM latest GROUP BY player, country_name"""


def furthest_stages(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per competition edition and canonical team: finals matches played and the furthest finals
    stage reached (qualifiers and unknown stages excluded), from distinct result rows."""
    lookup = prepare_aliases(aliases)
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER]), F.col("stage"))
    rows = match_results.distinct().withColumn("__stage_rank", rank).where(F.col("__stage_rank") > 0)
    named = canonicalize(canonicalize(rows, "team1", lookup, out="c1"), "team2", lookup, out="c2")
    sides = named.select("competition", "year", "__stage_rank",
                         F.explode(F.array_distinct(F.array("c1", "c2"))).alias("team"))
    per_team = sides.groupBy("competition", "year", "team").agg(
        F.count(F.lit(1)).alias("matches"), F.max("__stage_rank").alias("__furthest"))
    names = F.array(*[F.lit(s) for s in STAGE_ORDER])
    return per_team.select("competition", "year", "team", "matches",
                           F.element_at(names, F.col("__furthest").cast("int")).alias("furthest_stage"))


def stage_reached(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return furthest_stages(f.match_results, f.team_aliases)


STAGE_REACHED_SQL = f"""WITH {ALIAS_CTE},
r AS (SELECT DISTINCT * FROM match_results),
s AS (SELECT competition, year, coalesce(a1.canonical_name, r.team1) AS c1, coalesce(a2.canonical_name, r.team2) AS c2,
             list_position(['Group Stage', 'Round of 16', 'Quarter-final', 'Semi-final', 'Final'], r.stage) AS k
      FROM r LEFT JOIN alias a1 ON r.team1 = a1.raw_name LEFT JOIN alias a2 ON r.team2 = a2.raw_name),
sides AS (SELECT competition, year, c1 AS team, k FROM s WHERE k > 0
          UNION ALL SELECT competition, year, c2, k FROM s WHERE k > 0 AND c2 <> c1)
SELECT competition, year, team, count(*) AS matches,
       ['Group Stage', 'Round of 16', 'Quarter-final', 'Semi-final', 'Final'][max(k)] AS furthest_stage
FROM sides GROUP BY competition, year, team"""


def stage_label_check(team_features: DataFrame, match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """Labelled feature rows beside the furthest finals stage their canonical team reached in the
    results of that edition, with whether each stage label agrees (reaching the final, the
    semi-finals, the quarter-finals). The winner label is not checked: shoot-out winners appear
    only in notes."""
    lookup = prepare_aliases(aliases)
    stages = furthest_stages(match_results, aliases).withColumn(
        "__reached", F.array_position(F.array(*[F.lit(s) for s in STAGE_ORDER]), F.col("furthest_stage")))
    rows = canonicalize(team_features.where(F.col("winner").isNotNull())
                        .select("competition", "version", "team", "finalist", "semi_finalist", "quarter_finalist"),
                        "team", lookup, out="__canon")
    s = stages.select(F.col("competition").alias("__c"), F.col("year").alias("__y"), F.col("team").alias("__t"),
                      "furthest_stage", "__reached")
    joined = rows.join(s, (F.col("competition") == F.col("__c")) & (F.col("version") == F.col("__y"))
                       & (F.col("__canon") == F.col("__t")), "left")
    reached = F.coalesce(F.col("__reached"), F.lit(0))

    def agrees(label: str, stage: str) -> Column:
        at_least = reached >= STAGE_ORDER.index(stage) + 1
        return F.when(F.col(label).isNotNull(), (F.col(label) == 1) == at_least)

    return joined.select("competition", "version", "team", "furthest_stage", "finalist", "semi_finalist",
                         "quarter_finalist", agrees("finalist", "Final").alias("finalist_agrees"),
                         agrees("semi_finalist", "Semi-final").alias("semi_finalist_agrees"),
                         agrees("quarter_finalist", "Quarter-final").alias("quarter_finalist_agrees"))


def stage_labels_against_results(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return stage_label_check(f.team_features, f.match_results, f.team_aliases)


STAGE_LABEL_CHECK_SQL = f"""WITH {ALIAS_CTE},
r AS (SELECT DISTINCT * FROM match_results),
s AS (SELECT competition, year, coalesce(a1.canonical_name, r.team1) AS c1, coalesce(a2.canonical_name, r.team2) AS c2,
             list_position(['Group Stage', 'Round of 16', 'Quarter-final', 'Semi-final', 'Final'], r.stage) AS k
      FROM r LEFT JOIN alias a1 ON r.team1 = a1.raw_name LEFT JOIN alias a2 ON r.team2 = a2.raw_name),
sides AS (SELECT competition, year, c1 AS team, k FROM s WHERE k > 0
          UNION ALL SELECT competition, year, c2, k FROM s WHERE k > 0 AND c2 <> c1),
reach AS (SELECT competition, year, team, max(k) AS k FROM sides GROUP BY competition, year, team),
t AS (SELECT f.*, coalesce(a.canonical_name, f.team) AS canon FROM team_features f
      LEFT JOIN alias a ON f.team = a.raw_name WHERE f.winner IS NOT NULL)
SELECT t.competition, t.version, t.team,
       ['Group Stage', 'Round of 16', 'Quarter-final', 'Semi-final', 'Final'][x.k] AS furthest_stage,
       t.finalist, t.semi_finalist, t.quarter_finalist,
       CASE WHEN t.finalist IS NOT NULL THEN (t.finalist = 1) = (coalesce(x.k, 0) >= 5) END AS finalist_agrees,
       CASE WHEN t.semi_finalist IS NOT NULL THEN (t.semi_finalist = 1) = (coalesce(x.k, 0) >= 4) END
         AS semi_finalist_agrees,
       CASE WHEN t.quarter_finalist IS NOT NULL THEN (t.quarter_finalist = 1) = (coalesce(x.k, 0) >= 3) END
         AS quarter_finalist_agrees
FROM t LEFT JOIN reach x ON t.competition = x.competition AND t.version = x.year AND t.canon = x.team"""
