"""Building the star schema from the raw feeds.

Dimensions are built first, written and read back, so that facts join against fixed keys and
Spark can size the (small) dimension side of each lookup from the stored files. Keys follow a
stated order (names by code point, editions by competition and year, fact rows by all their
columns), so reruns and any input partitioning give the same keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.functions.expressions import strict_iso_date
from matchfold.operators.keys import number_rows
from matchfold.operators.latest import latest_snapshots
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.sources.feeds import Feeds
from matchfold.sources.tables import CONTRACTS, Warehouse, conform

CURRENT_COMPETITION = "GC"
CURRENT_YEAR = 2026
CURRENT_HOST = "Joint hosts"


def _date(load_date: dt.date | str | None) -> Column:
    return F.current_date() if load_date is None else F.lit(str(load_date)).cast("date")


# -- countries ---------------------------------------------------------------------------

def country_name_sources(entrants: DataFrame, team_features: DataFrame | None,
                         match_results: DataFrame | None, lookup: DataFrame) -> DataFrame:
    """Canonical team names of every country source, with entrant attributes where present.

    Columns: country_name, source (1 entrants, 2 team features, 3 home side, 4 away side),
    confederation, fifa_rank. Match results are read once; both sides come from one scan.
    """
    parts = [entrants.select(F.col("team").alias("raw"), F.lit(1).alias("source"),
                             "confederation", F.col("fifa_rank").cast("int").alias("fifa_rank"))]
    if team_features is not None:
        parts.append(team_features.select(F.col("team").alias("raw"), F.lit(2).alias("source"),
                                          F.lit(None).cast("string").alias("confederation"),
                                          F.lit(None).cast("int").alias("fifa_rank")))
    if match_results is not None:
        sides = F.explode(F.array(F.struct(F.col("team1").alias("raw"), F.lit(3).alias("source")),
                                  F.struct(F.col("team2").alias("raw"), F.lit(4).alias("source"))))
        parts.append(match_results.select(sides.alias("s")).select(
            "s.raw", "s.source", F.lit(None).cast("string").alias("confederation"),
            F.lit(None).cast("int").alias("fifa_rank")))
    names = parts[0]
    for p in parts[1:]:
        names = names.unionByName(p)
    return canonicalize(names, "raw", lookup, out="country_name").drop("raw")


def country_rows(entrants: DataFrame, team_features: DataFrame | None, match_results: DataFrame | None,
                 aliases: DataFrame) -> DataFrame:
    """One row per canonical country: country_name, first_source, confederation, fifa_rank.

    Attributes come together from one entrants row of that country (the smallest
    (confederation, fifa_rank) pair, nulls first); names not among entrants get nulls.
    """
    lookup = prepare_aliases(aliases)
    sources = country_name_sources(entrants, team_features, match_results, lookup)
    attrs = F.when(F.col("source") == 1, F.struct("confederation", "fifa_rank"))
    return (sources.groupBy("country_name")
            .agg(F.min("source").alias("first_source"), F.min(attrs).alias("attrs"))
            .select("country_name", "first_source", "attrs.confederation", "attrs.fifa_rank"))


def dim_country(entrants: DataFrame, team_features: DataFrame, match_results: DataFrame,
                aliases: DataFrame) -> DataFrame:
    """The country dimension; country_id numbers names 1..n in code-point order."""
    rows = country_rows(entrants, team_features, match_results, aliases)
    numbered = number_rows(rows, ["country_name"], "country_id")
    return conform(numbered, CONTRACTS["dim_country"])


# -- editions ----------------------------------------------------------------------------

def dim_edition(editions: DataFrame, current_competition: str = CURRENT_COMPETITION,
                current_year: int = CURRENT_YEAR, current_host: str = CURRENT_HOST) -> DataFrame:
    """One row per (competition, year) of the editions feed, plus the current edition seeded
    with its host when the feed lacks it.

    Where a pair has several feed rows, all attributes come from the row with the smallest
    edition id. The seed loses to any feed row of the same pair.
    """
    spark = editions.sparkSession
    feed = editions.select(
        "competition", "year", F.lit(0).alias("priority"), "edition",
        F.col("host").alias("host_nation"), "champion", "runner_up",
        F.col("goals").alias("total_goals"), "attendance")
    seed = spark.createDataFrame(
        [(current_competition, int(current_year), 1, None, current_host, None, None, None, None)],
        feed.schema)
    best = F.min(F.struct("priority", "edition", "host_nation", "champion", "runner_up", "total_goals",
                          "attendance")).alias("b")
    rows = (feed.unionByName(seed).groupBy("competition", "year").agg(best)
            .select("competition", F.col("year").cast("int").alias("year"), "b.host_nation", "b.champion",
                    "b.runner_up", F.col("b.total_goals").cast("int").alias("total_goals"), "b.attendance"))
    numbered = number_rows(rows, ["competition", "year"], "edition_id")
    return conform(numbered, CONTRACTS["dim_tournament_edition"])


def edition_keys(dim_edition_df: DataFrame) -> DataFrame:
    """(competition, year as bigint, edition_id) for lookups from the feeds."""
    return dim_edition_df.select(F.col("competition").alias("__ed_comp"),
                                 F.col("year").cast("bigint").alias("__ed_year"), "edition_id")


def with_edition_id(df: DataFrame, dim_edition_df: DataFrame, competition: str = "competition",
                    year: str = "year") -> DataFrame:
    """Add edition_id of (competition, year); null when the dimension has no such edition."""
    keys = edition_keys(dim_edition_df)
    return (df.join(keys, (df[competition] == keys["__ed_comp"]) & (df[year] == keys["__ed_year"]), "left")
            .drop("__ed_comp", "__ed_year"))


def with_country_id(df: DataFrame, dim_country_df: DataFrame, name: str, out: str = "country_id") -> DataFrame:
    """Add ``out``: the country_id of canonical name column ``name``; null when not in the dimension."""
    keys = dim_country_df.select(F.col("country_name").alias(f"__cn_{out}"), F.col("country_id").alias(out))
    return df.join(keys, df[name] == keys[f"__cn_{out}"], "left").drop(f"__cn_{out}")


# -- players -----------------------------------------------------------------------------

def dim_player(player_stats: DataFrame, aliases: DataFrame, dim_country_df: DataFrame) -> DataFrame:
    """Distinct (player name, country id, position, club); nulls count as equal.

    The feed is reduced to distinct spellings before any lookup, so the joins and the second
    distinct see far fewer rows than the snapshot feed holds.
    """
    lookup = prepare_aliases(aliases)
    spellings = player_stats.select("player", "team_country", "position", "club").distinct()
    named = canonicalize(spellings, "team_country", lookup, out="country_name")
    rows = (with_country_id(named, dim_country_df, "country_name")
            .select(F.col("player").alias("player_name"), "country_id", "position", "club").distinct())
    numbered = number_rows(rows, ["player_name", "country_id", "position", "club"], "player_id")
    return conform(numbered, CONTRACTS["dim_player"])


# -- facts -------------------------------------------------------------------------------

def split_match_dates(match_results: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows with match_date, quarantined rows with reason 'bad_date').

    A row loads when its date text is null or a real yyyy-MM-dd day.
    """
    dated = match_results.withColumn("match_date", strict_iso_date("date"))
    bad = F.col("date").isNotNull() & F.col("match_date").isNull()
    good = dated.where(~bad)
    quarantine = dated.where(bad).drop("match_date").withColumn("reason", F.lit("bad_date"))
    return good, quarantine


def match_fact_rows(match_results: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                    dim_edition_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact rows without match_id, quarantined rows) for a batch of match results."""
    lookup = prepare_aliases(aliases)
    good, quarantine = split_match_dates(match_results)
    named = canonicalize(canonicalize(good, "team1", lookup, out="home_name"), "team2", lookup, out="away_name")
    keyed = with_country_id(with_country_id(named, dim_country_df, "home_name", "home_country_id"),
                            dim_country_df, "away_name", "away_country_id")
    rows = with_edition_id(keyed, dim_edition_df).select(
        "edition_id", "home_country_id", "away_country_id",
        F.col("score1").cast("int").alias("home_score"), F.col("score2").cast("int").alias("away_score"),
        "stage", "venue", "match_date", "notes")
    return rows, quarantine


def fact_matches(match_results: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                 dim_edition_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(fact_matches, quarantine): every result row with a null or valid date, keyed."""
    rows, quarantine = match_fact_rows(match_results, aliases, dim_country_df, dim_edition_df)
    numbered = number_rows(rows, [], "match_id")
    return conform(numbered, CONTRACTS["fact_matches"]), quarantine


def fact_player_stats(player_stats: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                      dim_player_df: DataFrame, dim_edition_df: DataFrame,
                      load_date: dt.date | str | None = None) -> DataFrame:
    """Latest snapshot of each player per competition edition, one row per matching dim_player
    row (name and country id, plain equality), keyed by player and edition."""
    lookup = prepare_aliases(aliases)
    latest = canonicalize(latest_snapshots(player_stats), "team_country", lookup, out="country_name")
    with_country = with_country_id(latest, dim_country_df, "country_name")
    players = dim_player_df.select(F.col("player_name").alias("__pl_name"),
                                   F.col("country_id").alias("__pl_country"), "player_id")
    matched = with_country.join(
        players, (with_country["player"] == players["__pl_name"])
        & (with_country["country_id"] == players["__pl_country"]), "left")
    rows = with_edition_id(matched, dim_edition_df).select(
        "player_id", "edition_id", F.col("goals").cast("int").alias("goals"),
        F.col("assists").cast("int").alias("assists"), F.col("pens_made").cast("int").alias("penalties"),
        F.col("games").cast("int").alias("matches_played"), _date(load_date).alias("stat_date"))
    numbered = number_rows(rows, [], "stat_id")
    return conform(numbered, CONTRACTS["fact_player_stats"])


def fact_team_stats(squad_stats: DataFrame, aliases: DataFrame, dim_country_df: DataFrame,
                    dim_edition_df: DataFrame, load_date: dt.date | str | None = None) -> DataFrame:
    """One row per squad statistics row, keyed by the canonical ``team_country`` and edition.

    Possession and age become decimals rounded half away from zero; a value that does not fit
    its decimal fails the job (ANSI casts).
    """
    lookup = prepare_aliases(aliases)
    named = canonicalize(squad_stats, "team_country", lookup, out="country_name")
    rows = with_edition_id(with_country_id(named, dim_country_df, "country_name"), dim_edition_df).select(
        "country_id", "edition_id", F.col("goals").cast("int").alias("goals_for"),
        F.col("goals_against").cast("int").alias("goals_against"), F.col("shots").cast("int").alias("shots"),
        F.col("possession").cast("decimal(5,2)").alias("possession_pct"),
        F.col("cards_yellow").cast("int").alias("yellow_cards"), F.col("cards_red").cast("int").alias("red_cards"),
        F.col("avg_age").cast("decimal(4,1)").alias("squad_age_avg"),
        F.lit(None).cast("decimal(12,2)").alias("market_value"), _date(load_date).alias("stat_date"))
    numbered = number_rows(rows, [], "team_stat_id")
    return conform(numbered, CONTRACTS["fact_team_stats"])


# -- loading -----------------------------------------------------------------------------

class WarehouseBuild:
    """Builds and writes the warehouse tables of one feed folder into one warehouse folder."""

    def __init__(self, spark: SparkSession, feeds_root: str, warehouse_root: str,
                 load_date: dt.date | str | None = None):
        self.spark = spark
        self.feeds = Feeds(spark, feeds_root)
        self.warehouse = Warehouse(spark, warehouse_root)
        self.load_date = load_date

    def quarantine_path(self, name: str) -> str:
        return f"{self.warehouse.root}/quarantine_{name}"

    def build_dim_country(self) -> DataFrame:
        f = self.feeds
        return self.warehouse.replace("dim_country", dim_country(f.entrants, f.team_features, f.match_results,
                                                                 f.team_aliases))

    def build_dim_edition(self) -> DataFrame:
        return self.warehouse.replace("dim_tournament_edition", dim_edition(self.feeds.editions))

    def build_dim_player(self) -> DataFrame:
        return self.warehouse.replace("dim_player", dim_player(
            self.feeds.player_stats, self.feeds.team_aliases, self.warehouse.read("dim_country")))

    def build_fact_matches(self, match_results: DataFrame | None = None) -> DataFrame:
        w = self.warehouse
        fact, quarantine = fact_matches(match_results if match_results is not None else self.feeds.match_results,
                                        self.feeds.team_aliases, w.read("dim_country"),
                                        w.read("dim_tournament_edition"))
        quarantine.write.mode("overwrite").parquet(self.quarantine_path("matches"))
        return w.replace("fact_matches", fact, numbered=True)

    def append_matches(self, batch: DataFrame) -> DataFrame:
        """Append a batch of results: keys continue after the current maximum, old rows stay."""
        w = self.warehouse
        rows, quarantine = match_fact_rows(batch, self.feeds.team_aliases, w.read("dim_country"),
                                           w.read("dim_tournament_edition"))
        quarantine.write.mode("append").parquet(self.quarantine_path("matches"))
        return w.append("fact_matches", rows)

    def build_fact_player_stats(self) -> DataFrame:
        w = self.warehouse
        return w.replace("fact_player_stats", fact_player_stats(
            self.feeds.player_stats, self.feeds.team_aliases, w.read("dim_country"), w.read("dim_player"),
            w.read("dim_tournament_edition"), self.load_date), numbered=True)

    def build_fact_team_stats(self) -> DataFrame:
        w = self.warehouse
        return w.replace("fact_team_stats", fact_team_stats(
            self.feeds.squad_stats, self.feeds.team_aliases, w.read("dim_country"),
            w.read("dim_tournament_edition"), self.load_date), numbered=True)

    def build_all(self) -> None:
        """Dimensions, then facts. Each replacement empties the tables that refer to it."""
        self.build_dim_country()
        self.build_dim_edition()
        self.build_dim_player()
        self.build_fact_matches()
        self.build_fact_player_stats()
        self.build_fact_team_stats()


# -- jobs over a feed folder -------------------------------------------------------------

def _build(spark: SparkSession, root: str) -> WarehouseBuild:
    from matchfold.session import scratch_path
    return WarehouseBuild(spark, root, scratch_path(spark, "warehouse"))


def country_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the country dimension of the feeds in ``root``; return it as stored."""
    return _build(spark, root).build_dim_country()


def edition_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the edition dimension; return it as stored."""
    return _build(spark, root).build_dim_edition()


def player_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Build countries, then the player dimension; return it as stored."""
    b = _build(spark, root)
    b.build_dim_country()
    return b.build_dim_player()


def match_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build countries and editions, then the match fact; return it as stored."""
    b = _build(spark, root)
    b.build_dim_country()
    b.build_dim_edition()
    return b.build_fact_matches()


def player_stat_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build the dimensions, then the player statistics fact; return it as stored."""
    b = _build(spark, root)
    b.build_dim_country()
    b.build_dim_edition()
    b.build_dim_player()
    return b.build_fact_player_stats()


def team_stat_facts(spark: SparkSession, root: str) -> DataFrame:
    """Build countries and editions, then the team statistics fact; return it as stored."""
    b = _build(spark, root)
    b.build_dim_country()
    b.build_dim_edition()
    return b.build_fact_team_stats()


# -- reference SQL -------------------------------------------------------------------------
# The same tables stated in plain SQL over the feed tables (used by the test suite).

# Common SQL: the alias map with one row per raw spelling.
ALIAS_CTE = ("alias AS (SELECT raw_name, min(canonical_name) AS canonical_name FROM team_aliases "
             "WHERE raw_name IS NOT NULL GROUP BY raw_name)")


COUNTRY_NAMES_CTE = f"""{ALIAS_CTE},
country_src AS (
  SELECT team AS raw, 1 AS source, confederation, CAST(fifa_rank AS INTEGER) AS fifa_rank FROM entrants
  UNION ALL SELECT team, 2, NULL, NULL FROM team_features
  UNION ALL SELECT team1, 3, NULL, NULL FROM match_results
  UNION ALL SELECT team2, 4, NULL, NULL FROM match_results),
country_named AS (
  SELECT coalesce(al.canonical_name, s.raw) AS country_name, s.source, s.confederation, s.fifa_rank
  FROM country_src s LEFT JOIN alias al ON s.raw = al.raw_name),
country_rows AS (
  SELECT country_name,
         first({{'c': confederation, 'r': fifa_rank}} ORDER BY confederation NULLS FIRST, fifa_rank NULLS FIRST)
           FILTER (WHERE source = 1) AS attrs
  FROM country_named GROUP BY country_name),
dim_country AS (
  SELECT row_number() OVER (ORDER BY country_name) AS country_id, country_name,
         attrs.c AS confederation, attrs.r AS fifa_rank FROM country_rows)"""

LATEST_SNAPSHOTS_CTE = """latest AS (
  SELECT player, team_country, position, club, competition, year,
         arg_max({'goals': goals, 'assists': assists, 'pens_made': pens_made, 'games': games,
                  'matchday': matchday, 'as_of': as_of, 'ingested_at': ingested_at},
                 {'m': matchday, 'i': ingested_at, 'g': coalesce(goals, -9223372036854775807),
                  'a': coalesce(assists, -9223372036854775807), 'p': coalesce(pens_made, -9223372036854775807),
                  'gm': coalesce(games, -9223372036854775807), 'o': as_of}) AS s
  FROM player_stats GROUP BY ALL),
snap AS (
  SELECT player, team_country, position, club, competition, year, s.goals, s.assists, s.pens_made, s.games,
         s.matchday, s.as_of, s.ingested_at FROM latest)"""

EDITION_CTE = """editions_src AS (
  SELECT competition, year, 0 AS priority, edition, host AS host_nation, champion, runner_up,
         goals AS total_goals, attendance FROM editions
  UNION ALL SELECT 'GC', 2026, 1, NULL, 'Joint hosts', NULL, NULL, NULL, NULL),
editions_best AS (
  SELECT competition, year,
         arg_min({'h': host_nation, 'c': champion, 'r': runner_up, 'g': total_goals, 'a': attendance},
                 {'p': priority, 'e': edition}) AS b
  FROM editions_src GROUP BY competition, year),
dim_edition AS (
  SELECT row_number() OVER (ORDER BY competition NULLS FIRST, year NULLS FIRST) AS edition_id, competition,
         CAST(year AS INTEGER) AS year, b.h AS host_nation, b.c AS champion, b.r AS runner_up,
         CAST(b.g AS INTEGER) AS total_goals, b.a AS attendance FROM editions_best)"""

PLAYER_CTE = """player_spellings AS (SELECT DISTINCT player, team_country, position, club FROM player_stats),
player_rows AS (
  SELECT DISTINCT sp.player AS player_name, d.country_id, sp.position, sp.club
  FROM player_spellings sp LEFT JOIN alias a ON sp.team_country = a.raw_name
  LEFT JOIN dim_country d ON coalesce(a.canonical_name, sp.team_country) = d.country_name),
dim_player AS (
  SELECT row_number() OVER (ORDER BY player_name NULLS FIRST, country_id NULLS FIRST, position NULLS FIRST,
                                     club NULLS FIRST) AS player_id,
         player_name, country_id, position, club, CAST(NULL AS DATE) AS date_of_birth FROM player_rows)"""

DIM_COUNTRY_SQL = f"WITH {COUNTRY_NAMES_CTE} SELECT country_id, country_name, confederation, fifa_rank FROM dim_country"

DIM_EDITION_SQL = f"WITH {EDITION_CTE} SELECT * FROM dim_edition"

DIM_PLAYER_SQL = f"WITH {COUNTRY_NAMES_CTE}, {PLAYER_CTE} SELECT * FROM dim_player"

_VALID_DATE = ("(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date)")

FACT_MATCHES_SQL = f"""WITH {COUNTRY_NAMES_CTE}, {EDITION_CTE},
good AS (SELECT * FROM match_results WHERE date IS NULL OR {_VALID_DATE}),
fact_rows AS (
  SELECT e.edition_id, h.country_id AS home_country_id, w.country_id AS away_country_id,
         CAST(g.score1 AS INTEGER) AS home_score, CAST(g.score2 AS INTEGER) AS away_score, g.stage, g.venue,
         CAST(try_strptime(g.date, '%Y-%m-%d') AS DATE) AS match_date, g.notes
  FROM good g LEFT JOIN alias a1 ON g.team1 = a1.raw_name LEFT JOIN alias a2 ON g.team2 = a2.raw_name
  LEFT JOIN dim_country h ON coalesce(a1.canonical_name, g.team1) = h.country_name
  LEFT JOIN dim_country w ON coalesce(a2.canonical_name, g.team2) = w.country_name
  LEFT JOIN dim_edition e ON g.competition = e.competition AND g.year = e.year)
SELECT row_number() OVER () AS match_id, *
FROM fact_rows"""

FACT_TEAM_STATS_SQL = f"""WITH {COUNTRY_NAMES_CTE}, {EDITION_CTE},
fact_rows AS (
  SELECT d.country_id, e.edition_id, CAST(s.goals AS INTEGER) AS goals_for,
         CAST(s.goals_against AS INTEGER) AS goals_against, CAST(s.shots AS INTEGER) AS shots,
         CAST(s.possession AS DECIMAL(5,2)) AS possession_pct, CAST(s.cards_yellow AS INTEGER) AS yellow_cards,
         CAST(s.cards_red AS INTEGER) AS red_cards, CAST(s.avg_age AS DECIMAL(4,1)) AS squad_age_avg,
         CAST(NULL AS DECIMAL(12,2)) AS market_value, current_date AS stat_date
  FROM squad_stats s LEFT JOIN alias a ON s.team_country = a.raw_name
  LEFT JOIN dim_country d ON coalesce(a.canonical_name, s.team_country) = d.country_name
  LEFT JOIN dim_edition e ON s.competition = e.competition AND s.year = e.year)
SELECT row_number() OVER () AS team_stat_id, *
FROM fact_rows"""

FACT_PLAYER_STATS_SQL = f"""WITH {COUNTRY_NAMES_CTE}, {EDITION_CTE}, {PLAYER_CTE}, {LATEST_SNAPSHOTS_CTE},
fact_rows AS (
  SELECT p.player_id, e.edition_id, CAST(s.goals AS INTEGER) AS goals, CAST(s.assists AS INTEGER) AS assists,
         CAST(s.pens_made AS INTEGER) AS penalties, CAST(s.games AS INTEGER) AS matches_played,
         current_date AS stat_date
  FROM snap s LEFT JOIN alias a ON s.team_country = a.raw_name
  LEFT JOIN dim_country d ON coalesce(a.canonical_name, s.team_country) = d.country_name
  LEFT JOIN dim_player p ON s.player = p.player_name AND d.country_id = p.country_id
  LEFT JOIN dim_edition e ON s.competition = e.competition AND s.year = e.year)
SELECT row_number() OVER () AS stat_id, *
FROM fact_rows"""
