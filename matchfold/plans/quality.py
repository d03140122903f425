"""Data-quality reports on the raw feeds: name reconciliation, key and reference checks,
strict and lenient parsing, type conformance and null profiles.

Each report is a DataFrame built from combinable aggregates and joins against small,
deduplicated key sets; none of them gathers a table on one task. The ``*_SQL`` constants state
the same results in plain SQL over the feed tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.functions.expressions import lenient_number, strict_iso_date
from matchfold.operators.names import audit_aliases, canonicalize, prepare_aliases
from matchfold.plans.warehouse import (ALIAS_CTE, COUNTRY_NAMES_CTE, PLAYER_CTE, country_rows, dim_country,
                                       dim_player)
from matchfold.operators.keys import number_rows
from matchfold.session import scratch_path
from matchfold.sources.feeds import Feeds

# -- names ---------------------------------------------------------------------------------

def raw_team_spellings(feeds: Feeds) -> DataFrame:
    """Every distinct raw team spelling seen in the feeds (one column ``raw_name``).

    Each source is reduced to its distinct spellings before the union, so the final distinct
    only sees a small set per source.
    """
    sources = [
        feeds.entrants.select(F.col("team").alias("raw_name")),
        feeds.team_features.select(F.col("team").alias("raw_name")),
        feeds.match_results.select(F.explode(F.array("team1", "team2")).alias("raw_name")),
        feeds.squad_stats.select(F.col("team_country").alias("raw_name")),
        feeds.player_stats.select(F.col("team_country").alias("raw_name")),
        feeds.fixtures.select(F.explode(F.array("team1", "team2")).alias("raw_name")),
    ]
    out = sources[0].distinct()
    for s in sources[1:]:
        out = out.unionByName(s.distinct())
    return out.distinct()


def canonical_team_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw spelling with its canonical name and whether the alias map listed it."""
    feeds = Feeds(spark, root)
    lookup = prepare_aliases(feeds.team_aliases)
    return canonicalize(raw_team_spellings(feeds), "raw_name", lookup, out="canonical_name", mapped="mapped")


CANONICAL_TEAM_NAMES_SQL = f"""
WITH {ALIAS_CTE},
raw AS (
  SELECT team AS raw_name FROM entrants UNION SELECT team FROM team_features
  UNION SELECT team1 FROM match_results UNION SELECT team2 FROM match_results
  UNION SELECT team_country FROM squad_stats UNION SELECT team_country FROM player_stats
  UNION SELECT team1 FROM fixtures UNION SELECT team2 FROM fixtures)
SELECT r.raw_name, coalesce(a.canonical_name, r.raw_name) AS canonical_name, a.raw_name IS NOT NULL AS mapped
FROM raw r LEFT JOIN alias a ON r.raw_name = a.raw_name
"""


#: A letter outside ASCII; dashes, quotes and other signs are none.
ACCENTED = r"[^\x00-\x7F\P{L}]"


def accented_positions(name: Column) -> Column:
    """Positions of the letters outside ASCII."""
    letters = F.split(name, "")
    return F.filter(F.sequence(F.lit(0), F.length(name) - 1), lambda at: F.get(letters, at).rlike(ACCENTED))


def without_positions(name: Column, positions: Column) -> Column:
    """The name without the characters at some positions."""
    return F.array_join(F.transform(F.split(name, ""), lambda letter, at: F.when(F.array_contains(positions, at), "").otherwise(letter)), "")


def repair_names(df: DataFrame, column: str, aliases: DataFrame, out: str) -> DataFrame:
    """Add ``out``: ``column`` repaired to the first (by code point) canonical name that equals it but for
    the name's letters outside ASCII, each of which may be any character; unchanged when there is none;
    null stays null.

    Names share few sets of accented positions. Each spelling is looked up once per set of its length, by
    the characters that remain, so spellings never meet names that differ elsewhere. Repairs are decided
    once per distinct spelling and joined back.
    """
    names = (aliases.select(F.col("canonical_name").alias("value")).where(F.col("value").rlike(ACCENTED)).distinct()
             .withColumn("chars", F.length("value")).withColumn("positions", accented_positions(F.col("value")))
             .withColumn("rest", without_positions(F.col("value"), F.col("positions"))))
    spellings = (df.select(F.col(column).alias("__spelling")).where(F.col("__spelling").isNotNull()).distinct()
                 .withColumn("chars", F.length("__spelling")))
    matches = (spellings.join(names.select("chars", "positions").distinct(), "chars")
               .withColumn("rest", without_positions(F.col("__spelling"), F.col("positions")))
               .join(names, ["chars", "positions", "rest"])
               .groupBy("__spelling").agg(F.min("value").alias("__repaired")))
    joined = df.join(matches, df[column] == matches["__spelling"], "left")
    return joined.withColumn(out, F.coalesce("__repaired", column)).drop("__spelling", "__repaired")


def repaired_feature_names(spark: SparkSession, root: str) -> DataFrame:
    """Team names of the feature feed before and after pattern repair."""
    feeds = Feeds(spark, root)
    tf = feeds.team_features.select("version", "competition", F.col("team").alias("team_before"))
    return repair_names(tf, "team_before", feeds.team_aliases, "team")


REPAIR_DAMAGED_NAMES_SQL = r"""
WITH pairs AS (
  SELECT DISTINCT canonical_name AS value,
         regexp_replace(regexp_replace(canonical_name, '([\\%_])', '\\\1', 'g'), '[^\x00-\x7F\PL]', '_', 'g') AS pattern
  FROM team_aliases WHERE regexp_matches(canonical_name, '[^\x00-\x7F\PL]')),
fix AS (
  SELECT t.team, min(p.value) AS value
  FROM (SELECT DISTINCT team FROM team_features WHERE team IS NOT NULL) t
  JOIN pairs p ON length(t.team) = length(p.value) AND t.team LIKE p.pattern ESCAPE '\' GROUP BY t.team)
SELECT f.version, f.competition, f.team AS team_before, coalesce(x.value, f.team) AS team
FROM team_features f LEFT JOIN fix x ON f.team = x.team
"""


def alias_audit(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the alias map: null or repeated raw names, null targets, unresolved chains."""
    return audit_aliases(Feeds(spark, root).team_aliases)


ALIAS_MAP_AUDIT_SQL = """
WITH a AS (SELECT raw_name, canonical_name FROM team_aliases),
dup AS (SELECT raw_name FROM a WHERE raw_name IS NOT NULL GROUP BY raw_name HAVING count(*) > 1),
mover AS (SELECT DISTINCT raw_name FROM a WHERE raw_name IS NOT NULL AND canonical_name IS NOT NULL
          AND raw_name <> canonical_name)
SELECT raw_name, canonical_name, 'null_raw' AS issue FROM a WHERE raw_name IS NULL
UNION ALL SELECT raw_name, canonical_name, 'null_canonical' FROM a WHERE canonical_name IS NULL
UNION ALL SELECT raw_name, canonical_name, 'duplicate_raw' FROM a WHERE raw_name IN (SELECT raw_name FROM dup)
UNION ALL SELECT raw_name, canonical_name, 'chained' FROM a
  WHERE canonical_name IN (SELECT raw_name FROM mover) AND (raw_name IS NULL OR raw_name <> canonical_name)
"""


# -- countries -----------------------------------------------------------------------------

def country_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Canonical countries numbered 1..n in code-point order of their names."""
    f = Feeds(spark, root)
    rows = country_rows(f.entrants, f.team_features, f.match_results, f.team_aliases).select("country_name")
    return number_rows(rows, ["country_name"], "country_id").select("country_id", "country_name")


NUMBER_COUNTRIES_SQL = f"WITH {COUNTRY_NAMES_CTE} SELECT country_id, country_name FROM dim_country"



def new_countries(match_results: DataFrame, entrants: DataFrame, team_features: DataFrame,
                  aliases: DataFrame) -> DataFrame:
    """Canonical match-result names not yet known from entrants or team features, with the side
    they first appear on ('team1' if ever home) and how many result rows mention them."""
    lookup = prepare_aliases(aliases)
    named = canonicalize(canonicalize(match_results.select("team1", "team2"), "team1", lookup),
                         "team2", lookup)
    per_row = named.select(F.explode(F.array_distinct(F.array("team1", "team2"))).alias("country_name"),
                           F.col("team1").alias("__home"))
    counts = per_row.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("matches"),
        F.max((F.col("country_name") == F.col("__home")).cast("int")).alias("__as_home"))
    known = canonicalize(entrants.select(F.col("team").alias("n")).unionByName(
        team_features.select(F.col("team").alias("n"))).distinct(), "n", lookup).distinct()
    return (counts.join(known, counts["country_name"] == known["n"], "left_anti")
            .select("country_name", F.when(F.col("__as_home") == 1, "team1").otherwise("team2").alias("first_source"),
                    "matches"))


def new_country_candidates(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return new_countries(f.match_results, f.entrants, f.team_features, f.team_aliases)


NEW_COUNTRY_CANDIDATES_SQL = f"""
WITH {ALIAS_CTE},
m AS (SELECT coalesce(a1.canonical_name, m.team1) AS c1, coalesce(a2.canonical_name, m.team2) AS c2
      FROM match_results m LEFT JOIN alias a1 ON m.team1 = a1.raw_name LEFT JOIN alias a2 ON m.team2 = a2.raw_name),
sides AS (SELECT c1 AS name, true AS home FROM m UNION ALL SELECT c2, false FROM m WHERE c2 <> c1),
known AS (SELECT coalesce(a.canonical_name, k.team) AS name
          FROM (SELECT team FROM entrants UNION ALL SELECT team FROM team_features) k
          LEFT JOIN alias a ON k.team = a.raw_name)
SELECT name AS country_name, CASE WHEN bool_or(home) THEN 'team1' ELSE 'team2' END AS first_source,
       count(*) AS matches
FROM sides WHERE name NOT IN (SELECT name FROM known) GROUP BY name
"""


def unmatched_scoring(team_features: DataFrame, entrants: DataFrame, match_results: DataFrame,
                      aliases: DataFrame) -> DataFrame:
    """Scoring rows (null winner) whose canonical team is not a known country, where known
    countries come from entrants, labelled feature rows and match results."""
    labelled = team_features.where(F.col("winner").isNotNull())
    known = country_rows(entrants, labelled, match_results, aliases).select("country_name")
    lookup = prepare_aliases(aliases)
    scoring = canonicalize(team_features.where(F.col("winner").isNull()).select("competition", "version", "team"),
                           "team", lookup, out="canonical_name")
    return scoring.join(known, scoring["canonical_name"] == known["country_name"], "left_anti")


def unmatched_scoring_teams(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return unmatched_scoring(f.team_features, f.entrants, f.match_results, f.team_aliases)


UNMATCHED_SCORING_TEAMS_SQL = f"""
WITH {ALIAS_CTE},
known AS (
  SELECT coalesce(a.canonical_name, k.raw) AS name FROM (
    SELECT team AS raw FROM entrants UNION ALL SELECT team FROM team_features WHERE winner IS NOT NULL
    UNION ALL SELECT team1 FROM match_results UNION ALL SELECT team2 FROM match_results) k
  LEFT JOIN alias a ON k.raw = a.raw_name)
SELECT t.competition, t.version, t.team, coalesce(a.canonical_name, t.team) AS canonical_name
FROM team_features t LEFT JOIN alias a ON t.team = a.raw_name
WHERE t.winner IS NULL AND coalesce(a.canonical_name, t.team) NOT IN (SELECT name FROM known)
"""


# -- editions ------------------------------------------------------------------------------

def edition_duplicates(editions: DataFrame) -> DataFrame:
    """(competition, year) pairs held by several feed rows, with their ids and the columns whose
    values disagree (nulls equal)."""
    others = [c for c in editions.columns if c not in ("competition", "year", "edition")]
    dup_keys = (editions.groupBy("competition", "year").agg(F.count(F.lit(1)).alias("rows"))
                .where("rows > 1"))
    dups = editions.join(dup_keys, [editions["competition"].eqNullSafe(dup_keys["competition"]),
                                    editions["year"].eqNullSafe(dup_keys["year"])], "left_semi")
    aggs = [F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("edition")).alias("editions")]
    for c in others:
        aggs.append((
            (F.min(c) != F.max(c))
            | ((F.count_if(F.col(c).isNull()) > 0) & (F.count(c) > 0))
        ).alias(f"__d_{c}"))
    grouped = dups.groupBy("competition", "year").agg(*aggs)
    differing = F.array_compact(F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in others]))
    return grouped.select("competition", "year", "rows", "editions", F.array_sort(differing).alias("differing"))


def edition_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return edition_duplicates(Feeds(spark, root).editions)


_EDITION_ATTRIBUTES = ["host", "champion", "runner_up", "third_place", "fourth_place", "teams", "matches", "goals",
                       "goals_per_match", "attendance", "top_scorer", "top_scorer_country", "top_scorer_goals",
                       "start_date", "end_date", "final_city", "host_won", "format"]

EDITION_KEY_VIOLATIONS_SQL = f"""
WITH d AS (SELECT competition, year FROM editions GROUP BY competition, year HAVING count(*) > 1)
SELECT e.competition, e.year, count(*) AS rows, list_sort(list(e.edition)) AS editions,
       list_sort(list_filter([{", ".join(
    f"CASE WHEN count(DISTINCT e.{c}) + max(CASE WHEN e.{c} IS NULL THEN 1 ELSE 0 END) > 1 THEN '{c}' END"
    for c in _EDITION_ATTRIBUTES)}], lambda x: x IS NOT NULL)) AS differing
FROM editions e JOIN d ON e.competition IS NOT DISTINCT FROM d.competition AND e.year IS NOT DISTINCT FROM d.year
GROUP BY e.competition, e.year
"""


def orphan_references(editions: DataFrame, match_results: DataFrame, team_features: DataFrame,
                      squad_stats: DataFrame, top_scorers: DataFrame) -> DataFrame:
    """References to editions missing from the editions feed, counted per table and reference.

    Each table is first reduced to counts per distinct reference; only those small sets meet
    the edition keys.
    """
    pairs = editions.select("competition", "year").distinct()
    ids = editions.select(F.col("edition").alias("__id")).distinct()

    def missing_pairs(name: str, df: DataFrame, year_col: str) -> DataFrame:
        refs = (df.where(F.col("competition").isNotNull() & F.col(year_col).isNotNull())
                .groupBy(F.col("competition"), F.col(year_col).alias("year"))
                .agg(F.count(F.lit(1)).alias("rows")))
        return (refs.join(pairs, ["competition", "year"], "left_anti")
                .select(F.lit(name).alias("table_name"), "competition", "year",
                        F.lit(None).cast("bigint").alias("edition"), "rows"))

    id_refs = (top_scorers.where(F.col("edition").isNotNull())
               .groupBy("competition", "year", "edition").agg(F.count(F.lit(1)).alias("rows")))
    missing_ids = (id_refs.join(ids, id_refs["edition"] == ids["__id"], "left_anti")
                   .select(F.lit("top_scorers").alias("table_name"), "competition", "year", "edition", "rows"))
    return (missing_pairs("match_results", match_results, "year")
            .unionByName(missing_pairs("team_features", team_features, "version"))
            .unionByName(missing_pairs("squad_stats", squad_stats, "year"))
            .unionByName(missing_pairs("top_scorers", top_scorers, "year"))
            .unionByName(missing_ids))


def orphan_edition_references(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return orphan_references(f.editions, f.match_results, f.team_features, f.squad_stats, f.top_scorers)


ORPHAN_EDITION_REFERENCES_SQL = """
WITH pairs AS (SELECT DISTINCT competition, year FROM editions)
SELECT 'match_results' AS table_name, competition, year, CAST(NULL AS BIGINT) AS edition, count(*) AS rows
  FROM match_results m WHERE competition IS NOT NULL AND year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.competition = m.competition AND p.year = m.year)
  GROUP BY competition, year
UNION ALL
SELECT 'team_features', competition, version, NULL, count(*) FROM team_features t
  WHERE competition IS NOT NULL AND version IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.competition = t.competition AND p.year = t.version)
  GROUP BY competition, version
UNION ALL
SELECT 'squad_stats', competition, year, NULL, count(*) FROM squad_stats s
  WHERE competition IS NOT NULL AND year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.competition = s.competition AND p.year = s.year)
  GROUP BY competition, year
UNION ALL
SELECT 'top_scorers', competition, year, NULL, count(*) FROM top_scorers s
  WHERE competition IS NOT NULL AND year IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.competition = s.competition AND p.year = s.year)
  GROUP BY competition, year
UNION ALL
SELECT 'top_scorers', competition, year, edition, count(*) FROM top_scorers s
  WHERE edition IS NOT NULL AND edition NOT IN (SELECT edition FROM editions)
  GROUP BY competition, year, edition
"""


def host_checks(editions: DataFrame) -> DataFrame:
    """Reported host-won flag of finished editions against host and champion."""
    derived = F.when(F.col("host").isNull(), F.lit(None).cast("string")) \
        .when(F.col("host") == F.col("champion"), "Yes").otherwise("No")
    return (editions.where(F.col("champion").isNotNull())
            .select("edition", "competition", "year", "host", "champion", "host_won", derived.alias("derived"))
            .withColumn("consistent", F.col("host_won") == F.col("derived")))


def host_results(spark: SparkSession, root: str) -> DataFrame:
    return host_checks(Feeds(spark, root).editions)


HOST_RESULTS_SQL = """
SELECT edition, competition, year, host, champion, host_won,
       CASE WHEN host IS NULL THEN NULL WHEN host = champion THEN 'Yes' ELSE 'No' END AS derived,
       host_won = (CASE WHEN host IS NULL THEN NULL WHEN host = champion THEN 'Yes' ELSE 'No' END) AS consistent
FROM editions WHERE champion IS NOT NULL
"""


# -- parsing -------------------------------------------------------------------------------

def match_date_report(match_results: DataFrame) -> DataFrame:
    """Each distinct date text with its strict parse, validity and row count."""
    counts = match_results.groupBy(F.col("date").alias("date_text")).agg(F.count(F.lit(1)).alias("rows"))
    parsed = strict_iso_date("date_text")
    return counts.select("date_text", parsed.alias("match_date"),
                         (F.col("date_text").isNull() | parsed.isNotNull()).alias("valid"), "rows")


def parse_match_dates(spark: SparkSession, root: str) -> DataFrame:
    return match_date_report(Feeds(spark, root).match_results)


PARSE_MATCH_DATES_SQL = """
SELECT date AS date_text,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date
            THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS match_date,
       date IS NULL OR (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND strftime(try_strptime(date, '%Y-%m-%d'), '%Y-%m-%d') = date) AS valid,
       count(*) AS rows
FROM match_results GROUP BY date
"""


def fixture_rank_report(fixtures: DataFrame) -> DataFrame:
    """Each distinct rank text of both fixture sides with its lenient numeric value and cell count."""
    cells = fixtures.select(F.explode(F.array("team1_fifa_rank", "team2_fifa_rank")).alias("rank_text"))
    counts = cells.groupBy("rank_text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.select("rank_text", lenient_number("rank_text").alias("rank_value"), "rows")


def coerce_fixture_ranks(spark: SparkSession, root: str) -> DataFrame:
    return fixture_rank_report(Feeds(spark, root).fixtures)


COERCE_FIXTURE_RANKS_SQL = """
WITH cells AS (SELECT team1_fifa_rank AS t FROM fixtures UNION ALL SELECT team2_fifa_rank FROM fixtures)
SELECT t AS rank_text,
       CASE WHEN regexp_full_match(trim(t, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(t, ' ') AS DOUBLE) END AS rank_value,
       count(*) AS rows
FROM cells GROUP BY t
"""


def conformed_team_stats(squad_stats: DataFrame) -> DataFrame:
    """Squad statistics cast to the warehouse types; values that do not fit become null and are
    flagged. Decimals round half away from zero, the integer xG half to even."""
    poss = F.col("possession").try_cast("decimal(5,2)")
    age = F.col("avg_age").try_cast("decimal(4,1)")
    xg = F.bround("xg", 0).try_cast("int")
    overflow = ((F.col("possession").isNotNull() & poss.isNull())
                | (F.col("avg_age").isNotNull() & age.isNull())
                | (F.col("xg").isNotNull() & xg.isNull()))
    return squad_stats.select("team_country", "competition", "year", poss.alias("possession_pct"),
                              age.alias("squad_age_avg"), xg.alias("xg_int"), overflow.alias("overflow"))


def conform_team_stat_types(spark: SparkSession, root: str) -> DataFrame:
    return conformed_team_stats(Feeds(spark, root).squad_stats)


CONFORM_TEAM_STAT_TYPES_SQL = """
SELECT team_country, competition, year, TRY_CAST(possession AS DECIMAL(5,2)) AS possession_pct,
       TRY_CAST(avg_age AS DECIMAL(4,1)) AS squad_age_avg, TRY_CAST(round_even(xg, 0) AS INTEGER) AS xg_int,
       (possession IS NOT NULL AND TRY_CAST(possession AS DECIMAL(5,2)) IS NULL)
       OR (avg_age IS NOT NULL AND TRY_CAST(avg_age AS DECIMAL(4,1)) IS NULL)
       OR (xg IS NOT NULL AND TRY_CAST(round_even(xg, 0) AS INTEGER) IS NULL) AS overflow
FROM squad_stats
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, null cells (NaN counted as null) and whether the column is wholly null.

    One pass computes every column's count; the result is turned into rows afterwards.
    """
    floats = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def is_missing(c: str):
        return F.col(c).isNull() | F.isnan(c) if c in floats else F.col(c).isNull()

    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(is_missing(c)).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    entries = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                                  for i, c in enumerate(df.columns)]))
    return (counts.select(F.col("__rows").alias("rows"), entries.alias("e"))
            .select("e.column_name", "rows", "e.nulls", (F.col("e.nulls") == F.col("rows")).alias("all_null")))


def squad_stats_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return null_profile(Feeds(spark, root).squad_stats)


_SQUAD_COLUMNS = [("team", False), ("team_country", False), ("competition", False), ("year", False),
                  ("players_used", False), ("avg_age", True), ("possession", True), ("games", False),
                  ("minutes", False), ("goals", False), ("assists", False), ("pens_made", False),
                  ("pens_att", False), ("cards_yellow", False), ("cards_red", False), ("goals_against", False),
                  ("shots", False), ("shots_on_target", False), ("passes_completed", False), ("passes_pct", True),
                  ("tackles", False), ("interceptions", False), ("fouls", False), ("corners", False),
                  ("offsides", False), ("saves", False), ("clean_sheets", False), ("pens_won", False),
                  ("pens_conceded", False), ("gk_pens_save_pct", True), ("xg", True), ("xg_against", True)]

SQUAD_STATS_NULL_PROFILE_SQL = "SELECT column_name, rows, nulls, nulls = rows AS all_null FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if is_float else "") + ") AS nulls FROM squad_stats" for c, is_float in _SQUAD_COLUMNS) + ")"


# -- players -------------------------------------------------------------------------------

def player_fanout(player_stats: DataFrame, aliases: DataFrame, dim_country_df: DataFrame) -> DataFrame:
    """(name, country) pairs held by several player-dimension rows, with their clubs."""
    players = dim_player(player_stats, aliases, dim_country_df).where(F.col("country_id").isNotNull())
    grouped = (players.groupBy("player_name", "country_id")
               .agg(F.count(F.lit(1)).alias("dim_rows"), F.array_sort(F.collect_set("club")).alias("clubs"))
               .where("dim_rows > 1"))
    names = dim_country_df.select("country_id", "country_name")
    return grouped.join(names, "country_id").select("player_name", "country_name", "dim_rows", "clubs")


def player_fanout_report(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    countries = dim_country(f.entrants, f.team_features, f.match_results, f.team_aliases)
    return player_fanout(f.player_stats, f.team_aliases, countries)


PLAYER_FANOUT_REPORT_SQL = f"""WITH {COUNTRY_NAMES_CTE}, {PLAYER_CTE}
SELECT p.player_name, d.country_name, count(*) AS dim_rows,
       coalesce(list_sort(list_distinct(list(p.club) FILTER (WHERE p.club IS NOT NULL))), []) AS clubs
FROM dim_player p JOIN dim_country d ON p.country_id = d.country_id
GROUP BY p.player_name, d.country_name HAVING count(*) > 1"""


# -- matches -------------------------------------------------------------------------------

def invalid_matches(match_results: DataFrame, editions: DataFrame, entrants: DataFrame,
                    team_features: DataFrame, aliases: DataFrame) -> DataFrame:
    """Result rows failing a check, one row per failing check, with all input columns and the
    reason: bad_date, missing_score, unknown_edition, unknown_team."""
    lookup = prepare_aliases(aliases)
    known = country_rows(entrants, team_features, None, aliases).select(F.col("country_name").alias("__known"))
    pairs = editions.select(F.col("competition").alias("__ec"), F.col("year").alias("__ey"),
                            F.lit(True).alias("__edition_found")).distinct()
    cols = match_results.columns
    named = canonicalize(canonicalize(match_results, "team1", lookup, out="__c1"), "team2", lookup, out="__c2")
    k1 = known.select(F.col("__known").alias("__k1"))
    k2 = known.select(F.col("__known").alias("__k2"))
    flagged = (named.join(pairs, (F.col("competition") == F.col("__ec")) & (F.col("year") == F.col("__ey")), "left")
               .join(k1, F.col("__c1") == F.col("__k1"), "left")
               .join(k2, F.col("__c2") == F.col("__k2"), "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("date").isNotNull() & strict_iso_date("date").isNull(), F.lit("bad_date")),
        F.when(F.col("score1").isNull() | F.col("score2").isNull(), F.lit("missing_score")),
        F.when(F.col("__edition_found").isNull(), F.lit("unknown_edition")),
        F.when(F.col("__k1").isNull() | F.col("__k2").isNull(), F.lit("unknown_team")),
    ))
    return flagged.select(*cols, F.explode(reasons).alias("reason"))


def quarantine_invalid_matches(spark: SparkSession, root: str) -> DataFrame:
    """Write the failing result rows to a quarantine table, with their reasons; return it as stored."""
    f, path = Feeds(spark, root), scratch_path(spark, "quarantine")
    invalid_matches(f.match_results, f.editions, f.entrants, f.team_features, f.team_aliases).write.parquet(path)
    return spark.read.parquet(path)


QUARANTINE_INVALID_MATCHES_SQL = f"""
WITH {ALIAS_CTE},
known AS (SELECT DISTINCT coalesce(a.canonical_name, k.raw) AS name FROM (
    SELECT team AS raw FROM entrants UNION ALL SELECT team FROM team_features) k
  LEFT JOIN alias a ON k.raw = a.raw_name),
pairs AS (SELECT DISTINCT competition, year FROM editions),
m AS (
  SELECT r.*, coalesce(a1.canonical_name, r.team1) AS c1, coalesce(a2.canonical_name, r.team2) AS c2,
    (r.date IS NOT NULL AND NOT (regexp_full_match(r.date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND coalesce(strftime(try_strptime(r.date, '%Y-%m-%d'), '%Y-%m-%d') = r.date, false))) AS bad_date
  FROM match_results r LEFT JOIN alias a1 ON r.team1 = a1.raw_name LEFT JOIN alias a2 ON r.team2 = a2.raw_name),
flags AS (
  SELECT m.*,
    NOT EXISTS (SELECT 1 FROM pairs p WHERE p.competition = m.competition AND p.year = m.year) AS no_edition,
    (c1 NOT IN (SELECT name FROM known) OR c2 NOT IN (SELECT name FROM known)) AS no_team
  FROM m)
SELECT competition, year, stage, team1, score1, score2, team2, venue, city, country, date, notes, 'bad_date' AS reason FROM flags WHERE bad_date
UNION ALL SELECT competition, year, stage, team1, score1, score2, team2, venue, city, country, date, notes, 'missing_score' FROM flags WHERE score1 IS NULL OR score2 IS NULL
UNION ALL SELECT competition, year, stage, team1, score1, score2, team2, venue, city, country, date, notes, 'unknown_edition' FROM flags WHERE no_edition
UNION ALL SELECT competition, year, stage, team1, score1, score2, team2, venue, city, country, date, notes, 'unknown_team' FROM flags WHERE no_team
"""
