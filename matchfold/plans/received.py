"""The warehouse as the received raw files alone describe it.

Every file is staged as text first; countries, players, matches and player figures are then built from the
staged rows. Each table is checked before it is written: a repeated key, or a key that refers to a row that
is not there, stops the load. Row ids come from the file and the line a row was read from, so loading the
same files again gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.functions.expressions import INTEGER_TEXT, strict_iso_date
from matchfold.operators.keys import number_rows
from matchfold.operators.names import canonicalize, prepare_aliases
from matchfold.plans.warehouse import country_rows, dim_player, with_country_id
from matchfold.sources.feeds import Feeds
from matchfold.sources.landing import stage_files
from matchfold.sources.tables import CONTRACTS, Warehouse, conform

#: Columns read from the files of each kind; a file may lack any of them.
TEAM_COLUMNS = ["team", "confederation", "fifa_rank"]
MATCH_COLUMNS = ["team1", "team2", "score1", "score2", "stage", "venue", "date", "notes"]
PLAYER_COLUMNS = ["player", "team_country", "position", "club"]
#: Player counters of the warehouse and the file columns they come from.
COUNTERS = {"goals": "goals", "assists": "assists", "penalties": "pens_made", "matches_played": "games"}
#: Lines of one file that row ids leave room for.
LINES = 1 << 36


def whole_number(column: str) -> Column:
    """The integer that a text spells with an optional sign and digits; null for any other text."""
    return F.when(F.col(column).rlike(INTEGER_TEXT), F.col(column).cast("bigint"))


def counter(column: str) -> Column:
    """A player counter: 0 where the row's file has no such column, null where the cell is blank."""
    return F.when(F.array_contains("source_columns", column), whole_number(column)).otherwise(F.lit(0))


class ReceivedFiles:
    """Loads one set of received files (file_name, content, ...) into a warehouse folder."""

    def __init__(self, landing: DataFrame, aliases: DataFrame, root: str):
        self.spark, self.landing, self.aliases = landing.sparkSession, landing, aliases
        self.warehouse = Warehouse(self.spark, root)

    def load(self) -> Warehouse:
        """Stage the files and replace the country, player, match and player-figure tables."""
        w = self.warehouse
        load = stage_files(self.landing, f"{w.root}/staging", as_text=True)
        numbers = number_rows(load.report.select("file_name"), ["file_name"], "file_number", start=0)

        def staged(kind: str, columns: list[str]) -> DataFrame:
            """Rows of a kind with the given columns, whichever of them the files have, and a lasting row id."""
            if kind not in load.tables:
                names = ["source_file", *columns]
                return self.spark.createDataFrame([], ", ".join(f"{c} string" for c in names) + ", source_columns array<string>, row_id bigint")
            rows = load.tables[kind]
            absent = {c: F.lit(None).cast("string") for c in columns if c not in rows.columns}
            return (rows.join(numbers, rows["source_file"] == numbers["file_name"]).withColumns(absent)
                    .select("source_file", *columns, "source_columns", (F.col("file_number") * LINES + F.col("line")).alias("row_id")))

        teams, matches = staged("teams", TEAM_COLUMNS), staged("matches", MATCH_COLUMNS)
        players = staged("players", [*PLAYER_COLUMNS, *COUNTERS.values()])
        entrants = teams.select("team", "confederation", whole_number("fifa_rank").alias("fifa_rank"))
        countries = country_rows(entrants, None, matches, self.aliases).where(F.col("country_name").isNotNull())
        w.replace("dim_country", conform(number_rows(countries, ["country_name"], "country_id"), CONTRACTS["dim_country"]))
        # A row without a player name still stands for a player of its club.
        w.replace("dim_player", dim_player(players, self.aliases, w.read("dim_country")), nullable=("player_name",))
        w.replace("fact_matches", self._matches(matches))
        w.replace("fact_player_stats", self._player_figures(players))
        w.save_audit()
        return w

    def _matches(self, matches: DataFrame) -> DataFrame:
        """One row per match row; a date that is no real day is left out of the row."""
        lookup, countries = prepare_aliases(self.aliases), self.warehouse.read("dim_country")
        named = canonicalize(canonicalize(matches, "team1", lookup, out="home"), "team2", lookup, out="away")
        keyed = with_country_id(with_country_id(named, countries, "home", "home_country_id"), countries, "away", "away_country_id")
        rows = keyed.select(F.col("row_id").alias("match_id"), "home_country_id", "away_country_id", whole_number("score1").alias("home_score"),
                            whole_number("score2").alias("away_score"), "stage", "venue", strict_iso_date("date").alias("match_date"), "notes")
        return conform(rows, CONTRACTS["fact_matches"])

    def _player_figures(self, players: DataFrame) -> DataFrame:
        """One row per player row with its one player: same name, country, position and club, nulls equal."""
        named = canonicalize(players, "team_country", prepare_aliases(self.aliases), out="country_name")
        rows = with_country_id(named, self.warehouse.read("dim_country"), "country_name")
        known = self.warehouse.read("dim_player").select("player_id", F.col("player_name").alias("__name"), F.col("country_id").alias("__country"),
                                                         F.col("position").alias("__position"), F.col("club").alias("__club"))
        same = [rows[a].eqNullSafe(known[b]) for a, b in [("player", "__name"), ("country_id", "__country"), ("position", "__position"), ("club", "__club")]]
        figures = rows.join(known, same).select(F.col("row_id").alias("stat_id"), "player_id", *[counter(source).alias(name) for name, source in COUNTERS.items()],
                                                F.current_date().alias("stat_date"))
        return conform(figures, CONTRACTS["fact_player_stats"])


def country_totals(warehouse: Warehouse) -> DataFrame:
    """(country_name, players, goals, matches) of every country in the warehouse; counts and sums of nothing are 0."""
    players = warehouse.read("dim_player").where(F.col("country_id").isNotNull())
    squad = players.groupBy("country_id").agg(F.count(F.lit(1)).alias("players"))
    goals = (warehouse.read("fact_player_stats").groupBy("player_id").agg(F.sum("goals").alias("goals"))
             .join(players.select("player_id", "country_id"), "player_id").groupBy("country_id").agg(F.sum("goals").alias("goals")))
    sides = F.explode(F.array_distinct(F.array("home_country_id", "away_country_id")))
    matches = warehouse.read("fact_matches").select(sides.alias("country_id")).groupBy("country_id").agg(F.count(F.lit(1)).alias("matches"))
    found = warehouse.read("dim_country").select("country_id", "country_name")
    for part in (squad, goals, matches):
        found = found.join(part, "country_id", "left")
    return found.select("country_name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("players", "goals", "matches")])


def load_warehouse_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the received files into a fresh warehouse; return what each country has in it."""
    from matchfold.session import scratch_path
    feeds = Feeds(spark, root)
    return country_totals(ReceivedFiles(feeds.landing_files, feeds.team_aliases, scratch_path(spark, "warehouse")).load())
