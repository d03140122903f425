"""Warehouse storage: Parquet tables under one root folder, with declared schemas,
dependency-aware replacement, keyed appends and slice replacement.

Parquet offers neither constraints nor multi-table transactions, so every write validates the
frame first and a replacement empties the tables that refer to the replaced one (their keys
would otherwise dangle).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.operators.keys import key_violations, number_rows, raise_violations, reference_violations
from matchfold.sources.feeds import read_if_present
from matchfold.sources.slices import SlicedTable


COUNTRY, EDITION = ("dim_country", "country_id"), ("dim_tournament_edition", "edition_id")


@dataclass(frozen=True)
class TableContract:
    """Declared shape of a warehouse table."""

    name: str
    schema: T.StructType
    key: str | None = None
    natural_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    #: (column, table, its key) for each column that holds keys of another table; nulls are allowed.
    references: tuple[tuple[str, str, str], ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(5,2)": T.DecimalType(5, 2),
    "decimal(4,1)": T.DecimalType(4, 1), "decimal(12,2)": T.DecimalType(12, 2),
    "decimal(5,4)": T.DecimalType(5, 4),
}


def _schema(columns: str) -> T.StructType:
    """Schema from a ``name type, name type`` list using the few types the warehouse declares."""
    fields = []
    for item in columns.split(", "):
        name, type_name = item.split(" ")
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


CONTRACTS = {c.name: c for c in [
    TableContract("dim_country", _schema(
        "country_id bigint, country_name string, confederation string, fifa_rank int"),
        key="country_id", natural_key=("country_name",), not_null=("country_name",)),
    TableContract("dim_tournament_edition", _schema(
        "edition_id bigint, competition string, year int, host_nation string, champion string, "
        "runner_up string, total_goals int, attendance bigint"),
        key="edition_id", natural_key=("competition", "year"), not_null=("competition", "year")),
    TableContract("dim_player", _schema(
        "player_id bigint, player_name string, country_id bigint, position string, club string, "
        "date_of_birth date"),
        key="player_id", not_null=("player_name",), references=(("country_id", *COUNTRY),)),
    TableContract("fact_matches", _schema(
        "match_id bigint, edition_id bigint, home_country_id bigint, away_country_id bigint, "
        "home_score int, away_score int, stage string, venue string, match_date date, notes string"),
        key="match_id", references=(("edition_id", *EDITION), ("home_country_id", *COUNTRY), ("away_country_id", *COUNTRY))),
    TableContract("fact_player_stats", _schema(
        "stat_id bigint, player_id bigint, edition_id bigint, goals int, assists int, penalties int, "
        "matches_played int, stat_date date"),
        key="stat_id", references=(("player_id", "dim_player", "player_id"), ("edition_id", *EDITION))),
    TableContract("fact_team_stats", _schema(
        "team_stat_id bigint, country_id bigint, edition_id bigint, goals_for int, goals_against int, "
        "shots int, possession_pct decimal(5,2), yellow_cards int, red_cards int, "
        "squad_age_avg decimal(4,1), market_value decimal(12,2), stat_date date"),
        key="team_stat_id", references=(("country_id", *COUNTRY), ("edition_id", *EDITION))),
    TableContract("predictions", _schema(
        "prediction_id bigint, country_id bigint, edition_id bigint, predicted_stage string, "
        "win_probability decimal(5,4), model_version string, predicted_at timestamp_ntz"),
        key="prediction_id", natural_key=("country_id", "predicted_stage", "model_version", "edition_id"),
        references=(("country_id", *COUNTRY), ("edition_id", *EDITION))),
]}

# Tables holding keys of another table. Replacing the referenced table empties these.
DEPENDANTS = {
    "dim_country": ("dim_player", "fact_matches", "fact_team_stats", "predictions"),
    "dim_tournament_edition": ("fact_matches", "fact_player_stats", "fact_team_stats", "predictions"),
    "dim_player": ("fact_player_stats",),
}


def dependants_of(table: str) -> list[str]:
    """Every table that refers to ``table`` directly or through another dependant, in order."""
    seen: list[str] = []
    todo = list(DEPENDANTS.get(table, ()))
    while todo:
        t = todo.pop(0)
        if t not in seen:
            seen.append(t)
            todo.extend(DEPENDANTS.get(t, ()))
    return seen


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns by name, cast to the declared types; omitted columns are null."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in contract.schema.fields])


class Warehouse:
    """The star-schema tables stored below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.audit: dict[str, int] = {}
        self._known: dict[str, bool] = {}

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        """Whether ``table`` has been written; looked up on storage once, then remembered. Predictions are
        published slice by slice, also by others, so they are always looked up."""
        if table == "predictions":
            return bool(self.predictions.current())
        if table not in self._known:
            # With the schema given, resolving the path lists files but reads no footers.
            self._known[table] = read_if_present(self.spark, self.path(table), CONTRACTS[table].schema) is not None
        return self._known[table]

    def read(self, table: str) -> DataFrame:
        """The table as stored, or an empty frame of its schema when it was never written."""
        contract = CONTRACTS[table]
        if table == "predictions":
            return self.predictions.read()
        if not self.exists(table):
            return self.spark.createDataFrame([], contract.schema)
        return conform(self.spark.read.schema(contract.schema).parquet(self.path(table)), contract)

    def validate(self, table: str, df: DataFrame, nullable: tuple[str, ...] = (), numbered: bool = False) -> None:
        """Fail before writing when a key repeats, a not-null column has nulls or a key refers to a missing row (one job).

        Columns named in ``nullable`` may hold nulls all the same. Keys that were just ``numbered`` are unique as they are.
        """
        contract = CONTRACTS[table]
        problems = []
        if contract.key and not numbered:
            problems.append(key_violations(df, [contract.key], [contract.key]))
        if contract.natural_key or contract.not_null:
            problems.append(key_violations(df, list(contract.natural_key) or [contract.key],
                                           [c for c in contract.not_null if c not in nullable]))
        for column, parent, key in contract.references:
            problems.append(reference_violations(df, column, self.read(parent), key))
        if problems:
            union = problems[0]
            for p in problems[1:]:
                union = union.unionByName(p)
            raise_violations(union, table)

    def _write(self, table: str, df: DataFrame) -> None:
        contract = CONTRACTS[table]
        # Rows written are counted while writing (no second pass) and kept in ``audit``.
        observation = Observation(f"write_{table}")
        conform(df, contract).observe(observation, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(self.path(table))
        self._known[table] = True
        self.audit[table] = observation.get["rows"]

    def empty(self, table: str) -> None:
        if table == "predictions":
            self.predictions.clear()
            return
        self._write(table, self.spark.createDataFrame([], CONTRACTS[table].schema))

    def replace(self, table: str, df: DataFrame, validate: bool = True, nullable: tuple[str, ...] = (), numbered: bool = False) -> DataFrame:
        """Validate ``df``, empty every table that refers to ``table``, then overwrite it.

        In this order, a stop in between leaves no row that refers to a renumbered one.
        """
        if validate:
            self.validate(table, df, nullable, numbered)
        for dep in dependants_of(table):
            if self.exists(dep):
                self.empty(dep)
        self._write(table, df)
        return self.read(table)

    def append(self, table: str, df: DataFrame, order_by: list[str] | None = None) -> DataFrame:
        """Append ``df`` by column name; its keys continue after the table's current maximum, in the order given, if any.

        Existing rows are not rewritten.
        """
        contract = CONTRACTS[table]
        current_max = self.read(table).agg(F.max(contract.key)).first()[0] or 0
        numbered = number_rows(df, order_by or [], contract.key, start=current_max + 1)
        self.validate(table, numbered, numbered=True)
        conform(numbered, contract).write.mode("append").parquet(self.path(table))
        self._known[table] = True
        return self.read(table)

    def save_audit(self) -> DataFrame:
        """Store the rows written per table in this load as the table ``load_audit`` (table_name, rows); return it."""
        path = f"{self.root}/load_audit"
        self.spark.createDataFrame(sorted(self.audit.items()), "table_name string, rows bigint").coalesce(1).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def summary(self, tables: list[str] | None = None) -> DataFrame:
        """Rows and key range of each table: (table_name, rows, min_key, max_key)."""
        parts = []
        for table in tables or list(CONTRACTS):
            key = CONTRACTS[table].key
            parts.append(self.read(table).agg(
                F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                F.min(key).cast("bigint").alias("min_key"), F.max(key).cast("bigint").alias("max_key")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- prediction slices -------------------------------------------------------------

    @property
    def predictions(self) -> SlicedTable:
        return SlicedTable(self.spark, self.path("predictions"), CONTRACTS["predictions"].schema)

    def replace_slice(self, rows: DataFrame, model_version: str, edition_id: int,
                      reports: dict[str, DataFrame] | None = None) -> int:
        """Replace the predictions of one model version and edition with ``rows`` in one step.

        Other versions and editions stay as they are. An empty ``rows`` clears the slice. Returns
        the number of rows written.
        """
        return self.predictions.replace(slice_key(model_version, edition_id), conform(rows, CONTRACTS["predictions"]), reports).rows


def slice_key(model_version: str, edition_id: int) -> dict:
    """The name of a slice of the predictions table."""
    return {"model_version": model_version, "edition_id": int(edition_id)}
