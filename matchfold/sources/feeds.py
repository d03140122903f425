"""Reading the raw feed tables.

Every feed is one Parquet table named after the feed inside a root folder. Readers select only
the columns a job needs so that the scan's ReadSchema stays narrow.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

FEED_TABLES = (
    "team_aliases", "editions", "entrants", "match_results", "player_stats",
    "team_features", "squad_stats", "fixtures", "top_scorers", "landing_files", "live_results", "player_registrations",
)


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` (a ``<name>.parquet`` file or folder)."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written. A table that exists but
    cannot be read is an error, so that nobody takes it for an empty one and overwrites it."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` from ``root`` as a stream of newly arriving Parquet files."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A glob keeps the root folder as the base path, so both a single file and a folder of files work.
    return reader.option("basePath", root).parquet(f"{path[:-1]}[{path[-1]}]")


class Feeds:
    """Lazy handles on the feed tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    @cached_property
    def team_aliases(self) -> DataFrame:
        return self.table("team_aliases")

    @cached_property
    def editions(self) -> DataFrame:
        return self.table("editions")

    @cached_property
    def entrants(self) -> DataFrame:
        return self.table("entrants")

    @cached_property
    def match_results(self) -> DataFrame:
        return self.table("match_results")

    @cached_property
    def player_stats(self) -> DataFrame:
        return self.table("player_stats")

    @cached_property
    def team_features(self) -> DataFrame:
        return self.table("team_features")

    @cached_property
    def squad_stats(self) -> DataFrame:
        return self.table("squad_stats")

    @cached_property
    def fixtures(self) -> DataFrame:
        return self.table("fixtures")

    @cached_property
    def top_scorers(self) -> DataFrame:
        return self.table("top_scorers")

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    @cached_property
    def live_results(self) -> DataFrame:
        return self.table("live_results")

    @cached_property
    def player_registrations(self) -> DataFrame:
        return self.table("player_registrations")
