"""A table made of slices, each replaced in one step.

Rows of a slice are written to a folder of their own. They only count once a commit log names that folder,
and each commit is one small file, so readers see the old slice or the new one, never a mixture, and a
publish that fails half way changes nothing. Folders that no commit names any more are left for the owner
of the storage to remove.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.sources.feeds import read_if_present

LOG_SCHEMA = T.StructType([
    T.StructField("sequence", T.LongType()), T.StructField("slice", T.StringType()), T.StructField("folder", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("committed_at", T.TimestampNTZType())])


@dataclass(frozen=True)
class Commit:
    """The current state of one slice."""

    key: dict
    folder: str
    rows: int


class SlicedTable:
    """The slices below ``root``, each named by the values of some of its columns."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    @property
    def log_path(self) -> str:
        return f"{self.root}/_commits"

    def log(self) -> DataFrame:
        """Every commit so far: one row per publish, with the rows it wrote."""
        found = read_if_present(self.spark, self.log_path, LOG_SCHEMA)
        return self.spark.createDataFrame([], LOG_SCHEMA) if found is None else found

    def current(self) -> dict[str, Commit]:
        """The last commit of each slice since the table was last cleared. One row per slice reaches the driver."""
        log = self.log()
        cleared = log.where(F.col("slice").isNull()).agg(F.coalesce(F.max("sequence"), F.lit(-1))).first()[0]
        last = (log.where(F.col("slice").isNotNull() & (F.col("sequence") > cleared))
                .groupBy("slice").agg(F.max_by(F.struct("folder", "rows"), F.struct("sequence", "folder")).alias("last")))
        return {r["slice"]: Commit(json.loads(r["slice"]), r["last"]["folder"], r["last"]["rows"]) for r in last.collect()}

    def _commit(self, key: str | None, folder: str | None, rows: int) -> None:
        sequence = (self.log().agg(F.max("sequence")).first()[0] or 0) + 1
        entry = self.spark.createDataFrame([(sequence, key, folder, rows, dt.datetime.now())], LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.log_path)

    def replace(self, key: dict, rows: DataFrame, reports: dict[str, DataFrame] | None = None) -> Commit:
        """Make ``rows`` the whole content of the slice ``key``; no rows clear it. Other slices stay as they are.

        ``reports`` are stored with the slice and become current with it.
        """
        folder, counted = f"{self.root}/{uuid.uuid4().hex}", Observation("slice")
        rows.observe(counted, F.count(F.lit(1)).alias("rows")).write.parquet(f"{folder}/rows")
        for name, report in (reports or {}).items():
            report.write.parquet(f"{folder}/{name}")
        written = counted.get["rows"]
        self._commit(json.dumps(key, sort_keys=True), folder, written)
        return Commit(key, folder, written)

    def clear(self) -> None:
        """Empty the whole table in one step."""
        self._commit(None, None, 0)

    def read(self, key: dict | None = None) -> DataFrame:
        """All current rows, or those of one slice, which reads no other."""
        wanted = None if key is None else json.dumps(key, sort_keys=True)
        folders = [f"{c.folder}/rows" for name, c in sorted(self.current().items()) if c.rows and wanted in (None, name)]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read_report(self, key: dict, name: str) -> DataFrame | None:
        """A report stored with the current content of a slice."""
        commit = self.current().get(json.dumps(key, sort_keys=True))
        return None if commit is None else read_if_present(self.spark, f"{commit.folder}/{name}")
