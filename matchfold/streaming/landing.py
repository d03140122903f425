"""Continuous ingest of raw CSV files as they arrive.

Each micro-batch of newly received files is decoded and parsed, and its rows are appended to
the kind's staging folder as parsed rows (header and fields), together with the files' inferred
column types and load report. Typing happens when the staging table is read, from the types of
all files seen so far, so the staged table equals a single batch load of the same files.

Exactly once: a batch writes only its own ``batch`` partition (a replay after a crash rewrites
the same partition), and files named in an earlier batch's report are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.sources.feeds import read_if_present
from matchfold.sources.landing import kind_columns, parsed_lines, report_of, typed_rows, types_of


class LandingIngest:
    """Folders of one continuous ingest: parsed rows, column types and load reports."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def rows_path(self) -> str:
        return f"{self.root}/staged_rows"

    @property
    def types_path(self) -> str:
        return f"{self.root}/column_types"

    @property
    def report_path(self) -> str:
        return f"{self.root}/load_report"

    def _read(self, path: str) -> DataFrame | None:
        return read_if_present(self.spark, path)

    def _write_batch(self, df: DataFrame, path: str, batch_id: int, *partition_by: str) -> None:
        (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by, "batch").parquet(path))

    def on_batch(self, files: DataFrame, batch_id: int) -> None:
        files = files.checkpoint(eager=True)
        report = self._read(self.report_path)
        if report is not None:
            seen = report.where(F.col("batch") < batch_id).select("file_name")
            files = files.join(seen, "file_name", "left_anti")
        # One row per file name; a name arriving twice in one batch is loaded once.
        files = files.groupBy("file_name").agg(F.min_by(F.struct("received_at", "content"), "received_at").alias("f")) \
            .select("file_name", "f.received_at", "f.content").checkpoint(eager=True)
        lines = parsed_lines(files).checkpoint(eager=True)
        self._write_batch(lines, self.rows_path, batch_id, "kind")
        self._write_batch(types_of(lines), self.types_path, batch_id)
        self._write_batch(report_of(lines), self.report_path, batch_id)

    def start(self, stream: DataFrame, checkpoint: str):
        return stream.writeStream.foreachBatch(self.on_batch).option("checkpointLocation", checkpoint)

    def report(self) -> DataFrame:
        df = self._read(self.report_path)
        cols = ["file_name", "kind", "encoding", "rows", "columns", "status"]
        if df is None:
            return self.spark.createDataFrame([], "file_name string, kind string, encoding string, rows bigint, "
                                                  "columns bigint, status string")
        return df.select(*cols)

    def staged(self) -> dict[str, DataFrame]:
        """Typed staging table of each kind, typed from every file ingested so far."""
        rows, types = self._read(self.rows_path), self._read(self.types_path)
        if rows is None or types is None:
            return {}
        return {kind: typed_rows(rows, kind, cols) for kind, cols in kind_columns(types).items()}


def stream_landing_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest every received file through the continuous loader; return its load report."""
    from matchfold.session import scratch_path
    from matchfold.sources.feeds import stream_table
    from matchfold.streaming.snapshots import run_to_end
    out = scratch_path(spark, "landing-stream")
    ingest = LandingIngest(spark, out)
    run_to_end(ingest.start(stream_table(spark, root, "landing_files"), f"{out}/_checkpoint"))
    return ingest.report()
