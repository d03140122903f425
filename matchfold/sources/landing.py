"""Raw CSV files as received: decoding, splitting, type inference and staging.

Each received file is one row (name, arrival time, bytes). Decoding picks UTF-8 when the whole
file is valid UTF-8 and Latin-1 otherwise, so an accented name reads the same from either kind
of file. Records are split, with line breaks inside quotes kept, and fields parsed with built-in string functions; type inference is one
combinable aggregate over (file, column) cells. Work spreads over files; no file's rows are
gathered anywhere but in the task that reads that file.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.functions.expressions import (BOOLEAN_TEXT, DECIMAL_TEXT, INTEGER_TEXT, csv_cell,
                                             csv_fields, csv_records)
from matchfold.session import require_checkpoint_dir
from matchfold.sources.feeds import Feeds, read_if_present

# Kinds of raw files; a kind names its staging table stg_<kind>.
FILE_KINDS = ("players", "teams", "matches")


def file_kind(file_name: str | Column) -> Column:
    """The word before the first underscore of the base name (``p00/players_0000.csv`` -> players)."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    base = F.regexp_extract(name, r"([^/]*)$", 1)
    return F.regexp_extract(base, r"^([^_]*)_", 1)


def decode_files(landing: DataFrame) -> DataFrame:
    """(file_name, received_at, encoding, text): each file decoded as UTF-8 when all of it is
    valid UTF-8, else as Latin-1. Pure ASCII files count as UTF-8."""
    valid = F.is_valid_utf8(F.col("content").cast("string"))
    # Each row is a whole file: spread files over tasks instead of leaving every file of one
    # stored row group to a single task.
    # No more tasks than files: the count reads only file metadata.
    tasks = min(int(landing.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                max(1, landing.select("file_name").count()))
    spread = landing.repartition(tasks, "file_name")
    return spread.select(
        "file_name", "received_at",
        F.when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1")).alias("encoding"),
        F.when(valid, F.decode("content", "UTF-8")).otherwise(F.decode("content", "ISO-8859-1")).alias("text"))


def line_array(text: str | Column) -> Column:
    """Lines of a text without their CR/LF endings; a final empty line after the last line ending
    is not a line."""
    t = F.col(text) if isinstance(text, str) else text
    parts = F.split(t, r"\r?\n")
    return F.when(t.endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def file_lines(landing: DataFrame) -> DataFrame:
    """(file_name, line, text): every line after the header, numbered from 1."""
    decoded = decode_files(landing).select("file_name", line_array("text").alias("lines"))
    return (decoded.select("file_name", F.posexplode("lines").alias("pos", "text"))
            .where(F.col("pos") > 0)
            .select("file_name", F.col("pos").cast("bigint").alias("line"), "text"))


def decode_csv_encoding(spark: SparkSession, root: str) -> DataFrame:
    return file_lines(Feeds(spark, root).landing_files)


def parsed_lines(landing: DataFrame) -> DataFrame:
    """(file_name, kind, encoding, header, line, fields): every file decoded and split once.

    Line 0 is the header itself (so a file without data rows still appears); data records follow
    from 1, empty ones skipped. The header rides along on every row, so later steps need no
    join to find column names.
    """
    decoded = decode_files(landing).select("file_name", "encoding", csv_records("text").alias("lines"))
    with_header = decoded.select("file_name", file_kind("file_name").alias("kind"), "encoding",
                                 csv_fields(F.col("lines")[0]).alias("header"), "lines")
    rows = (with_header.select("file_name", "kind", "encoding", "header", F.posexplode("lines").alias("pos", "text"))
            .where((F.col("pos") == 0) | (F.col("text") != "")))
    return rows.select("file_name", "kind", "encoding", "header", F.col("pos").cast("bigint").alias("line"),
                       F.when(F.col("pos") == 0, F.col("header")).otherwise(csv_fields("text")).alias("fields"))


def parsed_rows(landing: DataFrame) -> DataFrame:
    """Data lines of :func:`parsed_lines` (header excluded)."""
    return parsed_lines(landing).where(F.col("line") > 0)


def headers_of(lines: DataFrame) -> DataFrame:
    """(file_name, kind, encoding, header, rows): header and data-row count of every file, from
    :func:`parsed_lines` output."""
    return lines.groupBy("file_name", "kind", "encoding").agg(
        F.first("header").alias("header"), F.count_if(F.col("line") > 0).cast("bigint").alias("rows"))


def types_of(lines: DataFrame) -> DataFrame:
    """(file_name, position, column_name, spark_type, has_values) from :func:`parsed_lines` output.

    Over a column's non-null cells: bigint if all are signed digits, else double if all are plain
    decimal numbers (so ``7D`` or ``Yes`` are not), else boolean if all read true or false, else
    string; a column without values is double. ISO dates stay text.
    """
    cells = (lines.select("file_name", "line", F.posexplode("header").alias("idx", "column_name"), "fields")
             .select("file_name", "idx", "column_name",
                     F.when(F.col("line") > 0, csv_cell(F.get(F.col("fields"), F.col("idx")))).alias("cell")))
    flags = cells.groupBy("file_name", "idx", "column_name").agg(
        F.count("cell").alias("__values"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(INTEGER_TEXT)
                          & F.col("cell").try_cast("bigint").isNotNull())).alias("__int"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(DECIMAL_TEXT))).alias("__dec"),
        F.bool_and(F.when(F.col("cell").isNotNull(), F.col("cell").rlike(BOOLEAN_TEXT))).alias("__bool"))
    spark_type = (F.when(F.col("__values") == 0, "double").when(F.col("__int"), "bigint")
                  .when(F.col("__dec"), "double").when(F.col("__bool"), "boolean").otherwise("string"))
    # The header row (line 0) contributes no value, so a column without data is still listed.
    return flags.select("file_name", (F.col("idx") + 1).cast("int").alias("position"), "column_name",
                        spark_type.alias("spark_type"), (F.col("__values") > 0).alias("has_values"))


def column_types(landing: DataFrame) -> DataFrame:
    """Column types of every received file, inferred per file as the staging load does."""
    return types_of(parsed_lines(landing)).drop("has_values")


def infer_csv_types(spark: SparkSession, root: str) -> DataFrame:
    return column_types(Feeds(spark, root).landing_files)


def widen(types: set[str]) -> str:
    """One type that holds every value typed as one of ``types`` across files; double when there is none."""
    if not types:
        return "double"
    if len(types) == 1:
        return next(iter(types))
    if types <= {"bigint", "double"}:
        return "double"
    return "string"


@dataclass
class StagingLoad:
    """What a load produced: the per-file report and the staged frames per kind."""

    report: DataFrame
    tables: dict[str, DataFrame]


def kind_columns(types: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Columns of each kind's staging table, in header order, with the type that holds every
    file's values; files where a column is blank have no say in its type. Only this schema metadata is collected; a table needs it before any row."""
    kinds = types.select(file_kind("file_name").alias("kind"), "column_name", "spark_type", "has_values", "position").distinct()
    meta: dict[str, dict[str, tuple[int, set[str]]]] = {}
    for r in kinds.collect():
        cols = meta.setdefault(r["kind"], {})
        first, seen = cols.get(r["column_name"], (r["position"], set()))
        cols[r["column_name"]] = (min(first, r["position"]), seen | ({r["spark_type"]} if r["has_values"] else set()))
    return {kind: [(name, widen(seen)) for name, (_, seen) in sorted(cols.items(), key=lambda kv: (kv[1][0], kv[0]))]
            for kind, cols in sorted(meta.items())}


def text_columns(lines: DataFrame) -> dict[str, list[tuple[str, str]]]:
    """Columns of each kind's staging table as :func:`kind_columns` gives them, all of them text."""
    columns = lines.where(F.col("line") == 0).select("kind", F.posexplode("header").alias("position", "column_name"))
    found: dict[str, list[tuple[str, str]]] = {}
    for r in columns.groupBy("kind", "column_name").agg(F.min("position").alias("position")).orderBy("kind", "position", "column_name").collect():
        found.setdefault(r["kind"], []).append((r["column_name"], "string"))
    return found


def typed_rows(rows: DataFrame, kind: str, columns: list[tuple[str, str]], with_header: bool = False) -> DataFrame:
    """Staging rows of one kind from parsed rows: ``source_file``, ``line`` and one typed column
    per name, looked up in each row's own header (absent columns are null). ``with_header`` adds
    ``source_columns``, the names that the row's file has, which tells an absent column from a blank cell."""
    select = [F.col("file_name").alias("source_file"), F.col("line"), *([F.col("header").alias("source_columns")] if with_header else [])]
    for name, t in columns:
        cell = csv_cell(F.get(F.col("fields"), F.array_position("header", F.lit(name)).cast("int") - 1))
        typed = F.lower(cell) == "true" if t == "boolean" else cell.cast(t)
        select.append(typed.alias(name))
    return rows.where((F.col("kind") == kind) & (F.col("line") > 0)).select(*select)


def load_report(landing: DataFrame) -> DataFrame:
    """(file_name, kind, encoding, rows, columns, status) of every file."""
    return report_of(parsed_lines(landing))


def report_of(lines: DataFrame) -> DataFrame:
    """The load report from :func:`parsed_lines` output."""
    return headers_of(lines).select("file_name", "kind", "encoding", "rows",
                                    F.size("header").cast("bigint").alias("columns"),
                                    F.lit("loaded").alias("status"))


def stage_frames(landing: DataFrame, as_text: bool = False) -> StagingLoad:
    """Typed staging rows per kind (with a ``source_file`` column) and the per-file report. With ``as_text``
    every column stays text, for loads that convert cells by their own rules, and each row names its file's columns.

    Files are decoded and split once; the parsed lines are saved to the checkpoint folder and
    feed the type inference, the report and the typed tables.
    """
    require_checkpoint_dir(landing.sparkSession)
    lines = parsed_lines(landing).checkpoint(eager=True)
    columns = text_columns(lines) if as_text else kind_columns(types_of(lines))
    tables = {kind: typed_rows(lines, kind, cols, as_text) for kind, cols in columns.items()}
    return StagingLoad(report_of(lines), tables)


def stage_files(landing: DataFrame, staging_root: str, as_text: bool = False) -> StagingLoad:
    """Replace each kind's staging table ``<staging_root>/stg_<kind>`` with all rows of all its
    files; return the report and the tables as stored. Loading twice gives the same result.

    The table of a kind that has no file in this load is emptied, so that no earlier rows stay behind.
    """
    load = stage_frames(landing, as_text)
    spark = landing.sparkSession
    stored = {}
    for kind, df in load.tables.items():
        path = f"{staging_root.rstrip('/')}/stg_{kind}"
        df.write.mode("overwrite").parquet(path)
        stored[kind] = spark.read.parquet(path)
    for kind in set(FILE_KINDS) - set(stored):
        path = f"{staging_root.rstrip('/')}/stg_{kind}"
        earlier = read_if_present(spark, path)
        if earlier is not None:
            spark.createDataFrame([], earlier.schema).write.mode("overwrite").parquet(path)
            stored[kind] = spark.read.schema(earlier.schema).parquet(path)
    return StagingLoad(load.report, stored)


def stage_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """Stage every received file and return the per-file load report."""
    from matchfold.session import scratch_path
    load = stage_files(Feeds(spark, root).landing_files, scratch_path(spark, "staging"))
    return load.report


def load_manifest(manifest: DataFrame, landing: DataFrame, staging_root: str) -> DataFrame:
    """Stage the files that ``manifest`` names and report on each: (file_name, status, rows), 'loaded' with
    its data-row count when a file of exactly that name was received, else 'missing' with null rows.

    Received files that the manifest does not name are left alone. A missing file never stops the others.
    """
    expected = manifest.select("file_name")
    load = stage_files(landing.join(expected.distinct(), "file_name", "left_semi"), staging_root)
    counts = load.report.select(F.col("file_name").alias("__received"), "rows")
    joined = expected.join(counts, expected["file_name"] == counts["__received"], "left")
    return joined.select("file_name", F.when(F.col("__received").isNotNull(), "loaded").otherwise("missing")
                         .alias("status"), "rows")


def read_raw_files(spark: SparkSession, path: str, glob: str = "*.csv") -> DataFrame:
    """Raw files under ``path`` as (file_name, received_at, content), the shape of the landing
    table: the name relative to ``path``, the file's modification time and its bytes."""
    folder = urlparse(path).path.rstrip("/") + "/"
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path))
    name = F.regexp_replace(F.col("path"), "^.*?" + re.escape(folder), "")
    return files.select(name.alias("file_name"), F.col("modificationTime").cast("timestamp_ntz").alias("received_at"),
                        "content")
