"""Exchanging a table with an external SQL database through Spark's JDBC source.

The write replaces the database table; the read splits the key range into several parallel
queries (``partitionColumn`` with ``lowerBound``/``upperBound``), so no single connection moves
the whole table. Bounds come from one aggregate over the key, so every row falls in a range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Replace ``table`` in the database at ``url`` with the rows of ``df``."""
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_table_in_ranges(spark: SparkSession, url: str, table: str, key: str, partitions: int,
                         properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` back as ``partitions`` parallel range queries over integer column ``key``."""
    props = properties or {}
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                           numPartitions=max(1, partitions), properties=props)


def round_trip(df: DataFrame, url: str, table: str, key: str, partitions: int = 4,
               properties: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the database, then read it back in key ranges, with ``df``'s column types."""
    write_table(df, url, table, properties)
    back = read_table_in_ranges(df.sparkSession, url, table, key, partitions, properties)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])
