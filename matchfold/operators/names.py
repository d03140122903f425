"""Team-name reconciliation: one exact hop through the alias map.

Feeds spell teams their own way. ``team_aliases`` maps a known raw spelling to a canonical
name; anything it does not list passes through unchanged. Comparison is exact (case, spaces
and accents count) and there is only one hop, so an alias of an alias yields the middle name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def prepare_aliases(aliases: DataFrame) -> DataFrame:
    """Alias map ready for lookups: (raw_name, canonical_name), one row per raw spelling.
    Spark broadcasts it where its measured size allows.

    Raw names are unique in a valid map; should a spelling appear twice, the smallest
    canonical name wins so that lookups never multiply rows. Prepare once, use for every
    column that needs reconciling.
    """
    return (aliases.where(F.col("raw_name").isNotNull())
            .groupBy("raw_name").agg(F.min("canonical_name").alias("canonical_name")))


def canonicalize(df: DataFrame, column: str, lookup: DataFrame, out: str | None = None,
                 mapped: str | None = None) -> DataFrame:
    """Add ``out`` (default: replace ``column``) holding the canonical name of ``column``.

    ``lookup`` comes from :func:`prepare_aliases`. When ``mapped`` is given, a boolean column
    of that name tells whether the alias map listed the spelling.
    """
    out = out or column
    raw, canon = f"__raw_{column}", f"__canon_{column}"
    lk = lookup.select(F.col("raw_name").alias(raw), F.col("canonical_name").alias(canon))
    joined = df.join(lk, df[column] == lk[raw], "left")
    result = joined.withColumn(out, F.coalesce(F.col(canon), F.col(column)))
    if mapped:
        result = result.withColumn(mapped, F.col(raw).isNotNull())
    return result.drop(raw, canon)


def audit_aliases(aliases: DataFrame) -> DataFrame:
    """Issues of an alias map: one row per (alias row, issue).

    Issues: ``null_raw``, ``null_canonical``, ``duplicate_raw`` (every row of a repeated raw
    name) and ``chained`` (the canonical name is itself the raw name of another row that maps
    elsewhere, so a one-hop lookup stops half way). Identity rows are never chained.
    """
    a = aliases.select("raw_name", "canonical_name")
    dup_counts = (a.where(F.col("raw_name").isNotNull()).groupBy("raw_name")
                  .agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("raw_name"))
    # Raw names whose own row maps them somewhere else; they end a chain.
    movers = (a.where(F.col("raw_name").isNotNull() & F.col("canonical_name").isNotNull()
                      & (F.col("raw_name") != F.col("canonical_name")))
              .select(F.col("raw_name").alias("__mover")).distinct())
    flagged = (a.join(dup_counts.withColumn("__dup", F.lit(True)), "raw_name", "left")
               .join(movers, F.col("canonical_name") == F.col("__mover"), "left"))
    issues = F.array_compact(F.array(
        F.when(F.col("raw_name").isNull(), F.lit("null_raw")),
        F.when(F.col("canonical_name").isNull(), F.lit("null_canonical")),
        F.when(F.col("__dup"), F.lit("duplicate_raw")),
        F.when(F.col("__mover").isNotNull() & (F.col("raw_name").isNull() | (F.col("raw_name") != F.col("canonical_name"))),
               F.lit("chained")),
    ))
    return (flagged.select("raw_name", "canonical_name", F.explode(issues).alias("issue")))


def alias_table(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    """An alias map from (raw spelling, canonical name) literals, checked for null and repeated
    raw names before use."""
    from matchfold.operators.keys import check_keys
    table = spark.createDataFrame(pairs, "raw_name string, canonical_name string")
    check_keys(table, ["raw_name"], ["raw_name", "canonical_name"], table="team_aliases")
    return table
