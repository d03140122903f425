"""Surrogate keys and table-contract checks.

Parquet enforces no keys, so the checks here run as aggregates on the frame about to be
written and fail the job before anything is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchfold.session import require_checkpoint_dir

# monotonically_increasing_id() keeps the partition index in the upper 31 bits and the
# record number within the partition in the lower 33 bits.
_RECORD_BITS = 33


class ContractViolation(ValueError):
    """Raised when a frame breaks a declared key or not-null rule."""


def _order(cols: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def _ranges(df: DataFrame, order: list[Column], partitions: int | None) -> DataFrame:
    """Range-partition ``df`` on ``order``. Without an explicit count Spark starts from
    ``spark.sql.shuffle.partitions`` ranges and adaptive execution merges neighbouring small
    ones, which keeps the ranges contiguous and in order."""
    if partitions:
        return df.repartitionByRange(partitions, *order)
    return df.repartitionByRange(*order)


def number_rows(df: DataFrame, order_by: list[str | Column], key: str, start: int | Column = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``key``: consecutive integers from ``start`` following the order ``order_by``
    (ascending, nulls first, strings by code point). Without an order the rows are numbered where they
    are, which needs no shuffle and no sort.

    No single task sees all rows: the frame is range-partitioned on the order, each range is
    sorted, the ranges are saved to the checkpoint folder (so the split is fixed even if a task
    reruns), range sizes are counted and turned into offsets, and each row's key is its range's
    offset plus its position in the range. Exact copies of a row are spread over ranges by a
    tie-breaker, so a heavily repeated row cannot overload one range. The numbering does not
    depend on how the input is partitioned, except for which of several identical rows gets
    which number.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    tie, part, pos, offset = "__nr_tie", "__nr_part", "__nr_pos", "__nr_offset"
    order = _order(order_by)
    if order:
        df = (_ranges(df.withColumn(tie, F.monotonically_increasing_id()), [*order, F.col(tie)], partitions)
              .sortWithinPartitions(*order, F.col(tie)).drop(tie))
    ranged = (df.withColumn(part, F.spark_partition_id())
              .withColumn(pos, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _RECORD_BITS) - 1)))
              .checkpoint(eager=True))
    sizes = ranged.groupBy(part).agg(F.count(F.lit(1)).alias("__nr_size"))
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, so this window and the broadcast are bounded by ``n``.
    offsets = sizes.select(part, F.coalesce(F.sum("__nr_size").over(before), F.lit(0)).alias(offset))
    first = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), part)
            .withColumn(key, (first + F.col(offset) + F.col(pos)).cast("bigint"))
            .drop(part, pos, offset))


def running_total(df: DataFrame, order_by: list[str | Column], value: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the sum of ``value`` over every row before this one in the order ``order_by``
    (an exclusive prefix sum; ties are ordered arbitrarily)."""
    return running_totals(df, order_by, {out: value}, partitions)


def running_totals(df: DataFrame, order_by: list[str | Column], sums: dict[str, str],
                   partitions: int | None = None) -> DataFrame:
    """Several exclusive prefix sums over one order: ``sums`` names the summed column of each new one.

    Distributed like :func:`number_rows`: ranges of the order are summed, the range sums turned
    into offsets, and each range adds its own running sum, so no task sees more than one range.
    """
    spark = df.sparkSession
    require_checkpoint_dir(spark)
    tie, part = "__rt_tie", "__rt_part"
    order = _order(order_by)
    ranged = (_ranges(df.withColumn(tie, F.monotonically_increasing_id()), [*order, F.col(tie)], partitions)
              .withColumn(part, F.spark_partition_id())
              .checkpoint(eager=True))
    totals = ranged.groupBy(part).agg(*[F.sum(value).alias(f"__rt_sum_{out}") for out, value in sums.items()])
    before = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range partition, so this window and the broadcast are bounded by ``n``.
    offsets = totals.select(part, *[F.coalesce(F.sum(f"__rt_sum_{out}").over(before), F.lit(0)).alias(f"__rt_offset_{out}") for out in sums])
    within = Window.partitionBy(part).orderBy(*order, F.col(tie)).rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), part)
            .withColumns({out: F.col(f"__rt_offset_{out}") + F.coalesce(F.sum(value).over(within), F.lit(0)) for out, value in sums.items()})
            .drop(tie, part, *[f"__rt_offset_{out}" for out in sums]))


def number_within_groups(df: DataFrame, group_by: list[str], order_by: list[str | Column], key: str) -> DataFrame:
    """Add ``key``: 0-based position of each row within its group in the order ``order_by``.

    Built on :func:`number_rows`, so a very large group is still numbered by many tasks.
    """
    numbered = number_rows(df, [*group_by, *order_by], "__nwg_global", start=0)
    starts = numbered.groupBy(*group_by).agg(F.min("__nwg_global").alias("__nwg_start"))
    return (numbered.join(starts, [numbered[g].eqNullSafe(starts[g]) for g in group_by])
            .select(numbered["*"], (F.col("__nwg_global") - F.col("__nwg_start")).alias(key))
            .drop("__nwg_global"))


def key_violations(df: DataFrame, key: list[str], not_null: list[str] | None = None) -> DataFrame:
    """One row per problem: (rule, columns, key value, rows).

    ``duplicate`` lists key values held by more than one row (nulls compare equal);
    ``null`` reports each not-null column holding nulls, with its null count.
    """
    not_null = not_null or []
    dup = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
           .select(F.lit("duplicate").alias("rule"), F.lit(",".join(key)).alias("columns"),
                   F.to_json(F.struct(*key)).alias("value"), "rows"))
    if not not_null:
        return dup
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in not_null])
    nulls = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("columns"), F.col(c).alias("rows")) for c in not_null])).alias("n")).select(
        F.lit("null").alias("rule"), "n.columns", F.lit(None).cast("string").alias("value"), "n.rows").where("rows > 0")
    return dup.unionByName(nulls)


def check_keys(df: DataFrame, key: list[str], not_null: list[str] | None = None, table: str = "table") -> None:
    """Fail with :class:`ContractViolation` when ``key`` repeats or a not-null column has nulls."""
    raise_violations(key_violations(df, key, not_null), table)


def raise_violations(violations: DataFrame, table: str) -> None:
    """Raise :class:`ContractViolation` listing up to five problems, if there are any."""
    problems = violations.limit(5).collect()
    if problems:
        detail = "; ".join(f"{p['rule']} {p['columns']} {p['value'] or ''} x{p['rows']}" for p in problems)
        raise ContractViolation(f"{table}: {detail}")


def reference_violations(df: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """One row per value of ``column`` that ``parent`` lacks, in the form of :func:`key_violations`; nulls are allowed.

    The values are made distinct first, so a key that very many rows hold is looked up once.
    """
    held = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
    known = parent.select(F.col(key).alias("__known"))
    return (held.join(known, F.col(column) == F.col("__known"), "left_anti")
            .select(F.lit("missing").alias("rule"), F.lit(column).alias("columns"), F.col(column).cast("string").alias("value"), "rows"))


def orphans(child: DataFrame, parent: DataFrame, on: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``child`` whose non-null reference has no match in ``parent``.

    ``on`` pairs a child column with a parent column. A reference with a null part is allowed.
    """
    present = F.lit(True)
    for c, _ in on:
        present = present & F.col(c).isNotNull()
    keys = parent.select(*[F.col(p).alias(f"__parent_{i}") for i, (_, p) in enumerate(on)]).distinct()
    cond = [child[c] == keys[f"__parent_{i}"] for i, (c, _) in enumerate(on)]
    return child.where(present).join(keys, cond, "left_anti")
