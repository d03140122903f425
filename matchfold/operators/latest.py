"""Picking one row per key by a ranking, as a combinable aggregate.

``max(struct(rank..., payload...))`` is computed partially on every map task before the
shuffle, so a key holding a large share of the rows costs no more than any other key. A window
with ``row_number`` would instead send all of a key's rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONG_MAX = (1 << 63) - 1

# Snapshot identity of a player in one competition edition.
SNAPSHOT_KEY = ["player", "team_country", "position", "club", "competition", "year"]
SNAPSHOT_FIGURES = ["goals", "assists", "pens_made", "games"]
SNAPSHOT_COLUMNS = [*SNAPSHOT_KEY, "goals", "assists", "pens_made", "games", "matchday", "as_of", "ingested_at"]


def pick_max(df: DataFrame, key: list[str], rank: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``key`` (nulls equal): the payload of the row with the greatest ``rank``.

    Rank fields compare left to right with null lowest. Ties on every rank field are broken by
    the payload itself, so the choice never depends on input order.
    """
    rank_names = [f"__r{i}" for i in range(len(rank))]
    packed = F.struct(*[r.alias(n) for r, n in zip(rank, rank_names)], *[F.col(p) for p in payload])
    # Rows are sorted by their group; a leading hash settles most comparisons with one number instead of several strings.
    return (df.groupBy(F.xxhash64(*key).alias("__hash"), *key).agg(F.max(packed).alias("__best"))
            .select(*key, *[F.col(f"__best.{p}").alias(p) for p in payload]))


def snapshot_rank() -> list[Column]:
    """Newest snapshot first: highest matchday, then latest arrival, then most goals, then most
    assists (nulls lowest)."""
    return [F.col("matchday"), F.col("ingested_at"), F.col("goals"), F.col("assists")]


def latest_snapshots(player_stats: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """Current state of each player in each competition edition from cumulative snapshots.

    ``payload`` narrows the carried columns (rank columns always decide) so that the scan reads
    only what the caller needs; by default every snapshot column is kept.
    """
    if payload is None:
        payload = ["goals", "assists", "pens_made", "games", "matchday", "as_of", "ingested_at"]
        return pick_max(player_stats, SNAPSHOT_KEY, snapshot_rank(), payload).select(*SNAPSHOT_COLUMNS)
    return pick_max(player_stats, SNAPSHOT_KEY, snapshot_rank(), payload)


def desc_nulls_lowest(c: str | Column) -> Column:
    """A sort key for ``min`` that prefers larger values and puts nulls last."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x.isNull(), F.lit(LONG_MAX)).otherwise(-x)
