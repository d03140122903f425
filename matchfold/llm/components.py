"""Connected components of a link table, by repeated contraction to stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.session import scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b), where component is the smallest node reachable.

    Each step points the neighbours of a node to the smallest of them. Minima are combined before the
    shuffle, so a node with very many links is no hot spot; the number of steps grows with the
    logarithm of the longest chain. Links to oneself and repeated links are fine.
    """
    spark, folder = links.sparkSession, scratch_path(links.sparkSession, "components")
    edges, seen, step = links.select("a", "b").where("a <> b"), None, 0
    while True:
        edges = _star(_star(edges, larger=True), larger=False)
        edges.write.parquet(f"{folder}/{step}")
        edges, step = spark.read.parquet(f"{folder}/{step}"), step + 1
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour or itself; a > b in the result."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    around = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else down
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    linked = around.join(least, "a")
    if larger:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return linked.where("a <> b").distinct()
