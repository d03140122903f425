"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

The fingerprint of a text is a majority vote: a bit is 1 if it is set in over half of the hashes of the
text's four-word shingles, repeats included. Two texts are linked when their fingerprints differ in at most
four of 64 bits.

Links are found through several tables, one for each segment of the fingerprint. Four differing bits
cannot spread over all segments without leaving one of them nearly intact, so it is enough to look up,
in each table, the segment's value and the values in a small Hamming ball around it. Matches are then
compared on all bits. The segments get longer as the fingerprints get more, so that table entries stay short.

A dense group of near copies would match in nearly every pair. Fingerprints that share a segment are
therefore first compared with the smallest of them only; what this joins is one component from then on,
and the tables are asked for links between different components alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchfold.llm.components import connected_components
from matchfold.llm.words import word_lists
from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

SHINGLE_WORDS, SEED, BITS, MOST_DIFFERENT = 4, 42, 64, 4
#: Shingles whose bits are counted at once.
COUNTED_TOGETHER = 1 << 16


def word_parts(text: str | None, overlap: int) -> Iterator[bytes]:
    """The text's words with single spaces between them and A to Z in lower case, in parts of bounded
    size. Each part but the first begins with the last ``overlap`` words of the one before."""
    kept = []
    for fresh in word_lists((text or "").encode("utf-8", "replace").lower()):
        words = kept + fresh
        yield b" ".join(words)
        kept = words[-overlap:]


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint. A text of fewer than four words is one shingle; one without words has 0."""
    ones, count, short = np.zeros(BITS, np.int64), 0, b""
    for plain in word_parts(text, SHINGLE_WORDS - 1):
        gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
        begins = [0, *(gaps + 1).tolist()]
        ends = [*gaps.tolist(), len(plain)][SHINGLE_WORDS - 1:]
        if not ends:
            short = plain
        for at in range(0, len(ends), COUNTED_TOGETHER):
            spans = zip(begins[at:at + COUNTED_TOGETHER], ends[at:at + COUNTED_TOGETHER])
            hashes = np.array([xxhash.xxh64_intdigest(plain[a:b], SEED) for a, b in spans], np.uint64)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
            count += len(hashes)
    if not count:
        return xxhash.xxh64_intdigest(short, SEED) if short else 0
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def with_fingerprints(documents: DataFrame) -> DataFrame:
    """(doc_id, fingerprint as bigint) of each document (doc_id, text)."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.fromiter(map(fingerprint, batch["text"]), np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "fingerprint": found.view(np.int64)})

    return documents.select("doc_id", "text").mapInPandas(build, "doc_id bigint, fingerprint bigint")


def segment_plan(count: int, most_different: int = MOST_DIFFERENT) -> list[tuple[int, int, int]]:
    """Segments (first bit, bits, radius) for ``count`` fingerprints.

    The radii and one for each segment add up to more than the differing bits allowed, so two linked
    fingerprints are within the radius in at least one segment. Of two to four segments, the number with
    the fewest lookups and expected chance matches is taken.
    """
    def cost(plan: list[tuple[int, int, int]]) -> float:
        return sum(len(ball(bits, radius)) * (1 + count / 2 ** bits) for _, bits, radius in plan)

    plans = []
    for number in (2, 3, 4):
        edges = [BITS * i // number for i in range(number + 1)]
        shares = [(most_different + 1 + i) // number for i in range(number)]
        plans.append([(low, high - low, share - 1) for low, high, share in zip(edges, edges[1:], shares) if share])
    return min(plans, key=cost)


def ball(bits: int, radius: int) -> list[int]:
    """The masks of at most ``radius`` bits among the lowest ``bits``."""
    masks = {0}
    for _ in range(radius):
        masks |= {mask | 1 << bit for mask in masks for bit in range(bits)}
    return sorted(masks)


def places(plan: list[tuple[int, int, int]], whole_ball: bool) -> Column:
    """An array of table places of a fingerprint, segment and value as one number: its own, or all in the balls around them."""
    def around(number: int, low: int, bits: int, radius: int) -> Column:
        own = F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << bits) - 1)).bitwiseOR(F.lit(number << 40))
        masks = ball(bits, radius) if whole_ball else [0]
        return F.transform(F.array(*[F.lit(mask).cast("bigint") for mask in masks]), lambda mask: own.bitwiseXOR(mask))

    return F.concat(*[around(number, *segment) for number, segment in enumerate(plan)])


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_DIFFERENT


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """(node, component) of the distinct fingerprints that have links, through links between any of them."""
    spark, folder = fingerprints.sparkSession, scratch_path(fingerprints.sparkSession, "fingerprints")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    plan = segment_plan(fingerprints.count())
    entries = fingerprints.select("fingerprint", F.explode(places(plan, False)).alias("place"))
    firsts = entries.groupBy("place").agg(F.min("fingerprint").alias("first"))
    to_first = entries.join(firsts, "place").where((F.col("fingerprint") != F.col("first")) & _near("fingerprint", "first"))
    to_first = saved(to_first.select(F.col("first").alias("a"), F.col("fingerprint").alias("b")), "to-first")
    joined = connected_components(to_first).withColumnRenamed("node", "fingerprint")
    placed = saved(fingerprints.join(joined, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint")), "placed")

    asked = placed.select(F.col("fingerprint").alias("a"), F.col("component").alias("of_a"), F.explode(places(plan, True)).alias("place"))
    held = placed.select(F.col("fingerprint").alias("b"), F.col("component").alias("of_b"), F.explode(places(plan, False)).alias("place"))
    # The ball is symmetric: each pair is found from its smaller side.
    between = asked.join(held, "place").where((F.col("a") < F.col("b")) & (F.col("of_a") != F.col("of_b")) & _near("a", "b"))
    between = saved(between.select("a", "b").distinct(), "between")
    return connected_components(to_first.unionByName(between))


def similar_fingerprints(documents: DataFrame) -> DataFrame:
    """For each document (doc_id, text): its fingerprint as bigint, and component_id, the smallest doc_id
    that links lead to, itself included. Repeated rows and repeated ids get equal results; a null id
    never names a component that has another. An empty table gives an empty result."""
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "simhash")
    with_fingerprints(documents).write.parquet(f"{folder}/documents")
    rows = spark.read.parquet(f"{folder}/documents")
    classes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    components = near_fingerprints(classes.select("fingerprint")).withColumnRenamed("node", "fingerprint")
    placed = classes.join(components, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"))
    return (rows.join(placed.join(names, "component").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", "component_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document in hexadecimal digits, and the group of near-duplicates it belongs to."""
    found = similar_fingerprints(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
