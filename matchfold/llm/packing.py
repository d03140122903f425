"""Packing tokenized documents into sequences by length patterns.

Documents longer than a sequence are cut into full pieces and a rest. What is left to decide only
depends on how many pieces there are of each length, a histogram of at most ``capacity`` bins:

1. patterns of a few lengths that fill a sequence, or nearly, are listed;
2. non-negative least squares fits how often to use each pattern to the histogram;
3. the counts are rounded down so that no length is overdrawn;
4. the few pieces left over are packed best-fit, again as counts.

The plan is a short list of pattern repeats. Each piece finds its place in it from its length and
its rank among pieces of that length, so pieces are placed where they are, without a global sort.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from matchfold.llm.word_tokens import shared_tokenizer
from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

CAPACITY = 4096
#: Pieces in a pattern at most, and second lengths tried with each length.
MOST_LENGTHS, COMPANIONS = 6, 24
#: What a pattern pays for an empty sequence, in units of one fully missed length.
ROOM_PRICE = 3.0
#: Ends every document.
END_TOKEN = 1
#: Characters of text tokenized at once.
BATCH_CHARS = 4 << 20


# --- pieces

def cut_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of tokenized documents (doc_id, text): doc_id, piece, start, length and ids, in a
    document's order, with END_TOKEN after its last token. Null and empty texts have that token only."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = shared_tokenizer(definition.value)
        for batch in batches:
            for _, part in batch.groupby(batch["text"].str.len().fillna(0).cumsum() // BATCH_CHARS):
                rows = [(doc, n, n * capacity, len(ids), ids.tobytes())
                        for doc, tokens in zip(part["doc_id"], tokenizer.encode(part["text"].tolist()))
                        for n, ids in enumerate(_pieces(np.append(tokens, np.array([END_TOKEN], "<u4")), capacity))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"]).astype({"doc_id": "Int64"})
            # Python processes outlive their tasks, and would keep the room of past batches from later steps.
            pa.default_memory_pool().release_unused()

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(
        cut, "doc_id bigint, piece int, start bigint, length bigint, ids binary")


def _pieces(ids: np.ndarray, capacity: int) -> list[np.ndarray]:
    return [ids[at:at + capacity] for at in range(0, len(ids), capacity)]


# --- planning

def list_patterns(histogram: np.ndarray) -> np.ndarray:
    """Patterns worth using, one row of up to MOST_LENGTHS lengths each (0: none), longest first.

    ``histogram[n]`` counts the pieces of length n. Each length is paired with a spread of second
    lengths; the gap is then filled with the largest lengths that fit, again and again.
    """
    capacity, lengths = len(histogram) - 1, np.flatnonzero(histogram)
    fitting = lambda room: np.where((i := np.searchsorted(lengths, room, side="right")) > 0, lengths[i - 1], 0)
    first = np.repeat(lengths, COMPANIONS)
    room = capacity - first
    columns = [first, fitting((room * np.tile(np.linspace(0, 1, COMPANIONS), len(lengths))).astype(np.int64))]
    room = room - columns[1]
    while room.any() and len(columns) < MOST_LENGTHS:
        columns.append(fitting(np.where(columns[-1] > 0, room, 0)))
        room = room - columns[-1]
    return np.unique(np.sort(np.column_stack(columns), axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, rounds: int = 300) -> np.ndarray:
    """How often to use each pattern: non-negative least squares of the pieces used against the histogram.

    Solved by multiplicative updates, which keep every count non-negative and only read the few
    lengths that a pattern has. Errors are weighed by the size of their bin, so rare lengths count
    too, and patterns pay for the room they leave.
    """
    capacity, used = len(histogram) - 1, patterns > 0
    weight = np.where(histogram > 0, 1 / np.maximum(histogram, 1), 0.0)
    back = lambda values: (values[patterns] * used).sum(axis=1)
    price = ROOM_PRICE * (1 - patterns.sum(axis=1) / capacity)
    counts, wanted = np.full(len(patterns), histogram.sum() / len(patterns)), back(histogram * weight)
    for _ in range(rounds):
        made = np.bincount(patterns[used], np.repeat(counts, used.sum(axis=1)), minlength=capacity + 1)
        counts *= wanted / np.maximum(back(made * weight) + price, 1e-12)
    return counts


def plan_sequences(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences follow each; together they use up the histogram.

    What rounding leaves over is fitted again while that places a tenth of it.
    """
    left, plan, before = histogram.astype(np.int64), [], np.inf
    while left.sum() < 0.9 * before and left.any():
        before = left.sum()
        patterns = list_patterns(left)
        repeats = fit_repeats(patterns, left).astype(np.int64)
        for at in np.argsort(-patterns.sum(axis=1), kind="stable"):
            pattern = patterns[at][patterns[at] > 0]
            sizes, times = np.unique(pattern, return_counts=True)
            if count := min(int(repeats[at]), int((left[sizes] // times).min())):
                left[sizes] -= times * count
                plan.append((tuple(pattern.tolist()), count))
    return plan + best_fit(left)


def best_fit(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing on counts: pieces of one length go together, as many as there are equal gaps."""
    capacity, gaps = len(histogram) - 1, {0: []}
    open_gaps: list[int] = []
    for length in reversed(np.flatnonzero(histogram).tolist()):
        left = int(histogram[length])
        while left:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                each = capacity // length
                fresh = [((length,) * each, left // each)] if left >= each else []
                if left % each:
                    fresh.append(((length,) * (left % each), 1))
                taken, left = fresh, 0
            else:
                gap = open_gaps[at]
                pattern, count = gaps[gap].pop()
                if not gaps[gap]:
                    open_gaps.pop(at)
                    del gaps[gap]
                fill = min(gap // length, max(1, left // count))
                use = min(count, left // fill)
                taken = [((*pattern, *(length,) * fill), use)] + ([(pattern, count - use)] if count > use else [])
                left -= use * fill
            for pattern, count in taken:
                gap = capacity - sum(pattern)
                if gap and gap not in gaps:
                    insort(open_gaps, gap)
                gaps.setdefault(gap, []).append((pattern, count))
    return [group for groups in gaps.values() for group in groups]


class Places:
    """Turns a piece's length and rank among pieces of that length into (sequence, offset)."""

    def __init__(self, plan: list[tuple[tuple[int, ...], int]]):
        rows, sequence = [], 0
        for pattern, count in plan:
            offsets = np.cumsum((0, *pattern[:-1]))
            rows += [(length, sequence, int(offset), count) for length, offset in zip(pattern, offsets)]
            sequence += count
        runs = np.array(rows, np.int64).reshape(-1, 4)
        runs = runs[np.argsort(runs[:, 0], kind="stable")]
        # Ranks start anew with each length; sorting by (length, first rank) makes every run one search away.
        before = np.cumsum(runs[:, 3]) - runs[:, 3]
        first_of_length = np.searchsorted(runs[:, 0], runs[:, 0])
        self.runs, self.ranks = runs, before - before[first_of_length] if len(runs) else before
        self.keys = (runs[:, 0] << 48) + self.ranks

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.keys, (lengths << 48) + ranks, side="right") - 1
        return self.runs[at, 1] + ranks - self.ranks[at], self.runs[at, 2]


# --- placing

def number_by_length(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rank of each piece among those of its length on this task."""
    seen = np.zeros(1, np.int64)
    for batch in batches:
        lengths = batch["length"].to_numpy()
        seen = np.pad(seen, (0, max(0, int(lengths.max(initial=0)) + 1 - len(seen))))
        order = np.argsort(lengths, kind="stable")
        sizes = np.bincount(lengths, minlength=len(seen))
        ranks = np.empty(len(lengths), np.int64)
        ranks[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        yield batch.assign(rank=ranks + seen[lengths])
        seen = seen + sizes


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces, any rows with a ``length`` from 1 to ``capacity``.

    Pieces are saved with the number of their task and their rank on it. A small table of counts by
    task and length turns that into the rank among all pieces of the length. Sent to the driver: one
    count for each length. Columns named task, rank, before, sequence_id or offset are replaced.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("task", "rank", "before", "sequence_id", "offset").withColumn("task", F.spark_partition_id())
    schema = T.StructType([*pieces.schema.fields, T.StructField("rank", T.LongType())])
    saved = scratch_path(spark, "pieces")
    pieces.mapInPandas(number_by_length, schema).write.parquet(saved)
    pieces = spark.read.parquet(saved)

    # The last rank on a task says how many pieces of the length it has.
    counts = pieces.groupBy("length", "task").agg((F.max("rank") + 1).alias("n"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row.length] = row.n
    plan = spark.sparkContext.broadcast(plan_sequences(histogram))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    @pandas_udf("sequence_id bigint, offset bigint")
    def place(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        places = Places(plan.value)
        for lengths, ranks in batches:
            sequences, offsets = places.find(lengths.to_numpy(), ranks.to_numpy())
            yield pd.DataFrame({"sequence_id": sequences, "offset": offsets})

    return (pieces.join(before, ["length", "task"]).withColumn("place", place("length", F.col("before") + F.col("rank")))
            .select(*[c for c in pieces.columns if c not in ("task", "rank")], "place.sequence_id", "place.offset"))


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of each document goes. ``tokenizer_file`` defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names."""
    return pack_documents(read_table(spark, root, "documents", ["doc_id", "text"]), tokenizer_file)


def pack_documents(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents (doc_id, text): doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_pieces(documents, tokenizer_file)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
