"""Finding benchmark passages in training documents with an FM-index per shard.

A passage is a window of consecutive words of a benchmark item, or a whole item that is shorter.
A shard is one batch of documents on one task, so documents are never shuffled:

* the words of the shard become numbers of the benchmark's vocabulary. Stretches of known words
  too short for any passage cannot hold one and are left out of the index;
* the rest is sorted by suffix; the Burrows-Wheeler transform goes into a wavelet matrix;
* all passages are searched backwards at once through wavelet ranks, and the places of their
  occurrences are found by walking back to the nearest sampled suffix position;
* overlapping occurrences merge into spans, the parts of the document to remove or report.

The benchmark is sent to the tasks in blocks of bounded size. With several blocks each document
passes through one step per block, which adds its spans to those found before.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchfold.sources.feeds import read_table

WINDOW = 13
#: Benchmark text sent to the tasks at once.
BLOCK_BYTES = 32 << 20
#: Every so many words one suffix position is kept.
SAMPLE_EVERY = 32
#: Bytes of a long text split into words at once.
SPLIT_BYTES = 4 << 20

#: ASCII letters in lower case, digits and all bytes of other characters make words; the rest separates them.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: str | None) -> Iterator[list[bytes]]:
    """The words of a text, in lists of bounded size."""
    plain, at = (text or "").encode().translate(WORD_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + SPLIT_BYTES)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split()
        at = end


class Passages:
    """The distinct passages of a block of benchmark items, as word numbers from 1."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW):
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = [item for item, _ in items]
        found: dict[bytes, set[int]] = {}
        for item, (_, text) in enumerate(items):
            words = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for part in words_of(text) for w in part]
            numbers = np.array(words, np.int32)
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(numbers[at:at + window].tobytes(), set()).add(item)
        passages = sorted(found, key=len)
        self.lengths = np.array([len(p) // 4 for p in passages], np.int64)
        self.words = np.zeros((len(passages), window), np.int32)  # right-aligned
        for row, passage in zip(self.words, passages):
            row[window - len(passage) // 4:] = np.frombuffer(passage, np.int32)
        self.items = [sorted(found[p]) for p in passages]

    def numbers(self, text: str | None) -> np.ndarray:
        """Word numbers of a text; 0 for words that no item has."""
        parts = [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)) for words in words_of(text)]
        return parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.int32), *parts])


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Suffixes of the text in order. Zeros end a suffix; they come first, each different from all others."""
    n, zeros = len(text), text == 0
    rank = np.where(zeros, np.cumsum(zeros) - 1, text.astype(np.int64) + zeros.sum())
    step = 1
    while True:
        following = np.zeros(n, np.int64)
        following[:-step] = rank[step:] + 1
        following[zeros] = 0
        key = rank << 32 | following
        order = np.argsort(key)
        key = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.append(0, key[1:] != key[:-1]))
        if rank[order[-1]] == n - 1:
            return order
        step *= 2


class BitRanks:
    """How many ones come before a position of a bit vector."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.pad(bits, (0, -len(bits) % 64 + 64)), bitorder="little").view(np.uint64)
        self.words, self.before = packed, np.cumsum(np.bitwise_count(packed)) - np.bitwise_count(packed)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return (self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)).astype(np.int64)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class FMIndex:
    """Backward search over a text of word numbers in which zeros separate stretches."""

    def __init__(self, text: np.ndarray, symbols: int):
        """``symbols``: the largest word number."""
        order = suffix_order(text)
        before = np.where(order > 0, text[order - 1], 0)
        self.size, self.levels = len(text), []
        for bit in reversed(range(max(1, int(symbols).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, BitRanks(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        self.starts = np.append(0, np.cumsum(np.bincount(text, minlength=symbols + 1)))
        self.firsts = self._descend(np.arange(symbols + 1), np.zeros(symbols + 1, np.int64))
        # Kept positions: every so many words, and where a stretch begins, since nothing precedes it.
        kept = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)
        self.kept, self.places = BitRanks(kept), order[kept]

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, ranks in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbols >> bit & 1, ranks.zeros + ones, at - ones)
        return at

    def _rows(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """First row of the suffixes that put the symbol before the suffixes from row ``at`` on."""
        return self.starts[symbols] + self._descend(symbols, at) - self.firsts[symbols]

    def search(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of rows that begin with each passage; passages are right-aligned and filled with 0."""
        low, high = np.zeros(len(passages), np.int64), np.full(len(passages), self.size)
        for column in reversed(range(passages.shape[1])):
            live = np.flatnonzero((low < high) & (passages[:, column] > 0))
            symbols = passages[live, column]
            low[live], high[live] = self._rows(symbols, low[live]), self._rows(symbols, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: steps back to a kept position, plus the steps."""
        found, left, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(left):
            kept = self.kept.get(rows)
            found[left[kept]] = self.places[self.kept.ones(rows[kept])] + steps
            left, rows, steps = left[~kept], rows[~kept], steps + 1
            symbols, at = np.zeros(len(rows), np.int64), rows
            for bit, ranks in self.levels:
                one, ones = ranks.get(at), ranks.ones(at)
                symbols |= one.astype(np.int64) << bit
                at = np.where(one, ranks.zeros + ones, at - ones)
            rows = self.starts[symbols] + at - self.firsts[symbols]
        return found


def find_in_shard(texts: list[str | None], passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of each text, and every occurrence as (text, first word, passage)."""
    gap = np.zeros(1, np.int32)
    parts = [part for text in texts for part in (gap, passages.numbers(text))]
    sizes = np.array([len(p) for p in parts[1::2]], np.int64)
    none = sizes, *[np.empty(0, np.int64)] * 3
    if not len(passages.lengths):
        return none
    numbers = np.concatenate([*parts, gap])
    del parts
    # Stretches of known words that are long enough for the shortest passage, each with the gap before it.
    edges = np.flatnonzero(np.diff((numbers > 0).astype(np.int8)))
    begins, ends = edges[::2], edges[1::2] + 1
    long = ends - begins - 1 >= passages.lengths[0]
    begins, lengths = begins[long], (ends - begins)[long]
    if not len(begins):
        return none
    offsets = np.cumsum(lengths) - lengths
    origin = np.repeat(begins - offsets, lengths) + np.arange(lengths.sum())
    index = FMIndex(np.append(numbers[origin] * (np.arange(len(origin)) != np.repeat(offsets, lengths)), 0), len(passages.vocabulary))
    low, high = index.search(passages.words)
    times = np.maximum(high - low, 0)
    rows = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
    places = origin[index.locate(rows)]
    heads = np.cumsum(sizes + 1) - sizes  # of each text's first word in numbers
    text = np.searchsorted(heads, places, side="right") - 1
    return sizes, text, places - heads[text], np.repeat(np.arange(len(times)), times)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (text, start, end) in order, with those that overlap or touch joined."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans[:, 1], spans[:, 0]))]
    reach = np.maximum.accumulate(spans[:, 2] + (shift := spans[:, 0] * (spans[:, 2].max() + 2))) - shift
    fresh = np.append(True, (spans[1:, 0] != spans[:-1, 0]) | (spans[1:, 1] > reach[:-1]))
    last = np.append(np.flatnonzero(fresh)[1:] - 1, len(spans) - 1)
    return np.column_stack([spans[fresh, 0], spans[fresh, 1], reach[last]])


PASSAGES_TYPE = "n_words bigint, starts array<bigint>, ends array<bigint>, items array<string>"


def _report(texts: pd.Series, before: pd.DataFrame | None, passages: Passages) -> pd.DataFrame:
    sizes, text, first, passage = find_in_shard(texts.tolist(), passages)
    spans = [np.column_stack([text, first, first + passages.lengths[passage]]).astype(np.int64)]
    items: dict[int, set[str]] = {}
    for at, number in np.unique(np.column_stack([text, passage]), axis=0).tolist():
        items.setdefault(at, set()).update(passages.item_ids[i] for i in passages.items[number])
    if before is not None:
        for at, (starts, ends, names) in enumerate(zip(before["starts"], before["ends"], before["items"])):
            if len(starts):
                spans.append(np.column_stack([np.full(len(starts), at), starts, ends]))
                items.setdefault(at, set()).update(names)
    merged = merge_spans(np.concatenate(spans))
    cuts = np.searchsorted(merged[:, 0], np.arange(len(texts) + 1))
    return pd.DataFrame({"n_words": sizes, "starts": [merged[a:b, 1] for a, b in zip(cuts, cuts[1:])],
                         "ends": [merged[a:b, 2] for a, b in zip(cuts, cuts[1:])],
                         "items": [sorted(items.get(i, ())) for i in range(len(texts))]})


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[list[tuple[str, str | None]]]:
    """The items (item_id, text) in blocks of about ``block_bytes``; at least one block, maybe empty."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else rows
        yield [(r.item_id or "", r.text) for r in part.collect()]


def find_passages(text: Column, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> Column:
    """What a text shares with the benchmark, as a struct: its number of words, the merged spans of
    words (``starts``, ``ends``) and the sorted ids of the items found. Null and empty texts share nothing."""
    found = None
    for items in benchmark_blocks(benchmark, block_bytes):
        sent = benchmark.sparkSession.sparkContext.broadcast(items)
        found = _search(sent, window)(text) if found is None else _search_on(sent, window)(text, found)
    return found


def _search(items: Broadcast, window: int):
    @pandas_udf(PASSAGES_TYPE)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        passages = Passages(items.value, window)
        for texts in batches:
            yield _report(texts, None, passages)
    return search


def _search_on(items: Broadcast, window: int):
    """As _search, adding to what an earlier block found."""
    @pandas_udf(PASSAGES_TYPE)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        passages = Passages(items.value, window)
        for texts, before in batches:
            yield _report(texts, before, passages)
    return search


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the words lie inside benchmark passages."""
    hit = words_hit(found)
    return (hit > 0) & (20 * hit >= found["n_words"])


def words_hit(found: Column) -> Column:
    """Words of a document inside any passage."""
    total = lambda column: F.aggregate(found[column], F.lit(0).cast("bigint"), lambda a, b: a + b)
    return total("ends") - total("starts")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, how many repeat a benchmark passage, and from which items."""
    documents = read_table(spark, root, "documents", ["doc_id", "text"])
    benchmark = read_table(spark, root, "benchmark", ["item_id", "text"])
    found = F.col("found")
    return (documents.select("doc_id", find_passages(F.col("text"), benchmark).alias("found"))
            .select("doc_id", "found.n_words", words_hit(found).alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                    F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), is_contaminated(found).alias("contaminated")))


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns only."""
    number = "__found"
    marked = documents.withColumn(number, find_passages(F.col("text"), benchmark))
    return marked.where(~is_contaminated(F.col(number))).drop(number)
