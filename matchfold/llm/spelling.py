"""Grouping spelling variants: each word of a corpus with the much more frequent word it is probably a slip of.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Near words share
their first or their last half, so the vocabulary is dealt into blocks by halves, and each block is searched
with a bit-sliced index: one bit set over the block's words for each letter at each position. A word is read
letter by letter against it. Four bit sets follow which words agree so far, and which do after one replaced,
one extra or one missing letter, the last two by looking one position ahead or behind. A step thus compares
the letter with 64 words at a time.

Texts, counts and pairs stay distributed: a task holds one block, and reports for each word only how many
near words the block has and the most frequent of them. Halves that very many words share are split into
several blocks that are searched against each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchfold.llm.words import word_lists
from matchfold.session import scratch_path

LEAST_LETTERS, LEAST_COUNT, TIMES_AS_FREQUENT = 6, 5, 5
#: Words counted at once on a task, words of a block, and 64-bit parts of bit sets worked on at once.
COUNTED_TOGETHER, BLOCK_WORDS, CELLS = 1 << 18, 4096, 1 << 18
#: Latin-1 with A to Z in lower case and a space for whatever is neither a letter of ASCII nor from U+00C0 on.
LETTERS = bytes(c if c >= 0xC0 or c < 128 and chr(c).isalpha() else 32 for c in range(256)).lower()
WORD_TYPE = "word string, n bigint"


def letter_runs(text: str | None) -> Iterator[list[bytes]]:
    """Runs of the letters A to Z and U+00C0 to U+00FF, in Latin-1: one byte for each letter."""
    return word_lists((text or "").encode("latin-1", "replace").translate(LETTERS))


def word_counts(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): how often each word occurs in the column ``text``; short and rare words are left out."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()

        def counted() -> pd.DataFrame:
            return pd.DataFrame({"word": np.array([word.decode("latin-1") for word in found], object), "n": np.fromiter(found.values(), np.int64, len(found))})

        for batch in batches:
            for text in batch["text"]:
                for words in letter_runs(text):
                    found.update(word for word in words if len(word) >= least_letters)
                if len(found) >= COUNTED_TOGETHER:
                    yield counted()
                    found.clear()
        yield counted()

    return texts.select("text").mapInPandas(count, WORD_TYPE).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def near_words(queries: np.ndarray, words: np.ndarray, half: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For some queries at a time: their places, and as bit sets over ``words`` those that exactly one letter
    sets apart and those that begin with the same ``half`` letters.

    Both are matrices of letter codes of one width, a row for each word, ended by at least three zeros.
    """
    codes, spread = np.unique(words, return_inverse=True)
    spread = spread.reshape(words.shape)
    parts = -(-len(words) // 64)

    def position(at: int) -> np.ndarray:
        """The bit sets of the words with each letter at a position; the last one, for other letters, is empty."""
        sets = np.zeros((len(codes) + 1, parts * 64), bool)
        if 0 <= at < words.shape[1]:
            sets[spread[:, at], np.arange(len(words))] = True
        return np.packbits(sets, axis=1, bitorder="little").view(np.uint64)

    places = np.minimum(np.searchsorted(codes, queries), len(codes) - 1)
    letters = np.where(codes[places] == queries, places, len(codes))
    index = [position(at) for at in range(-1, words.shape[1])] + [position(words.shape[1] - 1)]
    step = max(1, CELLS // parts)
    for first in range(0, len(queries), step):
        part = letters[first:first + step]
        same = np.full((len(part), parts), ~np.uint64(0))
        replaced, extra, missing, begun = np.zeros_like(same), same, np.zeros_like(same), same
        for at in range(part.shape[1]):
            letter = part[:, at]
            behind, here, ahead = (index[at + shift][letter] for shift in (0, 1, 2))
            missing = same | missing & behind
            replaced = replaced & here | same & ~here
            same = same & here
            extra = same | extra & ahead
            if at + 1 == half:
                begun = same
        yield np.arange(first, first + len(part)), (replaced | extra | missing) & ~same, begun


def _letter_codes(words: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(word.ljust(width, b"\0") for word in words), np.uint8).reshape(-1, width)


def search_block(block: pd.DataFrame) -> pd.DataFrame:
    """The near words that each asking word of a block has among its indexed ones: how many, and the best.

    A pair belongs to the half of its shorter word, and to the first halves if it shares these; other blocks
    leave it out, so every pair is counted once in each direction.
    """
    half, last = int(block["half"].iloc[0]), bool(block["last"].iloc[0])
    indexed = block[block["indexed"]].sort_values(["n", "word"], ascending=[False, True])
    asking = block[block["asking"]]
    if not len(indexed) or not len(asking):
        return pd.DataFrame({"word": [], "near": [], "best": [], "best_n": []})
    words = [word.encode("latin-1") for word in indexed["word"]]
    queries = [word.encode("latin-1") for word in asking["word"]]
    width = -(-len(words) // 64) * 64
    long = np.packbits(np.pad([len(word) == 2 * half + 2 for word in words], (0, width - len(words))), bitorder="little").view(np.uint64)
    long_queries = np.array([len(word) == 2 * half + 2 for word in queries])
    found = []
    for rows, near, begun in near_words(_letter_codes(queries, 2 * half + 5), _letter_codes(words, 2 * half + 5), half):
        near = near & (~begun if last else begun)
        near[long_queries[rows]] &= ~long
        some = near.any(axis=1)
        rows, near = rows[some], near[some]
        # Words are indexed with the most frequent first, so the lowest bit is the best one.
        part = (near != 0).argmax(axis=1)
        bits = near[np.arange(len(near)), part]
        best = part * 64 + np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
        found.append(pd.DataFrame({"word": asking["word"].to_numpy(object)[rows], "near": np.bitwise_count(near).sum(axis=1, dtype=np.int64),
                                   "best": indexed["word"].to_numpy(object)[best], "best_n": indexed["n"].to_numpy()[best]}))
    return pd.concat(found)


def _search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Search rows that come sorted by half and unit in blocks of whole units."""
    rest = None
    for batch in batches:
        rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        kinds = np.flatnonzero((rows["half"].diff().fillna(0) != 0) | (rows["last"].astype(int).diff().fillna(0) != 0))
        units = np.flatnonzero(rows["unit"].ne(rows["unit"].shift()) | np.isin(np.arange(len(rows)), kinds))
        at = 0
        while True:
            ends = np.concatenate([kinds[kinds > at][:1], units[units >= at + BLOCK_WORDS][:1]])
            if not len(ends):
                break
            yield search_block(rows.iloc[at:ends.min()])
            at = ends.min()
        rest = rows.iloc[at:]
    if rest is not None and len(rest):
        yield search_block(rest)


def _dealt(vocabulary: DataFrame, least_letters: int) -> DataFrame:
    """The vocabulary by first and last halves: rows (half, last, unit, word, n, indexed, asking)."""
    length = F.length("word")
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    dealt = (vocabulary.select("word", "n", F.explode(F.filter(halves, lambda half: half >= least_letters // 2)).alias("half"))
             .select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("last"))
             .withColumn("shared", F.when(F.col("last"), F.expr("right(word, half)")).otherwise(F.expr("left(word, half)"))))
    large = dealt.groupBy("half", "last", "shared").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") > BLOCK_WORDS)
    split = dealt.join(large, ["half", "last", "shared"], "left").withColumn("parts", F.coalesce(F.ceil(F.col("words") / BLOCK_WORDS), F.lit(1)))
    # A unit compares the words of one part with those of another; each part meets every part, itself included.
    own, others = F.pmod(F.xxhash64("word"), F.col("parts")), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)
    unit = lambda index, ask, indexed, asking: F.struct(index.alias("index"), ask.alias("ask"), indexed.alias("indexed"), asking.alias("asking"))
    units = F.concat(F.transform(others, lambda other: unit(own, other, F.lit(True), other == own)),
                     F.transform(F.filter(others, lambda other: other != own), lambda other: unit(other, own, F.lit(False), F.lit(True))))
    return (split.select("half", "last", "shared", "word", "n", F.explode(units).alias("of"))
            .select("half", "last", F.concat_ws(" ", "shared", "of.index", "of.ask").alias("unit"), "word", "n", "of.indexed", "of.asking"))


def spelling_variants(texts: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """One row for each word in the column ``text`` that is long and frequent enough: word, form, root, n,
    n_near, form_n.

    ``n_near`` counts the near words. ``form`` is the most frequent of them (of equals the first by code
    points) if it is at least ``times`` as frequent as the word, else null. ``root`` follows the forms to the
    last one and is the word itself without a form. Null and empty texts hold no words; repeated rows count
    each time.
    """
    spark, folder = texts.sparkSession, scratch_path(texts.sparkSession, "spelling")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = saved(word_counts(texts, least_letters, least_count), "vocabulary")
    order = ["half", "last", "unit"]
    found = (_dealt(vocabulary, least_letters).repartition(*order).sortWithinPartitions(*order)
             .mapInPandas(_search_blocks, "word string, near bigint, best string, best_n bigint"))
    best = found.groupBy("word").agg(F.sum("near").alias("near"), F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("first"))
    frequent = -F.col("first.less") >= times * F.col("n")
    words = saved(vocabulary.join(best, "word", "left")
                  .select("word", F.when(frequent, F.col("first.best")).alias("form"), "n", F.coalesce("near", F.lit(0)).alias("n_near"),
                          F.when(frequent, -F.col("first.less")).alias("form_n")), "words")

    # Each step doubles the number of forms that a root has followed. Forms are always more frequent, so there are no circles.
    roots, step = saved(words.where("form is not null").select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step += 1
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{step}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
