"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least
0.75. Candidates come from prefixes that mix single shingles and combinations:

* shingles are ordered by class, rare ones first, and by hash within a class;
* a document with enough rare shingles is indexed by a prefix of single ones, just long enough that
  a similar document must share one of them;
* any other document is indexed by all its rare shingles, and by combinations of two neighbouring
  frequent shingles from a longer prefix, long enough that similar documents must have two
  neighbours in common. A passage that very many documents quote thus never becomes a candidate
  list of its own unless the documents consist of little else.

Which shingles are frequent is counted over all documents; it only affects the cost, not the result.
Texts that have one signature in common often have many. A pair is not made in a list if its members also
share one of their signatures just before that one, since an earlier list then holds the pair. It is not made
either if the shingles before that signature, which the members then do not share, leave too few for similar sets.
Candidates are first compared by small parity sketches that can only rule out pairs that are too
different, then verified on whole shingle sets. Long candidate lists are not expanded into pairs: all
members are compared with the first one, linked documents become one component, and only lists that
still span several components are compared with further members.

Documents with one text are one class from the start. Texts and shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType

from matchfold.llm.components import connected_components
from matchfold.session import scratch_path
from matchfold.sources.feeds import read_table

SHINGLE_WORDS = 5
#: A shingle is frequent from this many documents on; the threshold doubles until the list fits in MOST_FREQUENT.
FREQUENT, MOST_FREQUENT = 16, 1 << 20
#: Preceding signatures that each entry of a candidate list carries.
CARRIED = 12
#: Shingles counted together on a task, and how many documents must share one there for it to be reported.
COUNTED_TOGETHER, LEAST_TOGETHER = 4 << 20, 2
REMEMBERED_WORDS, SPLIT_BYTES, BATCH_ROWS = 1 << 18, 4 << 20, 500
MULTIPLIER, MIXER = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


class WordHashes(dict):
    """Remembers the hash of each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles: runs of five words, or all words of a shorter text.

    Words are separated by ASCII white space and compared without regard to the case of A to Z.
    """
    plain, at, parts = (text or "").encode().lower(), 0, []
    while at < len(plain):
        end = at + SPLIT_BYTES
        while end < len(plain) and plain[end] not in b" \t\n\r\x0b\x0c":
            end += 1
        words = plain[at:end].split()
        parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
        at = end
    words = parts[0] if len(parts) == 1 else np.concatenate([np.empty(0, np.uint64), *parts])
    size = min(SHINGLE_WORDS, len(words))
    if not size:
        return words
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        mixed = (mixed * MULTIPLIER) + words[k:len(words) - size + 1 + k]
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed * MIXER)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """Index entries of a document such that any two similar documents share at least one, in an order that is
    the same for all documents, and the number of its rare shingles.

    With n shingles a similar document lacks at most n/4 of them, so among n/4 + 1 one is shared. If
    only frequent ones are shared, then in a prefix of n/2 + 2 frequent shingles those that either
    document lacks are too few to separate all the shared ones, and two neighbours are common. A single
    shingle has no neighbour and is an entry itself.
    """
    n = len(shingles)
    if n == 1:
        return shingles, 1
    at = np.minimum(np.searchsorted(frequent, shingles), max(len(frequent) - 1, 0))
    often = frequent[at] == shingles if len(frequent) else np.zeros(n, bool)
    rare = shingles[~often]
    if len(rare) > n // 4:
        return rare[:n // 4 + 1], len(rare)
    common = shingles[often][:n // 2 + 2]
    pairs = (common[:-1] * MULTIPLIER ^ common[1:]) * MIXER
    return np.concatenate([rare, pairs]), len(rare)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Jaccard similarity of at least 0.75, in whole numbers."""
    if 4 * min(len(a), len(b)) < 3 * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= 75 * (len(both) - shared)


def sketch(shingles: np.ndarray) -> bytes:
    """Whether an odd number of shingles falls on each of two to four bits a shingle."""
    bits = 1 << max(2 * len(shingles), 8).bit_length()
    return np.packbits(np.bincount((shingles & np.uint64(bits - 1)).view(np.int64), minlength=bits) & 1, bitorder="little").tobytes()


def may_be_similar(a: bytes, b: bytes, sizes: int) -> bool:
    """False only for dissimilar sets. Each shingle that one set lacks changes one bit, and similar sets
    differ in at most a seventh of their ``sizes`` taken together. Sketches fold to half by parity."""
    short, long = sorted((a, b), key=len)
    x, y = int.from_bytes(short, "little"), int.from_bytes(long, "little")
    half = len(long)
    while half > len(short):
        half //= 2
        y = y >> 8 * half ^ y & (1 << 8 * half) - 1
    return 7 * (x ^ y).bit_count() <= sizes


def _keyed(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", "text", F.xxhash64("text").alias("key"))


def _count_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (doc_id, key, n) for each document, with a sketch where its text is new to the task, and a row
    (shingle, hits) for each shingle that several different texts of the task share."""
    hashes, seen, sets, size = WordHashes(), set(), [], 0

    def shared() -> pd.DataFrame:
        found, hits = np.unique(np.concatenate([np.empty(0, np.uint64), *sets]), return_counts=True)
        often = hits >= LEAST_TOGETHER
        return pd.DataFrame({"doc_id": pd.NA, "key": pd.NA, "n": pd.NA, "sketch": None, "shingle": found[often].view(np.int64), "hits": hits[often]})

    for batch in batches:
        sizes, sketches = np.zeros(len(batch), np.int64), [None] * len(batch)
        for i, (key, text) in enumerate(zip(batch["key"], batch["text"])):
            shingles = shingle_set(text, hashes)
            sizes[i] = len(shingles)
            if key not in seen:
                seen.add(key)
                sketches[i] = sketch(shingles)
                sets.append(shingles)
                size += len(shingles)
            if size >= COUNTED_TOGETHER:
                yield shared()
                seen, sets, size = set(), [], 0
        yield pd.DataFrame({"doc_id": batch["doc_id"].astype("Int64"), "key": batch["key"], "n": sizes, "sketch": sketches,
                            "shingle": pd.NA, "hits": pd.NA})
    yield shared()


def _frequent_shingles(counted: DataFrame) -> np.ndarray:
    hits = counted.where("shingle is not null").groupBy("shingle").agg(F.sum("hits").alias("hits"))
    least = FREQUENT
    while hits.where(F.col("hits") >= least).count() > MOST_FREQUENT:
        least *= 2
    found = hits.where(F.col("hits") >= least).select("shingle").toPandas()["shingle"].to_numpy(np.int64)
    return np.sort(found.view(np.uint64))


def _candidate_lists(keyed: DataFrame, frequent: np.ndarray) -> DataFrame:
    """Members (signature, key, n, left, rank, before) of every signature that different texts share.

    Ranks start at 1. ``before`` has the text's signatures in this table just before this one. Texts whose
    first common signature is this one share at most ``left`` shingles: none of the rare ones before it.
    """
    sent = keyed.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, seen = WordHashes(), set()
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[at:at + BATCH_ROWS]
                keys, sizes, rare, found = [], [], [], []
                for key, text in zip(part["key"], part["text"]):
                    if key not in seen:
                        seen.add(key)
                        shingles = shingle_set(text, hashes)
                        keys.append(key)
                        sizes.append(len(shingles))
                        entries, number = signatures(shingles, sent.value)
                        found.append(entries)
                        rare.append(number)
                times = np.array([len(f) for f in found], np.int64)
                place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                n = np.repeat(np.array(sizes, np.int64), times)
                yield pd.DataFrame({"signature": np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64),
                                    "key": np.repeat(np.array(keys, np.int64), times), "n": n, "place": place,
                                    "left": n - np.minimum(place, np.repeat(np.array(rare, np.int64), times))})

    listed = keyed.select("key", "text").mapInPandas(index, "signature bigint, key bigint, n int, place int, left int")
    whole = Window.partitionBy("signature")
    return (listed.select("signature", "key", "n", "place", "left", F.dense_rank().over(whole.orderBy("key")).alias("rank"),
                          F.min("key").over(whole).alias("low"), F.max("key").over(whole).alias("high"))
            .where("low <> high").select("signature", "key", "n", "place", "left", "rank").repartition("key").distinct()
            .withColumn("before", F.collect_list("signature").over(Window.partitionBy("key").orderBy("place").rowsBetween(-CARRIED, -1)))
            .drop("place"))


@pandas_udf(BooleanType())
def _is_possible(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series(list(map(may_be_similar, a, b, sizes.tolist())), dtype=bool)


@pandas_udf(BooleanType())
def _is_similar(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)], dtype=bool)


def _with_both(pairs: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("key").alias(side), F.col(column).alias(f"of_{side}")), side)
    return pairs


def _shingle_sets(keyed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle set of each wanted text (key, doc_id of one document that has it)."""
    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), BATCH_ROWS):
                part = batch.iloc[at:at + BATCH_ROWS]
                yield pd.DataFrame({"key": part["key"], "shingles": [shingle_set(text, hashes).tobytes() for text in part["text"]]})

    wanted = wanted.select(F.col("key").alias("wanted"), F.col("doc_id").alias("holder"))
    texts = keyed.join(wanted, (F.col("key") == F.col("wanted")) & F.col("doc_id").eqNullSafe(F.col("holder")), "left_semi")
    # Only a row that is stored several times is still repeated here.
    return texts.groupBy("key").agg(F.min("text").alias("text")).mapInPandas(build, "key bigint, shingles binary")


def _open_pairs(lists: DataFrame, first: int, depth: int) -> DataFrame:
    """Pairs (a, b) of members in different components that can be similar by their sizes.

    In the list of their first common signature, two texts share none before it, so pairs that do are left
    to an earlier list, and there the shingles left to each bound what they have in common.
    """
    heads = lists.where((F.col("rank") >= first) & (F.col("rank") < first + depth)).select(
        "signature", F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("rank").alias("head"), F.col("component").alias("other"),
        F.col("before").alias("before_a"), F.col("left").alias("left_a"))
    return (heads.join(lists, "signature")
            .where((F.col("rank") > F.col("head")) & (F.col("component") != F.col("other"))
                   & (7 * F.least("left", "left_a") >= 3 * (F.col("n") + F.col("n_a"))) & ~F.arrays_overlap("before", "before_a"))
            .select("a", F.col("key").alias("b"), (F.col("n") + F.col("n_a")).alias("sizes")))


def _open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists whose members belong to several components, with the component of each member."""
    placed = (lists.drop("component").join(components.withColumnRenamed("node", "key"), "key", "left")
              .withColumn("component", F.coalesce("component", "key")))
    several = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return placed.join(several.select("signature"), "signature", "left_semi")


def near_duplicate_components(documents: DataFrame) -> DataFrame:
    """For each document (doc_id, text): its key, n_shingles and component_id, the smallest doc_id that
    links lead to. Texts without words are linked with nothing, and null ids never name a component
    that has another."""
    spark, folder = documents.sparkSession, scratch_path(documents.sparkSession, "near-duplicates")

    def saved(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keyed = _keyed(documents)
    counted = saved(keyed.mapInPandas(_count_shingles, "doc_id bigint, key bigint, n bigint, sketch binary, shingle bigint, hits bigint"), "counted")
    lists = saved(_candidate_lists(keyed, _frequent_shingles(counted)), "lists")
    texts = saved(counted.where("sketch is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("sketch").alias("sketch")), "texts")

    def verified(pairs: DataFrame, turn: int) -> DataFrame:
        """The similar pairs. Whole shingle sets are only built and sent for pairs that the sketches leave open."""
        possible = saved(_with_both(pairs, texts, "sketch").where(_is_possible("of_a", "of_b", "sizes")).select("a", "b"), f"possible-{turn}")
        either = possible.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        sets = saved(_shingle_sets(keyed, texts.join(either, "key", "left_semi")), f"sets-{turn}")
        return saved(_with_both(possible, sets, "shingles").where(_is_similar("of_a", "of_b")).select("a", "b"), f"links-{turn}")

    # First each text is only compared with one other; most lists then lie within one component and
    # need no more. Of the others, a few members are compared with all after them, and then, in lists that
    # still span several components, the rest.
    lists, links = lists.withColumn("component", F.col("key")), None
    for turn, (first, depth) in enumerate([(1, 1), (1, 8), (9, 1 << 30)]):
        pairs = _open_pairs(lists, first, depth)
        pairs = pairs.groupBy("b").agg(F.min_by(F.struct("a", "sizes"), "a").alias("first")).select("first.*", "b") if turn == 0 else pairs.distinct()
        found = verified(pairs, turn)
        links = found if links is None else links.unionByName(found)
        components = saved(connected_components(links), f"components-{turn}")
        if turn == 2:
            break
        lists = saved(_open_lists(lists.where(F.col("rank") >= (first if turn == 0 else first + depth)), components), f"lists-{turn}")
        if lists.isEmpty():
            break

    rows = counted.where("n is not null").select("doc_id", "key", "n")
    classes = rows.where("n > 0").groupBy("key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies"))
    placed = classes.join(components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    names = placed.groupBy("component").agg(F.min("least").alias("component_id"), F.sum("copies").alias("members")).where("members > 1")
    # Only texts that share a component with another document need a name from the table.
    named = placed.join(names, "component").select("key", "component_id")
    return (rows.join(named, "key", "left")
            .select("doc_id", "key", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicate_components(read_table(spark, root, "documents", ["doc_id", "text"])).drop("key")


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents that name their group, all columns kept. Rows that repeat both the id and the text
    of such a document are the same document and stay with it; null ids stay where no other id is in the group."""
    key, found = "__key", near_duplicate_components(documents)
    dropped = found.where(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("__id"), F.col("key").alias("__other")).distinct()
    marked = documents.withColumn(key, F.xxhash64("text"))
    return marked.join(dropped, marked["doc_id"].eqNullSafe(dropped["__id"]) & (marked[key] == dropped["__other"]), "left_anti").drop(key)
