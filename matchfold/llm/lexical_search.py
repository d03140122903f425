"""Ranked lexical search: the best documents for each of many queries, evaluated together.

A document's score for a query is a sum over the query's terms (BM25 weights in whole numbers), so queries
that share terms share parts of their sums. The queries are compiled into one plan: terms that several of
them use side by side become a node of their own, nodes are joined in the same way, and so on, which
gives a graph in which every shared sum has one node. For each batch of documents the nodes are computed
once, level by level, and every query adds up its few remaining nodes.

The documents are read twice for each block of queries: once for the statistics of the terms, once for
the scores. Each task keeps only the best documents of each query, so little is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchfold.llm.words import word_lists
from matchfold.sources.feeds import read_table

TOP = 10
#: Bytes of query texts evaluated in one go, and sums held at once on a task.
BLOCK_BYTES, CELLS = 1 << 20, 1 << 22
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A to Z change case.
SEPARATED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    return word_lists((text or "").encode("utf-8", "replace").translate(SEPARATED))


@dataclass(frozen=True)
class SharingPlan:
    """How to compute the sums of many queries from their terms.

    Leaves are terms times their repeats in a query. Each level adds nodes that are sums of two earlier
    ones; a query is the sum of the ``operands`` from its place in ``heads`` on.
    """

    terms: list[bytes]
    leaf_terms: np.ndarray
    leaf_times: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]
    operands: np.ndarray
    heads: np.ndarray

    @property
    def nodes(self) -> int:
        return len(self.leaf_terms) + sum(len(left) for left, _ in self.levels)

    def sums(self, parts: np.ndarray) -> np.ndarray:
        """The score of each query (rows) and document (columns) from each term's part of it."""
        made = np.empty((self.nodes, parts.shape[1]), np.int64)
        done = len(self.leaf_terms)
        np.multiply(parts[self.leaf_terms], self.leaf_times[:, None], out=made[:done])
        for left, right in self.levels:
            np.add(made[left], made[right], out=made[done:done + len(left)])
            done += len(left)
        return np.add.reduceat(made[self.operands], self.heads)


def sharing_plan(queries: list[Counter]) -> SharingPlan:
    """The plan for queries given as terms with their repeats; none may be empty.

    Terms are put in one order for all queries, most shared first, so that sets of terms that queries have
    in common tend to stand side by side. Neighbours that occur together in several queries are joined.
    """
    users = Counter(leaf for query in queries for leaf in query.items())
    leaves = sorted(users, key=lambda leaf: (-users[leaf], leaf))
    numbers = {leaf: number for number, leaf in enumerate(leaves)}
    sums, levels, count = [sorted(numbers[leaf] for leaf in query.items()) for query in queries], [], len(leaves)
    while True:
        together, made = Counter(pair for parts in sums for pair in zip(parts, parts[1:])), {}
        for at, parts in enumerate(sums):
            joined, i = [], 0
            while i < len(parts):
                pair, following = tuple(parts[i:i + 2]), tuple(parts[i + 1:i + 3])
                if len(pair) == 2 and together[pair] > 1 and together[pair] >= together.get(following, 0):
                    joined.append(made.setdefault(pair, count + len(made)))
                    i += 2
                else:
                    joined.append(parts[i])
                    i += 1
            sums[at] = joined
        if not made:
            break
        levels.append(tuple(np.array(list(made), np.int64).T))
        count += len(made)
    terms = sorted({term for term, _ in leaves})
    places = {term: place for place, term in enumerate(terms)}
    sizes = np.array([len(parts) for parts in sums])
    return SharingPlan(terms, np.array([places[term] for term, _ in leaves]), np.array([times for _, times in leaves], np.int64),
                       levels, np.concatenate([np.array(parts, np.int64) for parts in sums]), np.cumsum(sizes) - sizes)


def _counted(texts: Iterable[str | None], numbers: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The length of each text in terms, and (text, term number, times) of every known term in it."""
    lengths, found = [], []
    for text in texts:
        seen = np.zeros(0, np.int64)
        lengths.append(0)
        for terms in term_lists(text):
            lengths[-1] += len(terms)
            part = np.fromiter(map(numbers.get, terms, repeat(-1)), np.int64, len(terms))
            seen = np.concatenate([seen, part[part >= 0]])
        found.append(np.unique(seen, return_counts=True))
    rows = np.repeat(np.arange(len(found)), [len(terms) for terms, _ in found])
    none = [np.zeros(0, np.int64)]
    return (np.array(lengths, np.int64), rows, np.concatenate(none + [terms for terms, _ in found]),
            np.concatenate(none + [times for _, times in found]))


def term_statistics(documents: DataFrame, terms: list[bytes]) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and for each of ``terms`` the documents that hold it."""
    sent = documents.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = {term: number for number, term in enumerate(sent.value)}
        holding = np.zeros(len(numbers) + 2, np.int64)
        for batch in batches:
            lengths, _, found, _ = _counted(batch["text"], numbers)
            holding[:-2] += np.bincount(found, minlength=len(numbers))
            holding[-2:] += (lengths > 0).sum(), lengths.sum()
        yield pd.DataFrame({"number": np.flatnonzero(holding), "count": holding[holding > 0]})

    totals = np.zeros(len(terms) + 2, np.int64)
    for number, found in documents.select("text").mapInPandas(count, "number bigint, count bigint").groupBy("number").agg(F.sum("count")).collect():
        totals[number] = found
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def term_weights(count: int, holding: np.ndarray) -> np.ndarray:
    """floor(1000 ln((2 count + 2) / (2 holding + 1))) of each term."""
    return np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * held + 1))) for held in holding.tolist()], np.int64)


class BestOfEach:
    """The ``top`` highest scores of each query so far; equal scores by ascending id, null last."""

    def __init__(self, queries: int, top: int):
        self.top, self.least, self.rows = top, np.ones(queries, np.int64), np.zeros((4, 0), np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        query, document = np.nonzero(scores >= self.least[:, None])
        self.rows = np.concatenate([self.rows, [query, -scores[query, document], unknown[document], ids[document]]], axis=1)
        if self.rows.shape[1] > 4 * self.top * len(self.least):
            self.keep_best()

    def keep_best(self) -> np.ndarray:
        """Rows (query, negative score, whether the id is null, id), best first in each query."""
        rows = self.rows[:, np.lexsort(self.rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        full = rows[:, place == self.top - 1]
        self.least[full[0]] = -full[1]
        return self.rows


def _best_of_tasks(documents: DataFrame, ids: list, plan: SharingPlan, id_type: T.DataType, top: int) -> DataFrame:
    """The best documents of each query on each task: (item_id, doc_id, score)."""
    count, total, holding = term_statistics(documents, plan.terms)
    sent = documents.sparkSession.sparkContext.broadcast((plan, term_weights(count, holding), ids))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plan, weights, ids = sent.value
        numbers, best = {term: number for number, term in enumerate(plan.terms)}, BestOfEach(len(ids), top)
        step = max(1, CELLS // (plan.nodes + len(plan.operands)))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                lengths, document, term, times = _counted(part["text"], numbers)
                length_factor = 25 + 75 * lengths * count // max(total, 1)
                parts = np.zeros((len(weights), len(part)), np.int64)
                parts[term, document] = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length_factor[document]))
                best.add(plan.sums(parts), part["doc_id"].fillna(0).to_numpy(np.int64), part["doc_id"].isna().to_numpy())
        query, score, unknown, doc_id = best.keep_best()
        yield pd.DataFrame({"item_id": pd.Series([ids[i] for i in query], dtype=object), "doc_id": pd.Series(doc_id, dtype="Int64").mask(unknown > 0),
                            "score": -score})

    schema = T.StructType([T.StructField("item_id", id_type), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())])
    return documents.select("doc_id", "text").mapInPandas(search, schema)


def query_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[list, list[Counter]]]:
    """Ids and terms of the items (item_id, text) that have any, in blocks of about ``block_bytes`` of text."""
    rows = items.where("text is not null").select("item_id", "text").distinct()
    blocks = -(-(rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes)
    for block in range(blocks):
        found: dict[Any, Counter] = {}
        for item_id, text in rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            for terms in term_lists(text):
                found.setdefault(item_id, Counter()).update(terms)
        if found:
            yield list(found), list(found.values())


def search_documents(documents: DataFrame, items: DataFrame, top: int = TOP, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id and score.

    Only scores above 0 count, and of equal ones the smaller doc_id comes first, null last. Every stored
    row is a document of its own, also a repeated one. Rows of one item_id are one query with the terms of
    their different texts. Null and empty texts hold no terms: such documents are never found, such items
    find nothing.
    """
    id_type = items.schema["item_id"].dataType
    parts = [_best_of_tasks(documents, ids, sharing_plan(queries), id_type, top) for ids, queries in query_blocks(items, block_bytes)]
    if not parts:
        return documents.sparkSession.createDataFrame([], T.StructType([
            T.StructField("item_id", id_type), T.StructField("rank", T.IntegerType()), T.StructField("doc_id", T.LongType()), T.StructField("score", T.LongType())]))
    found, order = reduce(DataFrame.unionByName, parts), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # The bests of all tasks are narrowed down in groups first, so that no task receives a query's rows from all others.
    groups = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
    fewer = groups.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "group").orderBy(*order))).where(F.col("rank") <= top)
    ranked = fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark", ["item_id", "text"]))
