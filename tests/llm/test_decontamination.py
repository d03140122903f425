import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from matchfold.llm import decontamination
from matchfold.llm.decontamination import (Passages, benchmark_overlap, find_in_shard, find_passages, is_contaminated,
                                           without_benchmark_passages, words_hit)


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute(texts, items, window=13):
    """(words, words hit, item ids) of each text by comparing every window."""
    places = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            places.setdefault(tuple(w[i:i + window]), set()).add(item)
    out = []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in {len(p) for p in places}:
            for i in range(len(w) - size + 1):
                if (p := tuple(w[i:i + size])) in places:
                    hit.update(range(i, i + size))
                    found |= places[p]
        out.append((len(w), len(hit), sorted(found)))
    return out


def made_up(seed, vocabulary):
    """Texts over few words, so that windows of the items turn up in them, whole, cut and repeated."""
    pick = random.Random(seed)
    some = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(str(i), some(pick.choice([0, 1, 4, 13, 14, 40]))) for i in range(12)] + [("x", None), ("y", "...")]
    texts = [None, "", "!!"]
    for _ in range(60):
        part = pick.choice(items)[1] or ""
        texts.append(pick.choice([some(pick.randrange(80)), f"{some(9)}, {part}\n{some(30)}", part.upper(), (part + ". ") * 3]))
    return texts, items


@pytest.mark.parametrize("seed, split", [(1, 4 << 20), (2, 16), (3, 1)])
def test_against_every_window(monkeypatch, seed, split):
    monkeypatch.setattr(decontamination, "SPLIT_BYTES", split)
    vocabulary = ["a", "b"] if seed == 3 else ["le", "été", "x1", "the", "of", "漢", "ß"]
    texts, items = made_up(seed, vocabulary)
    passages = Passages(items)
    sizes, text, first, passage = find_in_shard(texts, passages)
    for i, (n, hit, found) in enumerate(brute(texts, items)):
        here = text == i
        covered = {w for at, p in zip(first[here], passage[here]) for w in range(at, at + passages.lengths[p])}
        assert (sizes[i], len(covered)) == (n, hit)
        assert sorted({passages.item_ids[x] for p in passage[here] for x in passages.items[p]}) == found


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_blocks_of_the_benchmark(spark, block_bytes):
    texts, items = made_up(4, ["le", "été", "x1", "the", "of"])
    frame = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = frame.select("n", find_passages(F.col("text"), benchmark, block_bytes=block_bytes).alias("f"))
    got = {r.n: (r.w, r.h, r.i) for r in found.select("n", F.col("f.n_words").alias("w"), words_hit(F.col("f")).alias("h"), F.col("f.items").alias("i")).collect()}
    assert [got[i] for i in range(len(texts))] == brute(texts, items)


def test_filter_keeps_columns_and_clean_rows(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    benchmark = spark.createDataFrame([(1, passage)], "item_id bigint, text string")
    rows = [(1, passage, "a"), (1, passage, "a"), (None, passage + " other" * 247, "b"), (3, passage + " other" * 248, "c"), (4, None, None), (5, "", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, items string")
    kept = without_benchmark_passages(documents, benchmark)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]
    assert without_benchmark_passages(documents.limit(0), benchmark).count() == 0
    assert without_benchmark_passages(documents, benchmark.limit(0)).count() == 6


def test_documents_table(spark, small_root):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    items = [(str(r.item_id), r.text) for r in spark.read.parquet(f"{small_root}/benchmark.parquet").collect()]
    got = {r.doc_id: r for r in benchmark_overlap(spark, small_root).collect()}
    assert len(got) == len(texts)
    for (doc, _), (n, hit, found) in zip(texts.items(), brute(texts.values(), items)):
        r = got[doc]
        assert (r.n_words, r.n_hit, r.n_items) == (n, hit, len(found))
        assert r.items_sha256 == hashlib.sha256(",".join(found).encode()).hexdigest()
        assert r.contaminated == (hit > 0 and 20 * hit >= n)
    assert any(r.contaminated for r in got.values())
