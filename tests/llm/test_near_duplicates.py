import random
import re

import numpy as np
import pytest

from matchfold.llm import near_duplicates
from matchfold.llm.components import connected_components
from matchfold.llm.near_duplicates import (WordHashes, document_near_duplicates, keep_one_of_each_group, near_duplicate_components,
                                           may_be_similar, signatures, similar, sketch)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    """{doc_id: (n, component)} by comparing every pair."""
    sets, parent = [(doc, shingles(text)) for doc, text in rows], {doc: doc for doc, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_shingle = {}
    for doc, s in sets:
        for x in s:
            by_shingle.setdefault(x, []).append(doc)
    of = dict(sets)
    for a, b in {(a, b) for docs in by_shingle.values() for a in docs for b in docs if a < b}:
        if 100 * len(of[a] & of[b]) >= 75 * len(of[a] | of[b]):
            x, y = sorted((root(a), root(b)))
            parent[y] = x
    return {doc: (len(s), root(doc)) for doc, s in sets}


def made_up(seed, count):
    """Texts built for the test: families of edited copies, a passage that many share, short and empty ones."""
    pick = random.Random(seed)
    word = lambda: f"w{pick.randrange(3000)}"
    passage = [word() for _ in range(30)]
    bases = [[word() for _ in range(pick.choice([3, 6, 20, 60, 150]))] for _ in range(12)]
    rows = []
    for i in range(count):
        words = list(pick.choice(bases))
        for _ in range(pick.randrange(0, max(1, len(words) // 25) + 1)):
            words[pick.randrange(len(words))] = word()
        own = [word() for _ in range(pick.randrange(0, 20))]
        rows.append((i, pick.choice([" ".join(words), " ".join(words).upper() + "\t", " ".join(passage + own), " ".join(own), "", "\n"])))
    return rows


@pytest.mark.parametrize("seed, frequent, count", [(1, 16, 300), (2, 3, 300), (3, 10 ** 9, 200)])
def test_against_every_pair(spark, monkeypatch, seed, frequent, count):
    monkeypatch.setattr(near_duplicates, "FREQUENT", frequent)
    rows = made_up(seed, count)
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)


def test_similar_sets_share_a_signature():
    pick = np.random.default_rng(1)
    for _ in range(3000):
        union = np.unique(pick.integers(0, 2 ** 63, pick.integers(4, 60), np.uint64))
        kept = pick.random(len(union))
        a, b = union[kept < 0.88], union[kept > 0.12]
        frequent = union[pick.random(len(union)) < pick.random() * 1.3]
        if similar(a, b):
            (of_a, rare_a), (of_b, rare_b) = signatures(a, frequent), signatures(b, frequent)
            first = next(s for s in of_a.tolist() if s in of_b.tolist())
            # What is left after their first common signature is enough for sets as similar as these.
            left = min(len(of) - min(entries.tolist().index(first), rare) for of, entries, rare in ((a, of_a, rare_a), (b, of_b, rare_b)))
            assert 7 * left >= 3 * (len(a) + len(b))


def test_many_spellings_of_one_short_text(spark):
    # Made up for the test: one text of five words in 24 spellings, all of them counted.
    words = "one short text of words"
    rows = [(i, "".join(c.upper() if i >> k & 1 else c for k, c in enumerate(words))) for i in range(40) if not i & 8]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)).collect()
    assert len({text for _, text in rows}) == 24 and {r.component_id for r in got} == {0}


def test_sketches_only_rule_out_dissimilar_sets():
    pick, ruled_out = np.random.default_rng(2), 0
    for _ in range(3000):
        union = np.unique(pick.integers(0, 2 ** 63, pick.integers(1, 300), np.uint64))
        kept, share = pick.random(len(union)), pick.random() * 0.3
        a, b = union[kept < 1 - share], union[kept > share]
        possible = may_be_similar(sketch(a), sketch(b), len(a) + len(b))
        assert possible or not similar(a, b)
        ruled_out += not possible
    assert ruled_out > 1000


def test_odd_rows(spark):
    text = " ".join(f"t{i}" for i in range(60))
    rows = [(None, text, "a", 1), (7, text, None, 2), (7, text, None, 2), (3, text + " end", "b", 3), (9, None, None, 4), (8, None, None, 5),
            (5, "one", "c", 6), (4, "ONE ", "c", 7), (2, "x " * 200_000, None, 8)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, key string, n int")
    got = near_duplicate_components(documents).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(None, 3), (7, 3), (3, 3), (9, 9), (8, 8), (5, 4), (4, 4), (2, 2)} and len(got) == 9
    kept = keep_one_of_each_group(documents)
    assert kept.columns == documents.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 8, 9]
    assert near_duplicate_components(documents.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(3, 3), (260, 159), (260, 159)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {**{i: 100 for i in [*range(100, 161), 260]}, **{i: 5 for i in [5, *range(200, 260)]}}


def test_documents_table(spark, small_root):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()]
    got = document_near_duplicates(spark, small_root).collect()
    assert len(got) == len(rows) and {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute(rows)
