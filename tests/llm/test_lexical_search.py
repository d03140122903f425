import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from matchfold.llm import lexical_search
from matchfold.llm.lexical_search import search_documents, sharing_plan


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute(documents, items, top):
    """Every item against every document, term by term."""
    bags = [(doc, Counter(terms(text))) for doc, text in documents]
    count = sum(1 for _, bag in bags if bag)
    total = sum(sum(bag.values()) for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    rows = []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            factor = 100 - 75 + (75 * sum(bag.values()) * count) // total
            score = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * held[t] + 1))) * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * factor))
                        for t in terms(text) if t in bag)
            if score > 0:
                scored.append((-score, doc is None, doc or 0, doc))
        rows += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows, key=repr)


def made_up(seed, count):
    pick = random.Random(seed)
    word = lambda: pick.choice(["The", "of", "a1", "É", f"w{pick.randrange(40)}", f"W{pick.randrange(600)}"])
    return [(i, pick.choice([" ", "-", "\n_"]).join(word() for _ in range(pick.choice([1, 5, 30, 80])))) for i in range(count)]


@pytest.mark.parametrize("block_bytes, cells", [(1 << 20, 1 << 22), (900, 500)])
def test_against_every_item_and_document(spark, monkeypatch, block_bytes, cells):
    documents = made_up(1, 150) + [(500, None), (501, ""), (502, "?!"), (503, "w1 w1 w1"), (504, "w1 w1 w1"), (504, "w1 w1 w1"), (None, "w1 w1 w1")]
    items = [(i, text) for i, text in made_up(2, 40)] + [(90, "w1"), (91, None), (92, " "), (93, "nothing like it"), (94, "w1 w1 The the w2")]
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    found = search_documents(spark.createDataFrame(documents, "doc_id bigint, text string").repartition(3),
                             spark.createDataFrame(items + items[:3], "item_id bigint, text string"), block_bytes=block_bytes)
    assert sorted(((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()), key=repr) == brute(documents, items, 10)


def test_shared_terms_are_summed_once():
    common = {f"c{i}".encode(): 1 for i in range(32)}
    queries = [Counter({**common, f"own{i}".encode(): 2}) for i in range(20)]
    plan = sharing_plan(queries)
    parts = np.arange(len(plan.terms) * 3).reshape(-1, 3)
    want = [sum(times * parts[plan.terms.index(term)] for term, times in query.items()) for query in queries]
    assert (plan.sums(parts) == np.array(want)).all()
    # 31 additions for the shared terms and one for each query, not 32 for each query.
    assert plan.nodes - len(plan.leaf_terms) + len(plan.operands) - len(queries) <= 31 + 20


def test_empty_tables(spark):
    documents, items = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string"), spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert search_documents(documents.limit(0), items).count() == 0
    assert search_documents(documents, items.limit(0)).count() == 0
    assert search_documents(documents, items).columns == ["item_id", "rank", "doc_id", "score"]
