import random
import re

import pytest
import xxhash

from matchfold.llm import fingerprints, words
from matchfold.llm.fingerprints import ball, fingerprint, near_fingerprints, places, segment_plan, similar_fingerprints


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64(" ".join(words[i:i + 4]), seed=42).intdigest() for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_components(values):
    """{value: smallest value reachable} by comparing every pair."""
    parent = {v: v for v in values}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in values:
        for b in values:
            if a < b and (a ^ b).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {v: root(v) for v in values}


TEXTS = [None, "", " \n", "One", "one\tTWO three", "One two three four", "a b c d e f a b c d e f a b c d", "É é x y z ÀB q",
         " ".join(f"w{i % 37}" for i in range(500)), "x" * 3000 + " y"]


@pytest.mark.parametrize("part_bytes, together", [(4 << 20, 1 << 16), (7, 3)])
def test_fingerprint_is_the_majority_of_the_shingle_hashes(monkeypatch, part_bytes, together):
    monkeypatch.setattr(words, "PART_BYTES", part_bytes)
    monkeypatch.setattr(fingerprints, "COUNTED_TOGETHER", together)
    assert [fingerprint(t) for t in TEXTS] == [brute_fingerprint(t) for t in TEXTS]


@pytest.mark.parametrize("count", [10, 10 ** 6, 10 ** 11])
def test_linked_fingerprints_meet_in_a_segment(count):
    plan, pick = segment_plan(count), random.Random(count)
    assert sum(bits for _, bits, _ in plan) == 64
    for _ in range(2000):
        flips = sum(1 << bit for bit in pick.sample(range(64), 4))
        assert any((flips >> low & (1 << bits) - 1).bit_count() <= radius for low, bits, radius in plan)
    assert len(segment_plan(10 ** 11)) < len(segment_plan(10))
    assert ball(3, 1) == [0, 1, 2, 4] and len(ball(32, 2)) == 529


def test_table_places_are_segment_values(spark):
    value, plan = 0xFEDCBA9876543210, [(0, 32, 0), (32, 32, 1)]
    frame = spark.createDataFrame([(value - (1 << 64),)], "fingerprint bigint")
    own, around = frame.select(places(plan, False), places(plan, True)).first()
    assert own == [0x76543210, 1 << 40 | 0xFEDCBA98]
    assert sorted(around) == sorted([own[0], own[1], *[own[1] ^ 1 << bit for bit in range(32)]])


@pytest.mark.parametrize("count", [1, 10 ** 7, 10 ** 11])
def test_components_against_every_pair(spark, monkeypatch, count):
    pick = random.Random(5)
    values = {pick.getrandbits(64) - (1 << 63) for _ in range(40)}
    for start in list(values)[:12]:  # made-up families: chains and dense balls around a start
        value = start
        for _ in range(25):
            value ^= sum(1 << bit for bit in pick.sample(range(63), pick.choice([1, 3, 4, 5])))
            values.add(value)
            values.add(start ^ sum(1 << bit for bit in pick.sample(range(63), 3)))
    plan = segment_plan(count)
    monkeypatch.setattr(fingerprints, "segment_plan", lambda _: plan)
    got = {r.node: r.component for r in near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint bigint")).collect()}
    want = brute_components([v for v in values])
    groups = lambda found: {frozenset(v for v in found if found[v] == r) for r in set(found.values())}
    assert groups({v: got.get(v, v) for v in values}) == groups(want)


def test_documents_name_the_smallest_id_of_their_group(spark):
    long = [f"w{i}" for i in range(400)]
    rows = [(7, " ".join(long), "x"), (3, " ".join(long).upper() + "\n", "x"), (3, " ".join(long), None), (9, "", "x"), (8, None, "x"),
            (None, " ".join(long), "x"), (None, "alone in this table", "x"), (5, "quite another text here", "x"), (5, "quite another text here", "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string")
    got = sorted(((r.doc_id, r.component_id) for r in similar_fingerprints(frame).collect()), key=repr)
    assert got == sorted([(7, 3), (3, 3), (3, 3), (9, 8), (8, 8), (None, 3), (None, None), (5, 5), (5, 5)], key=repr)
    assert similar_fingerprints(frame.limit(0)).count() == 0
