import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from matchfold.llm import packing, word_tokens
from matchfold.llm.packing import CAPACITY, Places, pack, pack_documents, packed_documents, plan_sequences
from matchfold.llm.word_tokens import WordTokenizer

# Texts made up for the test: odd white space, special strings inside texts, letters that change when joined.
ODD = ["", "  ", "a<|startoftext|>b <|endoftext|>", " x y \x1c z\x85q\t\r\nw v", "e ́ é", "I'LL don't 12ab!!?", "ÀÉß×÷ ÿ² ½ª", "x's't", "a" * 30, "ab" * 90, "ΣΑΣ. ΑΣ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("memory, split", [(300_000, 1 << 20), (3, 4)])
def test_tokens_equal_the_librarys(library, monkeypatch, memory, split):
    monkeypatch.setattr(word_tokens, "MEMORY_WORDS", memory)
    monkeypatch.setattr(word_tokens, "SPLIT_CHARS", split)
    texts = [*ODD, " ".join(ODD) * 3]
    assert [ids.tolist() for ids in WordTokenizer(library.to_str()).encode([None, *texts])] == \
        [[], *(library.encode(t, add_special_tokens=False).ids for t in texts)]


def test_words_in_use_stay_when_the_memory_is_full(library, monkeypatch):
    monkeypatch.setattr(word_tokens, "MEMORY_WORDS", 4)
    tokenizer, learned = WordTokenizer(library.to_str()), []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda words: (learned.append(sorted(words)), learn(words)))
    texts = ["one two three", "two three four five", "five two six"]
    for text in texts:
        assert [ids.tolist() for ids in tokenizer.encode([text])] == [library.encode(text, add_special_tokens=False).ids]
    assert learned == [["one", "three", "two"], ["five", "four"], ["six"]]


def random_histogram(seed, pieces, capacity, few):
    pick = np.random.default_rng(seed)
    lengths = pick.choice(pick.integers(1, capacity + 1, few), pieces) if few else np.clip(pick.lognormal(5, 1.5, pieces), 1, capacity).astype(int)
    return np.bincount(lengths, minlength=capacity + 1)


@pytest.mark.parametrize("histogram", [np.zeros(11, int), np.bincount([4096], minlength=4097), random_histogram(1, 50, 100, 0),
                                       random_histogram(2, 40_000, 4096, 0), random_histogram(3, 100_000, 4096, 3), random_histogram(4, 3_000_000, 512, 40)])
def test_plan_uses_every_piece_once_and_fills_sequences(histogram):
    plan, used = plan_sequences(histogram), np.zeros_like(histogram)
    for pattern, count in plan:
        assert count > 0 and 0 < sum(pattern) < len(histogram)
        np.add.at(used, list(pattern), count)
    assert (used == histogram).all()
    assert sum(count for _, count in plan) <= sum(count for _, count in packing.best_fit(histogram)) * 1.002
    places = Places(plan)
    for length in np.flatnonzero(histogram)[:5]:
        ranks = np.arange(min(histogram[length], 1000))
        assert len(set(zip(*map(np.ndarray.tolist, places.find(np.full(len(ranks), length), ranks))))) == len(ranks)


def check_sequences(rows, capacity=CAPACITY):
    """Every sequence is filled from 0 without gaps, within capacity."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends)


def test_documents_table(spark, small_root, library):
    rows = packed_documents(spark, small_root).collect()
    count = check_sequences(rows)
    assert count <= -(-sum(r.length for r in rows) // CAPACITY) + 2
    got = {}
    for r in rows:
        got.setdefault(r.doc_id, []).append(r)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    assert got.keys() == texts.keys()
    for doc, text in texts.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        want = [(n, at, len(part := ids[at:at + CAPACITY]), zlib.crc32(np.array(part, "<u4").tobytes())) for n, at in enumerate(range(0, len(ids), CAPACITY))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in got[doc]) == want


def test_odd_rows_and_one_length_for_most(spark):
    rows = [(None, None, "a"), (1, "", "b"), (1, "", "b"), (2, "word " * 20_000, None)] + [(i, "same words here", None) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(7)
    found = pack_documents(documents).collect()
    assert check_sequences(found) == -(-(3 + 20_001 + 3000 * 4) // CAPACITY) and len(found) == 3 + 5 + 3000
    assert pack_documents(documents.limit(0)).count() == 0


def test_other_tables_keep_their_columns(spark):
    pick = random.Random(5)
    pieces = spark.createDataFrame([(pick.randrange(1, 30), "x", i) for i in range(500)], "length bigint, offset string, name int")
    packed = pack(pieces, capacity=30)
    assert packed.columns == ["length", "name", "sequence_id", "offset"]
    rows = packed.collect()
    check_sequences(rows, 30)
    assert sorted(r.name for r in rows) == list(range(500))
