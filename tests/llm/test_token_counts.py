import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from matchfold.llm import token_counts
from matchfold.llm.token_counts import TokenCounter, count_tokens, document_token_counts, load_pieces

# Texts made up for the test.
ODD = [None, "", " ", "a" * 5000, " " * 3000, "ab" * 4000, "\n\n x " * 50, "▁ ▁▁a", "é" * 300, "<s> </s>", "漢字 \U0001f600",
       "x" + " " * 100 + "y", "1234567890" * 400, "a\0b", "the " * 3000]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model_file):
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return lambda texts: [len(ids) for ids in model.encode([t or "" for t in texts])]


def test_odd_texts(model_file, library):
    assert TokenCounter(load_pieces(model_file)).count(ODD).tolist() == library(ODD)


@pytest.mark.parametrize("slice_chars, max_states", [(50, 400_000), (1 << 20, 20), (7, 3)])
def test_slices_and_forgotten_states(model_file, library, monkeypatch, slice_chars, max_states):
    pieces, pick = load_pieces(model_file), random.Random(1)
    monkeypatch.setattr(token_counts, "SLICE_CHARS", slice_chars)
    monkeypatch.setattr(token_counts, "MAX_STATES", max_states)
    texts = ["".join(pick.choices("abcdeinrst  \n1é漢A,", k=pick.randrange(400))) for _ in range(60)]
    assert TokenCounter(pieces).count(texts).tolist() == library(texts)


def test_documents_table(spark, small_root, model_file, library):
    rows = document_token_counts(spark, small_root, model_file, limit=1000).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_root}/documents.parquet").collect()}
    assert len(rows) == len(texts)
    want = dict(zip(texts, library(texts.values())))
    assert all((r.n_tokens, r.over_limit, r.n_bytes) == (want[r.doc_id], want[r.doc_id] > 1000, len((texts[r.doc_id] or "").encode()))
               for r in rows)


def test_empty_table_and_clashing_names(spark, model_file):
    frame = spark.createDataFrame([], "text string, n_tokens string")
    assert frame.select("n_tokens", count_tokens(F.col("text"), model_file).alias("n")).collect() == []
