import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchfold.llm import quality
from matchfold.llm.quality import document_quality, encode_passages, fit_quality, quality_score, train


def test_passages_cover_whole_texts(monkeypatch):
    texts = ["", None, "ab cd " * 900, "é" * 10, "x" * 1000]
    passages, counts = encode_passages(texts)
    assert counts.tolist() == [1, 1, 6, 1, 1] and len(passages) == 10
    monkeypatch.setattr(quality, "SLICE_BYTES", 1000)
    again, _ = encode_passages(texts)
    assert np.allclose(passages, again, atol=0.01)


def test_gradients_lead_to_the_one_passage_that_matters():
    """Documents made up for the test: bad ones hide one odd passage among good ones."""
    pick = random.Random(1)
    good = lambda: "".join(pick.choices("abcdefgh    ", k=1000))
    texts = [good() * 4 if i % 2 else good() + "#$" * 500 + good() * 2 for i in range(120)]
    passages, counts = encode_passages(texts)
    labels = np.arange(120) % 2
    model = train(passages, counts, labels.astype(float))
    found = model.forward(passages, counts)
    assert ((found["p"] >= 0.5) == labels).all() and (counts == 4).all()


def test_odd_tables(spark):
    documents = spark.createDataFrame([(1, None, 0), (1, "", 0), (None, "text " * 40_000, 1)], "doc_id bigint, text string, quality int")
    for labels in ([], [(1, None), (None, 1)], [(1, 1), (1, 0)]):
        model = fit_quality(documents.select("doc_id", "text"), spark.createDataFrame(labels, "doc_id bigint, quality bigint"))
        scores = [r.s for r in documents.select(quality_score(F.col("text"), model).alias("s")).collect()]
        assert len(scores) == 3 and all(0 <= s <= 1 for s in scores)
    assert documents.limit(0).select(quality_score(F.col("text"), model)).count() == 0


def test_held_out_accuracy(spark, small_root):
    found = document_quality(spark, small_root)
    labels = spark.read.parquet(f"{small_root}/labels.parquet").select("doc_id", "quality")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and np.mean([r.predicted == r.quality for r in rows]) > 0.95
