import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchfold.llm import language
from matchfold.llm.language import cluster, count_sequences, detect_language, document_languages, fit_languages

# Two languages made up for the test.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ße", "ver"], "cc": ["щи", "ла", "ро", "не"]}


def some_text(pick, lang, words):
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=3)) for _ in range(words))


def test_sequences_do_not_depend_on_slices(monkeypatch):
    texts = [None, "", "Ab, cd 12 É漢x" * 9, "a", "..", "b" * 50]
    whole, letters = count_sequences(texts)
    for size in (1, 5):
        monkeypatch.setattr(language, "SLICE_CHARS", size)
        parts, again = count_sequences(texts)
        assert (parts == whole).all() and (again == letters).all()
    assert letters.tolist() == [0, 0, 63, 1, 0, 50] and (whole[[0, 1, 4]] == 0).all()
    assert (count_sequences(["ab, CD"])[0] == count_sequences(["AB  cd"])[0]).all()


def test_clusters_find_separate_groups():
    points = np.repeat(np.eye(3, dtype=np.float32), [5, 2, 1], axis=0)
    assert sorted(cluster(points, centroids=3).argmax(axis=1)) == [0, 1, 2]


def test_held_out_rows_and_odd_texts(spark):
    pick = random.Random(1)
    rows = [(some_text(pick, lang, pick.randrange(20, 90)), lang, None) for lang in ("aa", "bb") for _ in range(60)]
    rows += [(None, "aa", 1), ("text", None, 1), ("", "bb", 1), ("123 ...", "bb", 1)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string, score int"))
    unseen = [(lang, some_text(pick, lang, 40)) for lang in ("aa", "bb", "cc") for _ in range(20)]
    unseen += [("und", t) for t in (None, "", "12 !?")] + [("aa", some_text(pick, "aa", 40_000))]
    frame = spark.createDataFrame(unseen, "lang string, text string")
    for r in frame.select("lang", detect_language(F.col("text"), model).alias("f")).collect():
        assert 0 <= r.f.score <= 1 and r.f.rejected == (r.lang in ("cc", "und"))
        assert r.f.lang == r.lang or r.lang == "cc"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "text string, lang string")
    model = fit_languages(empty)
    assert [r.f.lang for r in spark.createDataFrame([("abc",)], "text string").select(detect_language(F.col("text"), model).alias("f")).collect()] == ["und"]
    assert empty.select(detect_language(F.col("text"), model)).count() == 0
    unlabelled = spark.createDataFrame([(1, "some text", None), (2, "12", None), (3, None, None)], "doc_id bigint, text string, lang string")
    assert [r.doc_id for r in language.keep_identified(unlabelled).collect()] == [1]


def test_held_out_accuracy(spark, small_root):
    found = document_languages(spark, small_root)
    documents = spark.read.parquet(f"{small_root}/documents.parquet")
    assert found.count() == documents.count()
    labelled = found.join(documents.where("lang is not null and text rlike '\\\\p{L}'"), "doc_id").where("held_out")
    assert labelled.count() > 100
    assert labelled.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97


def test_rare_ideographs_are_letters():
    assert count_sequences(["\U00020000\U0002A6D6\U00031350", "1 \U0001F600", None])[1].tolist() == [3, 0, 0]
