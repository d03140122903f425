"""Language identification by nearest centroids of character n-grams.

A text is a vector of its 2- and 3-character sequences: hashed counts, damped, weighted by how few texts
have the sequence, and normalised. Each language is described by several centroids, found by
clustering example texts, so that it may be written in more than one style. A text takes the
language of the centroid with the largest cosine, and is rejected when even that one is farther
away than texts of the language ever are.

Document frequencies cover every labelled row. Only the clustering uses a sample, of about
``EXAMPLES`` rows for each language. Long texts are read whole, in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from matchfold.sources.feeds import read_table

#: Length of a text vector; example rows to cluster and centroids for each language.
BUCKETS, EXAMPLES, CENTROIDS = 4096, 500, 4
#: Texts with at least this many letters are rejected when their cosine is below this share of any example's.
LEAST_LETTERS, REJECT_SHARE = 200, 0.5
UNDETERMINED = "und"
SLICE_CHARS, SLICE_TEXTS = 1 << 20, 64
LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])


def count_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed counts of 2- and 3-character sequences with a letter in them, and the letters, of each text.

    Case is ignored, and everything but letters counts as the same gap.
    """
    counts, letters = np.zeros((len(texts), BUCKETS), np.float32), np.zeros(len(texts), np.int64)
    group: list[tuple[int, str]] = []
    size = 0

    def flush() -> None:
        lengths = np.array([len(part) for _, part in group])
        chars = np.frombuffer("".join(part for _, part in group).encode("utf-32-le"), np.uint32)
        letter = LETTERS[chars]
        chars = chars * letter
        # Every part begins with two characters of the text before it; sequences that end there go to a spare row.
        row = np.repeat(np.arange(len(group)), lengths)
        heads = np.cumsum(lengths) - lengths
        row[heads] = row[heads + 1] = len(group)
        seen = np.bincount(row[letter], minlength=len(group))
        one, two, three = chars[2:], chars[1:-1], chars[:-2]
        pair = one + two * np.uint32(0x9E3779B1)
        first = np.where(one | two, row[2:], len(group)) * BUCKETS
        found = np.zeros((len(group) + 1) * BUCKETS, np.int64)
        for code in (pair, pair + (three + np.uint32(1)) * np.uint32(0x85EBCA6B)):
            found += np.bincount(first + ((code ^ code >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(20)), minlength=len(found))
        for (i, _), sequences, n in zip(group, found.reshape(-1, BUCKETS), seen):
            counts[i] += sequences
            letters[i] += n

    for i, text in enumerate(texts):
        padded = "  " + (text or "").lower()
        for at in range(0, len(padded) - 2, SLICE_CHARS):
            group.append((i, part := padded[at:at + SLICE_CHARS + 2]))
            size += len(part)
            if size >= SLICE_CHARS or len(group) == SLICE_TEXTS:
                flush()
                group, size = [], 0
    if group:
        flush()
    return counts, letters


def weigh(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Damped, weighted and normalised counts; a text without letters stays zero."""
    vectors = np.sqrt(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def cluster(vectors: np.ndarray, centroids: int = CENTROIDS, rounds: int = 10) -> np.ndarray:
    """Normalised centroids of unit vectors by cosine. The first is their mean, each further one starts
    at the vector that is farthest from those before."""
    centres = vectors.mean(axis=0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-9)
    while len(centres) < min(centroids, len(vectors)):
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        for k in np.unique(nearest):
            mean = vectors[nearest == k].mean(axis=0)
            centres[k] = mean / max(np.linalg.norm(mean), 1e-9)
    return centres


@dataclass
class LanguageModel:
    """weights: of each sequence bucket; centroids, each with its language and the largest distance it accepts."""

    weights: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    reach: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language, cosine of the nearest centroid, and whether it is too far away, of each text.

        Without any language to compare with, all are undetermined and only texts without a letter are rejected."""
        parts = []
        for at in range(0, len(texts), SLICE_TEXTS):
            counts, letters = count_sequences(texts[at:at + SLICE_TEXTS])
            if not self.languages:
                parts.append(pd.DataFrame({"lang": [UNDETERMINED] * len(counts), "score": 0.0, "rejected": letters == 0}))
                continue
            cosines = weigh(counts, self.weights) @ self.centroids.T
            nearest = cosines.argmax(axis=1)
            score = np.clip(cosines[np.arange(len(nearest)), nearest].astype(float), 0, 1)
            none = letters == 0
            parts.append(pd.DataFrame({
                "lang": np.where(none, UNDETERMINED, np.array(self.languages, object)[nearest]), "score": np.where(none, 0.0, score),
                "rejected": none | (letters >= LEAST_LETTERS) & (1 - score > self.reach[nearest])}))
        return pd.concat(parts) if parts else pd.DataFrame({"lang": [], "score": [], "rejected": []})


def _sequence_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies over all rows; each task sends one sum for each bucket."""
    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, rows = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                total += (count_sequences(batch["text"].iloc[at:at + SLICE_TEXTS].tolist())[0] > 0).sum(axis=0)
            rows += len(batch)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "texts": np.append(rows, total)})

    sums = texts.select("text").mapInPandas(frequencies, "bucket int, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    found = {r.bucket: r.texts for r in sums.collect()}
    return np.array([np.log((1 + found.get(-1, 0)) / (1 + found.get(b, 0))) + 1 for b in range(BUCKETS)], np.float32)


def fit_languages(examples: DataFrame, examples_each: int = EXAMPLES) -> LanguageModel:
    """Learn from rows of (text, lang); rows without a language or text are left out.

    Sent to the driver: BUCKETS sums and CENTROIDS vectors for each language.
    """
    labelled = examples.select("text", "lang").where("text is not null and lang is not null")
    weights = _sequence_weights(labelled)
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("__rows"))
    sample = (labelled.join(F.broadcast(sizes.select("lang", (F.lit(float(examples_each)) / F.col("__rows")).alias("share"))), "lang")
              .where(F.rand(7) < F.col("share")).select("lang", "text"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_TEXTS):
                part = batch.iloc[at:at + SLICE_TEXTS]
                counts, letters = count_sequences(part["text"].tolist())
                packed = [v.tobytes() for v in weigh(counts, weights)]
                yield pd.DataFrame({"lang": part["lang"].tolist(), "letters": letters, "vector": packed})

    def centroids(group: pd.DataFrame) -> pd.DataFrame:
        group = group[group["letters"] > 0]
        if not len(group):
            return pd.DataFrame({"lang": [], "centroid": [], "reach": []})
        points = np.frombuffer(b"".join(group["vector"]), np.float32).reshape(-1, BUCKETS)
        centres = cluster(points)
        cosines = points @ centres.T
        enough = group["letters"].to_numpy() >= LEAST_LETTERS
        least = float(cosines[enough].max(axis=1).min()) if enough.any() else 0.0
        return pd.DataFrame({"lang": group["lang"].iloc[0], "centroid": [c.astype(np.float32).tobytes() for c in centres],
                             "reach": 1 - REJECT_SHARE * least})

    rows = (sample.mapInPandas(vectors, "lang string, letters bigint, vector binary").groupBy("lang")
            .applyInPandas(centroids, "lang string, centroid binary, reach double").collect())
    rows.sort(key=lambda r: (r.lang, bytes(r.centroid)))
    return LanguageModel(weights, [r.lang for r in rows], np.frombuffer(b"".join(bytes(r.centroid) for r in rows), np.float32)
                         .reshape(-1, BUCKETS), np.array([r.reach for r in rows]))


def detect_language(text: Column, model: LanguageModel) -> Column:
    """Struct (lang, score, rejected) of a text column. Null texts and texts without a letter are
    ``und``, score 0 and rejected."""
    @pandas_udf("lang string, score double, rejected boolean")
    def detected(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return detected(text)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A quarter of the documents, by a checksum of the id, is held out
    of learning, so accuracy can be measured on it."""
    documents = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(documents.where(~held_out & F.col("doc_id").isNotNull()))
    return (documents.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected"))


def keep_identified(documents: DataFrame) -> DataFrame:
    """The documents whose language could be told, all columns kept. Learns from the documents' own lang labels;
    where there are none, every text with a letter stays."""
    found = "__language"
    marked = documents.withColumn(found, detect_language(F.col("text"), fit_languages(documents)))
    return marked.where(~F.col(found)["rejected"]).drop(found)
