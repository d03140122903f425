"""Document quality by attention over passages.

A document is a bag of passages and only the document is labelled. Every passage is encoded from the
shapes of its characters and from how much it repeats itself; a gated attention layer learns how much
each passage matters; the weighted mean of the encoded passages is scored. All parts are learned
together from the document labels.

Training uses a bounded sample of labelled documents. Every document is scored on its whole text.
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

#: About so many labelled documents are learned from.
EXAMPLES = 4000
PASSAGE_BYTES, SLICE_BYTES = 1000, 1 << 20
HIDDEN, STEPS, RATE, DECAY = 16, 250, 0.02, 1e-3
#: Hashed sequences of four bytes, to see repetition.
SEEN = 1024

#: Shape of each byte: other characters share shape 0, and every ASCII mark has its own.
SHAPES = np.zeros(256, np.int64)
for _number, _bytes in enumerate([b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"AEIOU", b"BCDFGHJKLMNPQRSTVWXYZ", b"0123456789", b"\t\r ",
                                  *[bytes([b]) for b in b"\n!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"]], start=1):
    SHAPES[list(_bytes)] = _number
KINDS = int(SHAPES.max()) + 1
FEATURES = KINDS * KINDS + 2


def encode_passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the number of passages of each text; an empty text has one empty passage.

    Features are damped shares of neighbouring shapes, the share of distinct sequences, and the length.
    """
    raw = [(text or "").encode() for text in texts]
    counts = np.array([max(1, -(-len(r) // PASSAGE_BYTES)) for r in raw])
    sizes = np.concatenate([np.minimum(PASSAGE_BYTES, len(r) - np.arange(n) * PASSAGE_BYTES) for r, n in zip(raw, counts)] or [np.empty(0, int)])
    text, out, at, first = np.frombuffer(b"".join(raw), np.uint8), np.zeros((len(sizes), FEATURES), np.float32), 0, 0
    step = max(1, SLICE_BYTES // PASSAGE_BYTES)
    for first in range(0, len(sizes), step):
        part = sizes[first:first + step]
        here = text[at:at + part.sum()]
        at += len(here)
        row = np.repeat(np.arange(len(part)), part)
        shapes = SHAPES[here]
        same = row[1:] == row[:-1]
        pairs = np.bincount((row[1:] * KINDS * KINDS + shapes[1:] * KINDS + shapes[:-1])[same], minlength=len(part) * KINDS * KINDS)
        wide = here.astype(np.uint32)
        fours = wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24 if len(here) > 3 else wide[:0]
        seen = np.zeros(len(part) * SEEN, bool)
        within = row[3:] == row[:-3] if len(here) > 3 else np.empty(0, bool)
        seen[(row[3:] * SEEN + (fours * np.uint32(0x9E3779B1) >> np.uint32(22)))[within]] = True
        rows = out[first:first + step]
        rows[:, :-2] = np.sqrt(pairs.reshape(len(part), -1) / np.maximum(part[:, None] - 1, 1))
        rows[:, -2] = seen.reshape(len(part), -1).sum(axis=1) / np.maximum(part, 1)
        rows[:, -1] = part / PASSAGE_BYTES
    return out, counts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class QualityModel:
    """encode: passage layer; tanh_gate, sigmoid_gate, attend: gated attention; out: document layer."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, starts = self.weights, np.cumsum(counts) - counts
        x = (passages - self.mean) / self.scale
        h = np.tanh(x @ w["encode"] + w["encode_bias"])
        t, s = np.tanh(h @ w["tanh_gate"]), _sigmoid(h @ w["sigmoid_gate"])
        logits = (t * s) @ w["attend"]
        e = np.exp(logits - np.repeat(np.maximum.reduceat(logits, starts), counts))
        a = e / np.repeat(np.add.reduceat(e, starts), counts)
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "h": h, "t": t, "s": s, "a": a, "z": z, "p": _sigmoid(z @ w["out"] + w["out_bias"])}

    def score(self, texts: list[str | None]) -> np.ndarray:
        passages, counts = encode_passages(texts)
        return self.forward(passages, counts)["p"] if len(counts) else np.empty(0)


def train(passages: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> QualityModel:
    """Fit by gradient descent with momentum and adaptive rates (Adam) on the cross-entropy of document labels."""
    pick = np.random.default_rng(1)
    draw = lambda *shape: pick.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
    model = QualityModel(passages.mean(axis=0), passages.std(axis=0) + 0.02, {
        "encode": draw(FEATURES, HIDDEN), "encode_bias": np.zeros(HIDDEN, np.float32), "tanh_gate": draw(HIDDEN, HIDDEN),
        "sigmoid_gate": draw(HIDDEN, HIDDEN), "attend": draw(HIDDEN), "out": draw(HIDDEN), "out_bias": np.zeros(1, np.float32)})
    w = model.weights
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = model.forward(passages, counts)
        d_out = (f["p"] - labels) / len(labels)
        d_z = np.repeat(d_out[:, None] * w["out"], counts, axis=0)
        of_mean = (d_z * (f["h"] - np.repeat(f["z"], counts, axis=0))).sum(axis=1) * f["a"]  # through the softmax
        d_gate = of_mean[:, None] * w["attend"]
        d_t, d_s = d_gate * f["s"] * (1 - f["t"] ** 2), d_gate * f["t"] * f["s"] * (1 - f["s"])
        d_h = (d_z * f["a"][:, None] + d_t @ w["tanh_gate"].T + d_s @ w["sigmoid_gate"].T) * (1 - f["h"] ** 2)
        slopes = {"encode": f["x"].T @ d_h, "encode_bias": d_h.sum(axis=0), "tanh_gate": f["h"].T @ d_t, "sigmoid_gate": f["h"].T @ d_s,
                  "attend": (f["t"] * f["s"]).T @ of_mean, "out": f["z"].T @ d_out, "out_bias": d_out.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + DECAY * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.99 * second[k] + 0.01 * slope ** 2
            w[k] -= (RATE * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel:
    """Learn from documents (doc_id, text) with a label (doc_id, quality 0 or 1); others are left out.

    Sent to the driver: the passages of about ``examples`` documents. Without any label every text scores 0.5.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    share = examples / max(known.count(), examples)
    # About ``examples`` rows of two numbers: small enough to send to every task, so no text is shuffled.
    sample = documents.join(F.broadcast(known.where(F.rand(3) < share)), "doc_id").select("text", "quality")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            passages, counts = encode_passages(batch["text"].tolist())
            yield pd.DataFrame({"quality": batch["quality"], "passages": [p.tobytes() for p in np.split(passages, np.cumsum(counts)[:-1])]})

    rows = sample.mapInPandas(encode, "quality bigint, passages binary").toPandas()
    if not len(rows):
        return train(np.zeros((1, FEATURES), np.float32), np.ones(1, int), np.array([0.5]), steps=0)
    passages = np.frombuffer(b"".join(rows["passages"]), np.float32).reshape(-1, FEATURES)
    return train(passages, rows["passages"].str.len().to_numpy() // (4 * FEATURES), rows["quality"].to_numpy(float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a text is good; null texts count as empty."""
    @pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        parts = [model.score(texts.iloc[at:at + 500].tolist()) for at in range(0, len(texts), 500)]
        return pd.Series(np.concatenate([np.empty(0), *parts]))

    return scored(text)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document. A third of them, by a checksum of the id, is held out of learning."""
    documents, labels = read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "quality"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_quality(documents, labels.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
