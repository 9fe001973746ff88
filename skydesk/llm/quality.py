"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded, gated attention
learned from document labels weighs the passages, and the weighted passage
representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import binaries, slices
from skydesk.llm.words import words

PASSAGE_WORDS = 64
#: Classes of bytes: each ASCII mark by itself, and letters, digits, white space and other bytes in groups.
_GROUPS = [range(0, 9), range(9, 14), range(32, 33), range(48, 58), range(65, 91), range(97, 123), range(127, 256)]
_CLASS = np.zeros(256, np.int64)
_marks = [i for i in range(256) if not any(i in g for g in _GROUPS)]
_CLASS[_marks] = np.arange(len(_marks))
for _i, _g in enumerate(_GROUPS):
    _CLASS[list(_g)] = len(_marks) + _i
_CLASSES = len(_marks) + len(_GROUPS)
_BUCKETS = 64
FEATURES = _CLASSES + _BUCKETS + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each passage of ``PASSAGE_WORDS`` words, and each text's bounds in them.

    Shares of the classes of bytes and of hashed words, word length, how many
    words occurred earlier in the text, and the passage's fill. A text without
    words has one passage of zeros.
    """
    found, begin, end, bounds, data = words(texts)
    number = np.diff(bounds)
    pieces = np.maximum(1, -(-number // PASSAGE_WORDS))
    out_bounds = np.concatenate([[0], np.cumsum(pieces)])
    text = np.repeat(np.arange(len(number)), number)
    piece = out_bounds[text] + (np.arange(len(found)) - bounds[text]) // PASSAGE_WORDS
    total = int(out_bounds[-1])
    out = np.zeros((total, FEATURES), np.float32)
    if not len(found):
        return out, out_bounds
    size = np.bincount(piece, minlength=total)
    first = np.zeros(len(found), bool)
    first[np.unique(found ^ (text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]] = True
    # A byte belongs to the passage of the last word that has begun; those before a text's first word to none.
    owner = np.repeat(piece, np.diff(np.append(begin, len(data))))
    kinds = np.bincount(owner * _CLASSES + _CLASS[data[begin[0] :]], minlength=total * _CLASSES).reshape(total, _CLASSES)
    out[:, :_CLASSES] = kinds / np.maximum(1, kinds.sum(axis=1, keepdims=True))
    hashed = np.bincount(piece * _BUCKETS + (found % np.uint64(_BUCKETS)).astype(np.int64), minlength=total * _BUCKETS)
    count = np.maximum(1, size)
    out[:, _CLASSES:-3] = hashed.reshape(total, _BUCKETS) / count[:, None]
    out[:, -3] = np.bincount(piece, end - begin, total) / count / 10
    out[:, -2] = np.bincount(piece, ~first, total) / count
    out[:, -1] = size / PASSAGE_WORDS
    return out, out_bounds


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Model:
    """Weights of the encoder, the gated attention and the score, and the features' scale."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        w, bag = self.weights, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        h = np.tanh(x @ w["encode"] + w["encode_0"])
        t, s = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
        raw = (t * s) @ w["attend"]
        raw = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[bag])
        attention = raw / np.add.reduceat(raw, bounds[:-1])[bag]
        z = np.add.reduceat(attention[:, None] * h, bounds[:-1])
        return bag, h, t, s, attention, z, _sigmoid(z @ w["score"] + w["score_0"][0])

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward((features - self.mean) / self.scale, bounds)[-1]

    def gradients(self, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss over the bags."""
        w = self.weights
        bag, h, t, s, attention, z, p = self._forward(x, bounds)
        d = (p - labels) / len(labels)
        dz = d[:, None] * w["score"]
        weighed = (dz[bag] * h).sum(axis=1)
        draw = attention * (weighed - np.add.reduceat(attention * weighed, bounds[:-1])[bag])
        dt, ds = draw[:, None] * w["attend"] * s * (1 - t * t), draw[:, None] * w["attend"] * t * s * (1 - s)
        dh = (attention[:, None] * dz[bag] + dt @ w["tanh"].T + ds @ w["gate"].T) * (1 - h * h)
        return {
            "encode": x.T @ dh, "encode_0": dh.sum(axis=0), "tanh": h.T @ dt, "gate": h.T @ ds,
            "attend": (t * s).T @ draw, "score": z.T @ d, "score_0": d.sum(keepdims=True),
        }


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, units: int = 24, epochs: int = 10) -> Model:
    """Train on bags of passages with one label (0 or 1) each. The same input gives the same model."""
    random = np.random.default_rng(11)
    shapes = {"encode": (features.shape[1], units), "tanh": (units, units), "gate": (units, units), "attend": (units,), "score": (units,)}
    weights = {k: random.normal(0, 1 / np.sqrt(v[0]), v).astype(np.float32) for k, v in shapes.items()}
    weights |= {"encode_0": np.zeros(units, np.float32), "score_0": np.zeros(1, np.float32)}
    model = Model(features.mean(axis=0), features.std(axis=0) + np.float32(1e-2), weights)
    x = (features - model.mean) / model.scale
    first, second, step = {k: 0 * v for k, v in weights.items()}, {k: 0 * v for k, v in weights.items()}, 0
    for epoch in range(epochs):
        order = random.permutation(len(labels))
        for begin in range(0, len(order), 64):
            bags = order[begin : begin + 64]
            rows = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in bags])
            part = np.concatenate([[0], np.cumsum(bounds[bags + 1] - bounds[bags])])
            step += 1
            for k, g in model.gradients(x[rows], part, labels[bags]).items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                rate = 0.01 * (1 - epoch / epochs)
                weights[k] -= (rate * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def learn(documents: DataFrame, labels: DataFrame, sample: int = 4000) -> Model | None:
    """A model from document texts and ``labels`` (doc_id, quality 0 or 1).

    Uses at most ``sample`` labelled documents, chosen by a hash of their id.
    None if there is no labelled document.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, bounds = passages(batch.column("text"))
            rows = binaries([found[b:e] for b, e in zip(bounds[:-1], bounds[1:])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), rows], ["doc_id", "quality", "passages"])

    chosen = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int")).where("quality in (0, 1) and doc_id is not null")
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = rows.mapInArrow(encode, "doc_id long, quality int, passages binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r.doc_id, r.quality, bytes(r.passages)))
    bags = [np.frombuffer(r.passages, np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(b) for b in bags])])
    return fit(np.concatenate(bags), bounds, np.array([r.quality for r in rows], np.float32))


def scored(documents: DataFrame, model: Model | None) -> DataFrame:
    """``documents`` with score (0 to 1, higher: better) of the whole text and predicted (1 from 0.5 on).

    A null text scores as an empty one; without a model every text scores 0.5.
    Columns named score or predicted are replaced; all others stay.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            column = pa.RecordBatch.from_arrays([pa.array(batch, pa.string(), from_pandas=True)], ["text"])
            parts = [model.score(*passages(b.column("text"))) for b in slices([column], "text")] if model else [np.full(len(batch), 0.5)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    score = F.pandas_udf(predict, "double")
    rest = documents.drop("score", "predicted")
    return rest.withColumn("score", score(F.col("text").cast("string"))).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
