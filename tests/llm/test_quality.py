from __future__ import annotations

import numpy as np
import pyarrow as pa

from skydesk.llm import quality
from skydesk.llm.storage import table


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    documents = table(spark, f"{data_dir}/sf0.1", "documents").select("doc_id", "text")
    labels = table(spark, f"{data_dir}/sf0.1", "labels")
    model = quality.learn(documents, labels.where("doc_id % 2 = 0"))
    rows = quality.scored(documents, model).join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", "predicted").collect()
    assert sum(a == b for a, b in rows) > 0.97 * len(rows)
    odd = spark.createDataFrame([(None, None, 1), (1, "", 2), (1, " ", 3), (2, "word " * 100_000, 4)], "doc_id long, text string, score int")
    found = quality.scored(odd, model).collect()
    assert len(found) == 4 and all(0 <= r.score <= 1 for r in found) and len({r.score for r in found[:3]}) == 1
    assert quality.learn(documents, labels.limit(0)) is None
    assert [r.score for r in quality.scored(odd, None).collect()] == [0.5] * 4


def test_gradients():
    random = np.random.default_rng(0)
    x, bounds, labels = random.normal(size=(7, quality.FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])
    model = quality.fit(x.astype(np.float32), bounds, labels, units=3, epochs=1)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}

    def loss():
        p = model._forward(x, bounds)[-1]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, gradient in model.gradients(x, bounds, labels).items():
        place = tuple(0 for _ in gradient.shape)
        model.weights[name][place] += 1e-5
        up = loss()
        model.weights[name][place] -= 2e-5
        down = loss()
        model.weights[name][place] += 1e-5
        assert abs((up - down) / 2e-5 - gradient[place]) < 1e-6, name


def test_passages():
    features, bounds = quality.passages(pa.array(["one two", None, "w " * 130]))
    assert bounds.tolist() == [0, 1, 2, 5] and not features[1].any() and features[3, -2] == 1
