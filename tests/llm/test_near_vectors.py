from __future__ import annotations

import numpy as np
import pytest

from skydesk.llm.components import roots
from skydesk.llm.near_vectors import fit, near_duplicates
from skydesk.llm.storage import table

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def brute(ids, x, cosine=0.9):
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    a, b = np.nonzero(linked)
    reached = dict(zip(*(v.tolist() for v in roots(ids[a], ids[b]))))
    return {i: (n, reached.get(i, i)) for i, n in zip(ids.tolist(), linked.sum(axis=1).tolist())}


def test_matches_brute_force(spark, data_dir):
    """Stored vectors, and made-up near copies of some: groups of 2 to 150, some at the limit."""
    rows = table(spark, f"{data_dir}/sf0.1", "embeddings").select("embedding").limit(1200).collect()
    random, x = np.random.default_rng(5), [np.array([r[0] for r in rows], np.float64)]
    for i, size in enumerate([150, 60, *range(1, 30)]):
        x.append(x[0][i] + random.normal(size=(size, 64)) * random.choice([0.02, 0.05], size=(size, 1)))
    x = np.concatenate(x)
    vectors = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    expected = brute(np.arange(len(x)), x)
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(vectors, list_size=50, block=60).collect()}
    total = sum(n for n, _ in expected.values())
    assert found.keys() == expected.keys() and total > 0
    assert all(n <= expected[i][0] for i, (n, _) in found.items())
    assert sum(n for n, _ in found.values()) >= 0.99 * total
    assert sum(found[i][1] == c for i, (_, c) in expected.items()) >= 0.99 * len(expected)


def test_pairs_at_the_limit(spark):
    """Recall over made-up pairs whose cosine is just above the limit, among unrelated vectors."""
    random = np.random.default_rng(1)
    x = random.normal(size=(2000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise = random.normal(size=x[:500].shape)
    noise -= (noise * x[:500]).sum(axis=1, keepdims=True) * x[:500]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    x = np.concatenate([x, 3 * (0.91 * x[:500] + (1 - 0.91**2) ** 0.5 * noise)])
    frame = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(x)], "vec_id long, embedding array<double>, n_links string")
    found = near_duplicates(frame, list_size=50).where("n_links = 1").count()
    assert 990 <= found <= 1000


@pytest.mark.parametrize("directions", [2, 4, 8, 64])
def test_lists_hold_the_links(directions):
    """Made-up vectors, even or with a few dominant directions: few lists are asked, and they hold the pairs at the limit."""
    random, scale = np.random.default_rng(3), np.where(np.arange(64) < directions, 1.0, 0.05)
    x, noise = random.normal(size=(2, 8000, 64)) * scale
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    noise -= (noise * x).sum(axis=1, keepdims=True) * x
    y = 0.91 * x + (1 - 0.91**2) ** 0.5 * noise / np.linalg.norm(noise, axis=1, keepdims=True)
    index = fit(x, 400, 0.2**0.5)
    asked, (at, codes, error) = index.probes(x), index.encode(y)
    assert asked[np.arange(len(x)), at].mean() > 0.98
    # In two dimensions, a quarter of the circle's vectors are near the limit or linked.
    assert asked.mean() < {2: 0.35, 4: 0.2, 8: 0.15, 64: 0.1}[directions]
    assert all(index.close(x[i : i + 1], at[i], codes[i : i + 1], error[i : i + 1]).all() for i in range(500))


def test_odd_rows(spark):
    a, b = [1.0, 0.0], [2.0, 0.1]
    rows = [(1, a), (2, a), (3, b), (4, None), (5, [0.0, 0.0]), (6, [1.0, None]), (7, [float("nan"), 1.0]), (8, [1.0]), (None, a), (9, [float("inf"), 1.0]), (10, [-1.0, 0.0])]
    found = near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        1: (2, 1, True), 2: (2, 1, False), 3: (2, 1, False), None: (0, None, True), **{i: (0, i, True) for i in (4, 5, 6, 7, 8, 9, 10)},
    }
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_each_length_is_compared_by_itself(spark):
    """Made-up vectors of three lengths: many and few with near copies, and a single longer one."""
    random, rows = np.random.default_rng(2), []
    for size, n in ((16, 150), (24, 20)):
        x = random.normal(size=(n, size))
        rows += np.concatenate([x, x + 0.01 * random.normal(size=x.shape)]).tolist()
    rows.append(random.normal(size=40).tolist())
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicates(frame, list_size=100).collect()}
    pairs = {first + n * copy + i: (1, first + i) for first, n in ((0, 150), (300, 20)) for copy in (0, 1) for i in range(n)}
    assert found == {**pairs, 340: (0, 340)}
