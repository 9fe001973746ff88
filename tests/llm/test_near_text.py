from __future__ import annotations

import re

import numpy as np
import pytest

from skydesk.llm.components import components
from skydesk.llm.near_text import exact_components, near_duplicates
from skydesk.llm.storage import table


def word_sets(texts, size):
    out = []
    for text in texts:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", low)
        runs = [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        out.append(frozenset(runs or ([tuple(words)] if words else [])))
    return out


def brute_components(ids, sets):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    by_item = {}
    for i, items in zip(ids, sets):
        for item in items:
            by_item.setdefault(item, []).append(i)
    sets = dict(zip(ids, sets))
    for i in ids:
        seen = {j for item in sets[i] for j in by_item[item] if j < i}
        for j in seen:
            common = len(sets[i] & sets[j])
            if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("folder, size", [("sf0.01", 2), ("odd", 5)])
def test_matches_brute_force(spark, data_dir, folder, size):
    documents = table(spark, f"{data_dir}/{folder}", "documents").dropDuplicates(["doc_id"]).dropna(subset=["doc_id"])
    rows = documents.select("doc_id", "text").collect()
    ids, sets = [r[0] for r in rows], word_sets([r[1] for r in rows], size)
    expected = brute_components(ids, sets)
    found = {r.doc_id: r for r in near_duplicates(documents, size).collect()}
    assert {i: len(s) for i, s in zip(ids, sets)} == {i: r.n_shingles for i, r in found.items()}
    assert expected == {i: r.component_id for i, r in found.items()}
    assert all(r.kept == (r.component_id == i) for i, r in found.items())


def family(n, seed=3):
    """Made-up texts: one base text with a few words changed in each copy."""
    random = np.random.default_rng(seed)
    base = [f"w{i}" for i in random.integers(0, 5000, 120)]
    for _ in range(n):
        words = list(base)
        for at in random.integers(0, 120, int(random.integers(0, 9))):
            words[at] = f"x{random.integers(0, 10**9)}"
        yield " ".join(words)


def test_large_family_in_many_blocks(spark):
    texts = [*family(150), *family(150, seed=4), *(f"alone {i} text of its own {i * 7}" for i in range(50))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = brute_components(range(len(texts)), word_sets(texts, 2))
    found = near_duplicates(frame, 2, depth=2, node_size=20, block_shingles=2000)
    assert expected == {r.doc_id: r.component_id for r in found.collect()}


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, " \n", None), (4, "One", "c"), (5, "one", "d"), (None, "one", "e"),
            (7, "same text here", "f"), (7, "same text here", "g"), (8, "word " * 200_000, "h")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame, 2).collect())
    assert found == [(0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True), (4, 1, 4, True), (5, 1, 4, False),
                     (7, 2, 7, True), (7, 2, 7, True), (8, 1, 8, True)]
    assert near_duplicates(frame.limit(0)).collect() == []


def test_exact_components_follow_chains():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(0, 10)]
    assert len(set(exact_components(sets, 80).tolist())) == 1
    assert len(set(exact_components(sets[::4], 80).tolist())) == 3


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    assert dict(map(tuple, components(edges).collect())) == {**{i: 0 for i in range(1, 41)}, 101: 100}
