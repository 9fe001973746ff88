from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from skydesk.llm import resampling
from skydesk.llm.storage import table

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def grams(text):
    """Runs of one to three words, by the plain definition."""
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def expected(documents, target, percent=5, least_words=20, size=10_000, seed=42):
    """(doc_id, n_features, weight, score, rank) of each document, computed one by one."""

    def counts(texts):
        found = Counter(crc32(g.encode()) % size for text in texts for g in grams(text)[1])
        return found, sum(found.values())

    (s, all_s), (t, all_t) = counts(x for _, x in documents), counts(target)
    rows = []
    for i, text in documents:
        n_words, found = grams(text)
        buckets = [crc32(g.encode()) % size for g in found]
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + size) / ((s[b] + 1) * (all_t + size)))) for b in buckets)
        h = int(sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words))
    able = sorted((-r[3], math.inf if r[0] is None else r[0]) for r in rows if r[4] >= least_words)
    drawn = Counter(able[: len(able) * percent // 100])
    assert sum(drawn.values()) == len(able) * percent // 100
    return rows, drawn


def check(spark, documents, target, **options):
    columns = "doc_id long, text string, score string, rank string, row string"
    given = spark.createDataFrame([(*r, "x", "y", "z") for r in documents], columns).repartition(7)
    found = resampling.resample(given, spark.createDataFrame([(t,) for t in target], "text string"), **options).collect()
    rows, drawn = expected(documents, target, **options)
    assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in found) == Counter(r[:4] for r in rows)
    ranks = sorted((r.rank, (-r.score, math.inf if r.doc_id is None else r.doc_id)) for r in found if r.rank)
    assert [r for r, _ in ranks] == list(range(1, len(ranks) + 1))
    assert [key for _, key in ranks] == sorted(drawn.elements())


def test_draw_agrees_with_the_plain_definition(spark, data_dir):
    """With made-up odd rows: nulls, repeated rows, no words, and copies that tie but for their noise."""
    documents = [(r.doc_id, r.text) for r in table(spark, f"{data_dir}/sf0.001", "documents").collect()]
    target = [r.text for r in table(spark, f"{data_dir}/sf0.001", "benchmark").collect()]
    same = "Ab1 ÄÖ-x\x00y 漢字 " * 20
    odd = [(None, None), (None, same), (None, same), (-1, ""), (-2, " .,"), *[(-3, same)] * 40, (-4, "one")]
    check(spark, documents + odd, [*target, None], percent=30)
    check(spark, documents + odd, [*target, None])


def test_texts_are_hashed_in_stretches(monkeypatch):
    text = "a B c d e f g h"
    whole = [x for _, found in resampling.features(text.encode()) for x in found.tolist()]
    assert sorted(whole) == sorted(crc32(g.encode()) for g in grams(text)[1])
    for size in (2, 3, 7, 8):
        monkeypatch.setattr(resampling, "STRETCH", size)
        parts = list(resampling.features(text.encode()))
        assert sum(n for n, _ in parts) == 8
        assert sorted(x for _, found in parts for x in found.tolist()) == sorted(whole)


@pytest.mark.parametrize("values", [[5], [3, 1, 2], [7] * 30 + [1, 9], list(range(500, -500, -3))])
def test_selection_finds_each_place(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "x long").repartition(4)
    ordered = np.sort(values)
    for number in sorted({1, len(values) // 2 + 1, len(values)}):
        value, place, equal = resampling.nth_smallest(rows, "x", number)
        assert value == ordered[number - 1] and equal == values.count(value)
        assert place == number - (ordered < value).sum()


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, none).collect() == []
    few = spark.createDataFrame([(i, "word " * 20) for i in range(19)], none.schema)
    assert resampling.resample(few, none).where(F.col("rank").isNotNull()).count() == 0
