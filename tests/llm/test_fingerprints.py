from __future__ import annotations

import hashlib
import re
import zlib

from pyspark.sql import functions as F

from skydesk.llm.fingerprints import edits, fingerprints
from skydesk.llm.storage import table


def expected(rows):
    """Edited texts by plain Python; rows is a list of (doc_id, text)."""
    rows = sorted(((i, t or "") for i, t in rows), reverse=True)
    out = {}
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        third = len(text) // 3
        out[i] = (len(text), hashlib.sha256((text[: len(text) - third] + after[:third]).encode()).hexdigest())
    return out


def test_edited_texts_and_likeness(spark, data_dir):
    documents = table(spark, f"{data_dir}/sf0.01", "documents")
    rows = documents.select("doc_id", "text").collect()
    for parts in (1, 7):
        found = fingerprints(documents, parts).collect()
        assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in found} == expected(map(tuple, rows))
    by_text = {}
    text = dict(map(tuple, rows))
    for r in found:
        by_text.setdefault(text[r.doc_id], set()).add(r.fingerprint)
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert all(len(x) == 1 for x in by_text.values()) and len(set.union(*by_text.values())) == len(by_text)
    assert sum(r.near_edited > r.near_next for r in found) > 0.97 * len(found)


def test_odd_rows(spark):
    rows = [(5, None, 1), (4, "", 2), (3, "a\n\nb\n", 3), (2, "a\n\nb\n", 4), (2, "é" * 9, 5), (None, "last", 6), (1, "x " * 100_000, 7)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, part long")
    found = fingerprints(frame, 3)
    assert found.count() == 7
    prints = {(r.doc_id, r.n_chars): r for r in found.collect()}
    assert prints[3, 5].fingerprint == prints[2, 5].fingerprint and prints[5, 0].fingerprint == prints[4, 0].fingerprint
    assert prints[5, 0].near_next == 1.0
    assert found.where(F.col("fingerprint").isNull() | F.col("near_next").isNull()).count() == 0
    assert fingerprints(frame.limit(0)).collect() == []
    one = fingerprints(frame.where("doc_id = 3")).first()
    assert one.edited_sha256 == hashlib.sha256("a\n\nba".encode()).hexdigest()


def plain_tree(text):
    """Root, and all nodes' short digests, by plain Python."""

    def sha(x):
        return hashlib.sha256(x.encode()).hexdigest()

    lines = [[sha(line) for line in part.split("\n")] for part in text.split("\n\n")]
    sections = [sha("".join(x)) for x in lines]
    root = sha("".join(sections))
    phrases = [x for x in re.findall(r"[^\n.,;:!?。、，]{0,64}[.,;:!?。、，]*", text) if x]
    return root, {zlib.crc32(x.encode()) for x in [root, *sections, *sum(lines, []), *phrases]}


def test_tree_and_likeness_by_plain_python(spark, data_dir):
    rows = [tuple(r) for r in table(spark, f"{data_dir}/odd", "documents").select("doc_id", "text").dropDuplicates(["doc_id"]).collect()]
    rows = [r for r in rows if r[0] is not None] + [(-1, "b\n\na"), (-2, "a\n\nb"), (-3, "x, y!\n\n\nz"), (-4, "漢字、" * 50)]
    found = {r.doc_id: r for r in fingerprints(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()}
    ordered = sorted(((i, plain_tree(t or "")) for i, t in rows), reverse=True)
    for (i, (root, some)), (_, (_, others)) in zip(ordered, ordered[1:] + ordered[:1]):
        assert found[i].fingerprint.split(":")[0] == root
        assert abs(found[i].near_next - len(some & others) / max(len(some), len(others))) < 1e-12
    assert found[-1].near_next < 1


def test_edits_are_located(spark):
    before = [(1, "a\nb\n\nc\nd\n\ne"), (2, "same\n\ntext"), (3, None), (4, "gone"), (5, "p\nq\n\nr"), (None, "x")]
    after = [(1, "a\nb\n\nc\nD\nd2\n\ne"), (2, "same\n\ntext"), (3, "new"), (5, "r\n\np\nq"), (None, "y"), (6, "z")]
    frames = [spark.createDataFrame(rows, "doc_id long, text string") for rows in (before, after)]
    assert sorted(map(tuple, edits(*frames).collect())) == [
        (1, "added", 2, 2, "D"), (1, "added", 2, 3, "d2"), (1, "removed", 2, 2, "d"), (3, "added", 1, 1, "new"), (3, "removed", 1, 1, ""),
    ]
    assert edits(frames[0], frames[0]).collect() == []
