from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skydesk.llm import packing, records, tokens
from skydesk.llm.storage import table

ODD = ["  a  b \n c\td  ", "", "it's  ok <|endoftext|> 12 ", " x y z \x1c q", "a\n b\n\nc d\r\n", " ", "a b\nc", None, "\n", "ß ü x 漢字 😀", "long " * 30_000]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def rows(spark, data_dir):
    texts = [r.text for r in table(spark, f"{data_dir}/sf0.001", "documents").collect()] + ODD
    return [(3 * i - 20, text) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def direct(path, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    return {i: library.encode(text or "", add_special_tokens=False).ids for i, text in rows}


def test_encoder_agrees_with_the_library(path, rows, direct, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN_WORDS", 3000)
    encoder = tokens.Encoder(path, special=True)
    for begin in range(0, len(rows), 40):
        some = rows[begin : begin + 40]
        ids, bounds = encoder.encode(pa.array([t for _, t in some]), 7)
        for (i, _), b, e in zip(some, bounds, bounds[1:]):
            assert ids[b:e].tolist() == [*direct[i], 7]
        ids, bounds = encoder.encode(pa.array([t for _, t in some]), 7, before=" ")
        assert ids.tolist() == [x for _, t in some for x in [*encoder._direct([" " + (t or "")])[0], 7]]


def test_records_come_back(spark, path, rows, direct, scratch):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(5)
    index = records.write_records(documents, f"{scratch}/out", path, end=2)
    back = {r.doc_id: r for r in records.read_records(index, f"{scratch}/out").collect()}
    start = 0
    for i, _ in rows:
        ids = np.array([*direct[i], 2], "<u4")
        assert bytes(back[i].ids) == ids.tobytes() and back[i].start == start
        start += len(ids)
    some = records.read_records(index.where("doc_id % 2 = 0").orderBy(F.rand(1)), f"{scratch}/out")
    assert some.count() == sum(i % 2 == 0 for i, _ in rows)
    assert records.read_records(records.write_records(documents.limit(0), f"{scratch}/none", path, 2), f"{scratch}/none").collect() == []


def test_damage_is_found():
    data = records.framed(b"abcdef")
    assert bytes(records.payload_at(memoryview(data), 0)) == b"abcdef"
    for i in range(len(data)):
        with pytest.raises(ValueError):
            records.payload_at(memoryview(data[:i] + bytes([data[i] ^ 1]) + data[i + 1 :]), 0)


def test_special_tokens_as_plain_text(path):
    text = "a<|endoftext|> b"
    plain, special = ([*tokens.Encoder(path, s).encode(pa.array([text, "a b"]), 7)[0]] for s in (False, True))
    assert 50256 not in plain and special.count(50256) == 1 and plain[-3:] == special[-3:]


@pytest.mark.parametrize("length", [64, 2048])
def test_packing_holds_each_id_once(spark, path, rows, direct, length):
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").repartition(3)
    pieces = packing.pack(documents, path, end=1, length=length).collect()
    found, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: r.start):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length and r.start == len(found.setdefault(r.doc_id, []))
        assert r.doc_tokens == len(direct[r.doc_id]) + 1
        found[r.doc_id] += ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert found == {i: [*ids, 1] for i, ids in direct.items()}
    for parts in sequences.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        total = sum(n for _, n in parts)
        assert total <= length and total & (total - 1) == 0


def test_fill_comes_closest():
    random = np.random.default_rng(2)
    for _ in range(200):
        counts = {int(k): int(n) for k, n in zip(random.integers(2, 40, 5), random.integers(1, 4, 5))}
        target = int(random.integers(1, 90))
        sums = {0}
        for k, n in counts.items():
            sums = {s + k * i for s in sums for i in range(n + 1) if s + k * i <= target}
        taken = packing.fill(target, counts)
        assert sum(k * n for k, n in taken.items()) == max(sums) and all(n <= counts[k] for k, n in taken.items())


def test_empty_table(spark, path):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), path, 1).collect() == []
