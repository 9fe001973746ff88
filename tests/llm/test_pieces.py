from __future__ import annotations

import os

import numpy as np
import pytest

from skydesk.llm import pieces as p
from skydesk.llm.storage import table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


ODD = ["", " ", "  two  spaces ", "a\n\nb\t", "▁kept ▁", "emoji 😀 ́ 漢字 \x00", "x" * 3000, "=" * 700 + " end", "Hello world"]


def test_without_dropout_as_the_library(spark, data_dir, path):
    from sentencepiece import SentencePieceProcessor

    library, model = SentencePieceProcessor(model_file=path), p.Pieces(path)
    texts = [r.text or "" for r in table(spark, f"{data_dir}/sf0.001", "documents").collect()] + [t for t in ODD if "▁" not in t]
    ids, bounds = model.encode(texts, np.zeros(len(texts), np.uint64))
    for i, expected in enumerate(library.encode(texts)):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == expected, texts[i][:80]
    assert library.decode([ids[b:e].tolist() for b, e in zip(bounds, bounds[1:])]) == texts


def test_dropout_varies_and_decodes(spark, data_dir, path):
    documents = table(spark, f"{data_dir}/odd", "documents").select("doc_id", "text")
    documents = documents.union(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(ODD)], "doc_id long, text string"))
    found = {}
    for seed, dropout in ((1, 0.1), (1, 0.1), (2, 0.1), (1, 0.0), (1, 1.0)):
        rows = p.decode(p.encode(documents, path, dropout, seed).repartition(3), path).collect()
        assert all(r.decoded == (r.text or "") for r in rows)
        found.setdefault((seed, dropout), []).append(sorted((r.doc_id or 0, bytes(r.ids)) for r in rows))
    size = {k: sum(len(ids) for _, ids in v[0]) for k, v in found.items()}
    assert found[1, 0.1][0] == found[1, 0.1][1] != found[2, 0.1][0]
    assert size[1, 0.0] < size[1, 0.1] < 1.5 * size[1, 0.0] < size[1, 1.0]
