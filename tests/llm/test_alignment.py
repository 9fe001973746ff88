from __future__ import annotations

import os
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from skydesk.llm import alignment
from skydesk.llm.storage import table

#: Made-up texts: special tokens, white space, characters of several bytes, and what one vocabulary cannot spell.
ODD = ["", None, " ", "a  b\t<s></s> <|endoftext|>\n\n", "<0x41> ▁ mark", "漢字 😀 é e\u0301 \u00ad", "x" * 3000, "long text " * 30_000, "copy of a text", "copy of a text", "copy of a text"]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def encodings(paths, texts):
    """For each text both lists of (id, bytes), straight from the libraries."""
    from sentencepiece import SentencePieceProcessor

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    value = alignment.byte_values()
    for text in texts:
        left = a.encode(" " + (text or ""), add_special_tokens=False)
        left = [(i, bytes(value[c] for c in token)) for i, token in zip(left.ids, left.tokens)]
        pieces = [(i, b.id_to_piece(i)) for i in b.encode(text or "")]
        yield left, [(i, bytes.fromhex(p[3:5]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces]


def ends(tokens):
    at, found = 0, {}
    for i, spelled in tokens:
        at += len(spelled)
        found[at] = i
    return found


def cut(ids, common):
    """The ids (by end) in groups that end at each of ``common``."""
    groups = [[]]
    for end in sorted(ids):
        groups[-1].append(str(ids[end]))
        if end in common:
            groups.append([])
    return groups[:-1]


def test_measures_agree_with_the_plain_definition(spark, data_dir, paths):
    texts = [r.text for r in table(spark, f"{data_dir}/sf0.001", "documents").limit(80).collect()] + ODD
    given = spark.createDataFrame([(i - 3, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, links string, digest string")
    found = {r.doc_id + 3: r for r in alignment.align_tokenizers(given.repartition(5), *paths).collect()}
    assert len(found) == len(texts)

    aligned = []
    for text, (a, b) in zip(texts, encodings(paths, texts)):
        spelled = {b"".join(s for _, s in x) for x in (a, b)} == {(" " + (text or "")).encode()}
        a, b = (a, b) if text and spelled else ([], [])
        left, right = ends(a), ends(b)
        aligned.append((a, b, left, right, left.keys() & right.keys()))
    counts = Counter((left[e], right[e]) for _, _, left, right, common in aligned for e in common)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for i, (a, b, left, right, common) in enumerate(aligned):
        groups = ";".join("|".join(",".join(g) for g in pair) for pair in zip(cut(left, common), cut(right, common)))
        n = [counts[left[e], right[e]] for e in common]
        n_best = sum(x == best[right[e]] for x, e in zip(n, common))
        assert found[i][1:7] == (len(a), len(b), len(common), len(common), n_best, sum(n))
        assert found[i].groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")


def test_without_texts(spark, paths):
    for rows in ([], [(1, None), (None, "")]):
        found = alignment.align_tokenizers(spark.createDataFrame(rows, "doc_id long, text string"), *paths).collect()
        assert [tuple(r)[1:] for r in found] == [(0,) * 6 + ("",)] * len(rows)
