"""How the tokens of two tokenizers line up on the same texts.

Texts are first shuffled by their whole content, so that each distinct text is
encoded and aligned once however many documents hold it. Counts of token pairs
weigh a text by its number of copies, and the measures of a text go back to
all its documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import saved, slices
from skydesk.llm.tokens import encoder

#: A link is one number: the first tokenizer's id times this, plus the second's.
FIRST = 1 << 32
MEASURES = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]


def byte_values() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for themselves; the other 68 bytes, in
    order, for the characters from U+0100.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Pair:
    """A byte-level tokenizer file (a) and a SentencePiece model (b), with the bytes of each of their tokens."""

    def __init__(self, byte_level: str, pieces: str):
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = encoder(byte_level), SentencePieceProcessor(model_file=pieces)
        value, vocabulary = byte_values(), self.a.tokenizer.get_vocab(with_added_tokens=False)
        self.a_bytes = [b""] * self.a.tokenizer.get_vocab_size()
        for token, i in vocabulary.items():
            self.a_bytes[i] = bytes(value[c] for c in token)
        self.b_bytes = [
            bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.b.vocab_size())
        ]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in known]) for known in (self.a_bytes, self.b_bytes))
        self.known = max(len(self.a_bytes), len(self.b_bytes))
        #: Ids in decimal before a comma, at the end of a group's first half, and at its end.
        self.names = [f"{i}{mark}" for mark in ",|;" for i in range(self.known)]

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids by both tokenizers of each text with a space before it; none where they do not spell it."""
        ids, bounds = self.a.encode(texts, 0, before=" ")
        texts = texts.to_pylist()
        for text, begin, end, b in zip(texts, bounds[:-1].tolist(), bounds[1:].tolist(), self.b.encode(texts, num_threads=1)):
            a, text = ids[begin : end - 1], b" " + text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a.tolist())) == text == b"".join(map(self.b_bytes.__getitem__, b))
            yield (a.astype(np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, str]:
        """The links between two encodings of a text, and its groups as text.

        A group ends where tokens of both end; these two tokens are linked, and
        no others end together, as every token has a byte or more.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends, last_a, last_b = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        names_a, names_b = a.copy(), b.copy()
        names_a[last_a] += self.known
        names_b[last_b] += 2 * self.known
        # Tokens of a group stand together, those of the first tokenizer first.
        group = np.concatenate([2 * np.searchsorted(ends, a_ends), 2 * np.searchsorted(ends, b_ends) + 1])
        names = np.concatenate([names_a, names_b])[np.argsort(group, kind="stable")]
        return a[last_a] * FIRST + b[last_b], "".join(map(self.names.__getitem__, names.tolist()))[:-1]


@lru_cache(maxsize=1)
def pair(byte_level: str, pieces: str) -> Pair:
    """One pair of tokenizers for each Python worker."""
    return Pair(byte_level, pieces)


def aligned(texts: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Encode and align each row's ``text``: its digest, copies, n_a, n_b, links and groups_sha256."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = pair(byte_level, pieces)
        for batch in slices(batches, "text"):
            texts, rows = batch.column("text"), []
            for text, (a, b) in zip(texts.to_pylist(), both.encode(texts)):
                links, groups = both.align(a, b)
                rows.append((sha256(text.encode()).digest(), len(a), len(b), links, sha256(groups.encode()).hexdigest() if groups else ""))
            digests, n_a, n_b, links, groups = zip(*rows)
            links = pa.ListArray.from_arrays(np.cumsum([0, *map(len, links)], dtype=np.int32), np.concatenate(links))
            columns = [pa.array(digests, pa.binary()), batch.column("copies"), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), links, pa.array(groups)]
            yield pa.RecordBatch.from_arrays(columns, ["digest", "copies", "n_a", "n_b", "links", "groups_sha256"])

    return texts.select("text", "copies").mapInArrow(align, "digest binary, copies long, n_a long, n_b long, links array<long>, groups_sha256 string")


def measured(texts: DataFrame, counts: pa.Table) -> DataFrame:
    """Replace the ``links`` of each aligned text by their number and how they stand in the ``counts`` (link, n) of all."""
    order = np.argsort(counts["link"].to_numpy())
    known, n = counts["link"].to_numpy()[order], counts["n"].to_numpy()[order]
    highest = np.zeros(int((known % FIRST).max(initial=0)) + 1, np.int64)
    np.maximum.at(highest, known % FIRST, n)
    best = n == highest[known % FIRST]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column("links")
            at = np.searchsorted(known, links.flatten().to_numpy())
            bounds = links.offsets.to_numpy() - links.offsets[0].as_py()
            sums = [np.concatenate([[0], np.cumsum(x[at])]) for x in (best, n)]
            n_best, count_sum = (pa.array((x[bounds[1:]] - x[bounds[:-1]]).astype(np.int64)) for x in sums)
            size = pa.array(np.diff(bounds).astype(np.int64))
            columns = [batch.column(c) for c in ("digest", "n_a", "n_b", "groups_sha256")]
            yield pa.RecordBatch.from_arrays([*columns, size, size, n_best, count_sum], ["digest", "n_a", "n_b", "groups_sha256", *MEASURES[2:]])

    return texts.mapInArrow(measure, "digest binary, n_a long, n_b long, groups_sha256 string, n_groups long, n_links long, n_best long, count_sum long")


def align_tokenizers(documents: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Compare two tokenizers on each document's whole text, put after a space.

    ``byte_level`` is a file of the tokenizers library, ``pieces`` a
    SentencePiece model; both paths are readable on every executor. Strings of
    special tokens count as plain text.

    Returns a row for each input row: doc_id, n_a and n_b (tokens), n_groups
    (stretches between places where both end a token), n_links (token pairs
    that end together), n_best (links whose pair of ids is linked as often as
    any of the same second id, over all documents), count_sum (how often the
    pairs of its links are linked over all documents) and groups_sha256 (of
    the groups written as ``a1,a2|b1;a3|b2``).

    Null and empty texts, and those that a tokenizer does not spell byte by
    byte, have zeros and an empty groups_sha256. Ids may be null or repeated;
    other columns are ignored. A text and its tokens must fit in a task.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    distinct = texts.where("text != ''").groupBy("text").agg(F.count("*").alias("copies"))
    found = saved(aligned(distinct, byte_level, pieces), "aligned_texts")
    # Of two linked tokens one ends with the other, so there are no more pairs than endings of tokens in both vocabularies.
    counts = found.select("copies", F.explode("links").alias("link")).groupBy("link").agg(F.sum("copies").alias("n")).toArrow()
    measures = saved(measured(found, counts), "alignment_measures")
    rows = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest")).join(measures, "digest", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in MEASURES]
    return rows.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
