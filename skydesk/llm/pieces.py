"""SentencePiece encoding with seeded merge-dropout, and decoding.

Text pieces are merged from characters, best-scored neighbours first. With
dropout, each candidate merge is skipped if a hash keyed by seed, document,
place and merged piece says so, and is not tried again. The same key gives the
same segmentation on every machine; other seeds give others, and all decode
to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import binaries, slices, value_bytes
from skydesk.llm.words import mixed

SPACE = 0x2581
#: Words of at most so many characters are merged side by side, longer ones in smaller groups.
SIDE_BY_SIDE = 1 << 21
_NONE = np.int32(2**31 - 1)


class Pieces:
    """A SentencePiece model of merge type with byte fallback."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        known = {self.text[i]: i for i in plain}
        self.byte = np.zeros(256, np.int32)
        content = [b""] * size
        for i in range(size):
            if model.is_byte(i):
                self.byte[int(self.text[i][3:-1], 16)] = i
                content[i] = bytes([int(self.text[i][3:-1], 16)])
        for i in plain:
            content[i] = self.text[i].replace("▁", " ").encode()
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.content_bounds = np.concatenate([[0], np.cumsum([len(c) for c in content])])
        self.of_char = np.full(0x110000, -1, np.int32)
        joins = np.zeros(0x110000, bool)
        pairs = {}
        for piece, i in known.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
            else:
                joins[[ord(c) for c in piece]] = True
            for cut in range(1, len(piece)):
                if piece[:cut] in known and piece[cut:] in known:
                    pairs[known[piece[:cut]] * size + known[piece[cut:]]] = i
        self.joins, self.size = joins, size
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int32)
        # Rank 0 is the best score; equal scores share a rank, and the leftmost place wins.
        self.rank = np.unique([-model.get_score(i) for i in range(size)], return_inverse=True)[1].astype(np.int32)
        self.inner_space = any("▁" in piece.lstrip("▁") for piece in known)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merged piece of each pair of neighbours, and its rank; ``_NONE`` where they don't merge."""
        key = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        piece = np.where(self.pairs[at] == key, self.merged[at], -1)
        return piece, np.where(piece >= 0, self.rank[piece], _NONE)

    def _merge(self, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row of symbols (-1: none) as far as it goes.

        Each step takes the best candidate of every row at once. Returns the
        symbols and where in the row each began; -1 behind the last.
        """
        n, width = symbols.shape
        begin = np.tile(np.arange(width, dtype=np.int32), (n, 1))
        begin[symbols == -1] = -1
        piece, rank = self._candidates(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(n)
        limit = np.uint64(min(int(dropout * 2**64), 2**64 - 1))
        while len(rows):
            at = rank[rows].argmin(axis=1)
            open_ = rank[rows, at] != _NONE
            rows, at = rows[open_], at[open_]
            if not len(rows):
                break
            found = piece[rows, at]
            if dropout:
                skip = mixed(keys[rows] ^ mixed(begin[rows, at].astype(np.uint64) << np.uint64(32) | found.astype(np.uint64))) < limit
                rank[rows[skip], at[skip]] = _NONE
                go, at, found = rows[~skip], at[~skip], found[~skip]
            else:
                go = rows
            if not len(go):
                continue
            # Close the gap: everything right of the merged pair moves one to the left.
            for matrix, fill, after in ((symbols, -1, 1), (begin, -1, 1), (piece, -1, 0), (rank, _NONE, 0)):
                old = matrix[go]
                moved = np.column_stack([old[:, 1:], np.full(len(go), fill, old.dtype)])
                matrix[go] = np.where(np.arange(old.shape[1]) >= (at + after)[:, None], moved, old)
            symbols[go, at] = found
            right = at < piece.shape[1]
            piece[go[right], at[right]], rank[go[right], at[right]] = self._candidates(found[right], symbols[go[right], at[right] + 1])
            left = at > 0
            piece[go[left], at[left] - 1], rank[go[left], at[left] - 1] = self._candidates(symbols[go[left], at[left] - 1], found[left])
        return symbols, begin

    def encode(self, texts: list[str], keys: np.ndarray, dropout: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and each text's bounds in them.

        ``keys`` (one 64-bit number a text) vary the skipped merges.
        """
        # Every text but an empty one gets a space in front, as the model expects.
        codes = np.frombuffer("".join(" " + t for t in texts if t).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        text_bounds = np.concatenate([[0], np.cumsum(sizes)])
        symbol = self.of_char[np.where(codes == 0x20, SPACE, codes)]
        # The character that stands for a space inside the model is no space in a text: it is kept as bytes.
        symbol[codes == SPACE] = -1
        alone = ~self.joins[np.where(codes == 0x20, SPACE, codes)] | (symbol < 0)
        cut = np.zeros(len(codes) + 1, bool)
        cut[text_bounds] = True
        cut[:-1] |= alone
        cut[1:] |= alone
        if not self.inner_space:
            cut[1:-1] |= (codes[1:] == 0x20) & (codes[:-1] != 0x20)
        start = np.flatnonzero(cut)
        length = np.diff(start)
        start = start[:-1]
        owner = np.searchsorted(text_bounds, start, side="right") - 1
        key = mixed(keys.astype(np.uint64)[owner] ^ mixed((start - text_bounds[owner]).astype(np.uint64)))

        # Symbols stay at the character where they begin; -2 marks merged ones that follow.
        out = symbol.copy()
        order = np.argsort(length, kind="stable")
        order = order[np.searchsorted(length[order], 2) :]
        while len(order):
            width = int(length[order[0]])
            # Neighbouring lengths go together.
            wide = max(width, min(width + width // 4, int(length[order[-1]])))
            some = order[: min(np.searchsorted(length[order], wide, side="right"), max(1, SIDE_BY_SIDE // wide))]
            order = order[len(some) :]
            cells = start[some][:, None] + np.arange(wide)
            inside = np.arange(wide) < length[some][:, None]
            symbols, begin = self._merge(np.where(inside, symbol[np.minimum(cells, len(codes) - 1)], -1), key[some], dropout)
            out[cells[inside]] = -2
            row, col = np.nonzero(begin >= 0)
            out[start[some][row] + begin[row, col]] = symbols[row, col]

        kept = out != -2
        position, ids = np.flatnonzero(kept), out[kept]
        odd = np.flatnonzero(ids < 0)
        if len(odd):
            # Characters without a piece become one piece for each byte.
            raw = [chr(c).encode("utf-8", "surrogatepass") for c in codes[position[odd]].tolist()]
            repeat = np.ones(len(ids), np.int64)
            repeat[odd] = [len(b) for b in raw]
            is_byte = np.repeat(ids < 0, repeat)
            ids, position = np.repeat(ids, repeat), np.repeat(position, repeat)
            ids[is_byte] = self.byte[np.frombuffer(b"".join(raw), np.uint8)]
        return ids, np.searchsorted(position, text_bounds)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of ids that lie end to end."""
        begin, size = self.content_bounds[ids], np.diff(self.content_bounds)[ids]
        ends = np.concatenate([[0], np.cumsum(size)])
        data = self.content[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)].tobytes()
        at = ends[bounds].tolist()
        return [data[b + 1 : e].decode("utf-8", "replace") for b, e in zip(at, at[1:])]


@lru_cache(maxsize=1)
def pieces(path: str) -> Pieces:
    """One model for each Python worker."""
    return Pieces(path)


def encode(documents: DataFrame, model: str, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """(doc_id, text, ids) with the piece ids of each whole text as little-endian unsigned 32-bit integers.

    ``model`` is a SentencePiece file that every executor can read. The
    segmentation depends on ``seed`` and doc_id; with ``dropout`` 0 it is the
    model's own. A null or empty text has no ids. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            keys = mixed(batch.column("key").to_numpy().view(np.uint64) ^ mixed(np.array([seed], np.int64).view(np.uint64)))
            ids, bounds = pieces(model).encode([t or "" for t in batch.column("text").to_pylist()], keys, dropout)
            ids = ids.astype("<u4")
            rows = binaries([ids[b:e] for b, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), rows], ["doc_id", "text", "ids"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64(F.col("doc_id").cast("long")).alias("key"))
    return rows.mapInArrow(run, "doc_id long, text string, ids binary")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with a column decoded: the text of the piece ids in column ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "ids", 2 << 20):
            data, bounds = value_bytes(batch.column("ids"))
            texts = pieces(model).decode(data.view("<u4"), bounds // 4)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields)
    return rest.mapInArrow(run, f"{schema}, decoded string")
