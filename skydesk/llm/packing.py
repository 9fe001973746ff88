"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into full windows and a remainder. Remainders are put
together by minimum bin slack: for the longest one left, a subset-sum over the
multiset of remaining lengths picks those that fill its window closest to
capacity. The plan depends only on how many remainders have each length, so
it is made once from a table of at most ``length`` rows, whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.llm.storage import binaries, saved, slices, value_bytes
from skydesk.llm.tokens import encoder


def fill(target: int, counts: dict[int, int]) -> dict[int, int]:
    """How many of each length to take so that their sum comes closest to ``target`` from below.

    Bit s of ``sums`` says whether some choice adds up to s. Lengths that occur
    often enter in groups of 1, 2, 4 ... copies. The choice is read back from
    the bits before each group.
    """
    mask, sums, steps = (1 << target + 1) - 1, 1, []
    for length in sorted((x for x in counts if x <= target), reverse=True):
        left, group = min(counts[length], target // length), 1
        while left:
            group = min(group, left)
            steps.append((length, group, sums))
            sums |= sums << length * group & mask
            left, group = left - group, group * 2
        if sums >> target & 1:
            break
    total, taken = sums.bit_length() - 1, {}
    for length, group, before in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            taken[length] = taken.get(length, 0) + group
    return taken


@dataclass
class Plan:
    """Where the pieces of each length go: arrays with an entry for each length in each kind of window.

    Pieces ``first`` to before the next entry's ``first`` of a length lie
    ``each`` to a window, from token ``offset`` in it. Windows lie end to end
    from token ``begin``, ``size`` tokens each.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    begin: np.ndarray
    size: np.ndarray
    total: int

    def positions(self, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Token position of the ``rank``-th piece of each length, all windows end to end."""
        span = int(max(self.first.max(), rank.max())) + 1
        at = np.searchsorted(self.length * span + self.first, length * span + rank, side="right") - 1
        window, place = np.divmod(rank - self.first[at], self.each[at])
        return self.begin[at] + window * self.size[at] + self.offset[at] + place * length


def plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fill windows of ``capacity`` from ``counts`` pieces of each length.

    Full windows come first. The others lie end to end behind them, to be cut
    at each multiple of the capacity, so only the last is not full.
    """
    left, used = dict(counts), dict.fromkeys(counts, 0)
    full, rest = [], []
    while left:
        longest = max(left)
        others = {k: n - (k == longest) for k, n in left.items()}
        taken = fill(capacity - longest, {k: n for k, n in others.items() if n})
        taken[longest] = taken.get(longest, 0) + 1
        windows = min(left[k] // n for k, n in taken.items())
        size = sum(k * n for k, n in taken.items())
        (full if size == capacity else rest).append((taken, windows, size, dict(used)))
        for k, n in taken.items():
            used[k] += n * windows
            left[k] -= n * windows
            if not left[k]:
                del left[k]
    entries, begin = [], 0
    for taken, windows, size, before in full + rest:
        offset = 0
        for k, n in sorted(taken.items(), reverse=True):
            entries.append((k, before[k], n, offset, begin, size))
            offset += k * n
        begin += windows * size
    return Plan(*np.array(sorted(entries), np.int64).reshape(-1, 6).T, begin)


def pack(documents: DataFrame, tokenizer: str, end: int, length: int = 2048) -> DataFrame:
    """Lay all documents, each followed by the id ``end``, into sequences of ``length`` tokens.

    ``tokenizer`` is a file of the tokenizers library. Returns a row for each
    piece: doc_id, start (the document's ids before it), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens (all ids of the
    document), sequence_id and offset (its place there). Every sequence is
    full but the last tokens of the corpus, which form sequences whose lengths
    are powers of two, so none needs padding.

    A null or empty text is the id ``end`` alone. Rows without doc_id or with a
    repeated one are documents of their own; other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in slices(batches, "text"):
            ids, bounds = encoder(tokenizer, special=True).encode(batch.column("text"), end)
            tokens = np.diff(bounds)
            pieces = -(-tokens // length)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * length
            size = np.minimum(tokens[doc] - start, length)
            order = np.argsort(size, kind="stable")
            nth = np.empty(len(doc), np.int64)
            nth[order] = np.arange(len(doc)) - np.searchsorted(size[order], size[order])
            begin = bounds[doc] + start
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(doc)),
                    "start": start,
                    "length": size,
                    "doc_tokens": tokens[doc],
                    "ids": binaries([ids[b:e] for b, e in zip(begin.tolist(), (begin + size).tolist())]),
                    "width": np.full(len(doc), ids.itemsize, np.int64),
                    "part": np.full(len(doc), part, np.int64),
                    "nth": seen[size] + nth,
                }
            )
            seen += np.bincount(size, minlength=length + 1)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    pieces = saved(
        rows.mapInArrow(cut, "doc_id long, start long, length long, doc_tokens long, ids binary, width long, part long, nth long"),
        "pieces",
    )
    # nth counts a length's pieces within a task; the pieces of earlier tasks come before.
    sizes = saved(pieces.groupBy("length", "part").count(), "piece_lengths")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return pieces.select("doc_id", "start", "length", "ids", "doc_tokens", F.col("nth").alias("sequence_id"), F.col("nth").alias("offset"))
    layout = plan(counts, length)
    whole = layout.total // length * length
    powers = [1 << bit for bit in reversed(range(length.bit_length())) if (layout.total - whole) >> bit & 1]
    tail = whole + np.cumsum([0, *powers])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = {n: batch.column(n).to_numpy() for n in ("start", "length", "doc_tokens", "width", "nth", "before")}
            begin = layout.positions(column["length"], column["nth"] + column["before"])
            data, bounds = value_bytes(batch.column("ids"))
            ids = data.view(f"<u{column['width'][0]}").astype("<u4")
            bounds = bounds // column["width"][0]
            out = []
            for row, (at, size) in enumerate(zip(begin.tolist(), column["length"].tolist())):
                done = 0
                while done < size:
                    here = at + done
                    if here < whole:
                        sequence, offset = divmod(here, length)
                        room = length - offset
                    else:
                        k = int(np.searchsorted(tail, here, side="right")) - 1
                        sequence, offset, room = whole // length + k, here - int(tail[k]), int(tail[k + 1]) - here
                    n = min(room, size - done)
                    out.append((row, done, n, sequence, offset, ids[bounds[row] + done : bounds[row] + done + n].tobytes()))
                    done += n
            row, done, n, sequence, offset, parts = zip(*out)
            row = np.array(row)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch.column("doc_id").take(pa.array(row)),
                    "start": column["start"][row] + np.array(done),
                    "length": np.array(n, np.int64),
                    "ids": pa.array(parts, pa.binary()),
                    "doc_tokens": column["doc_tokens"][row],
                    "sequence_id": np.array(sequence, np.int64),
                    "offset": np.array(offset, np.int64),
                }
            )

    earlier = F.sum("count").over(W.partitionBy("length").orderBy("part")) - F.col("count")
    ranked = pieces.join(sizes.select("length", "part", earlier.alias("before")), ["length", "part"])
    return ranked.select("doc_id", "start", "length", "doc_tokens", "ids", "width", "nth", "before").mapInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
