"""Near-duplicate embeddings by product quantisation.

Vectors are dealt to coarse inverted lists; what the list's centroid leaves is
coded by the nearest codeword in each subspace. A vector looks up its distance
to the codes in enough lists, and what is close enough is compared by exact
cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.components import components, roots
from skydesk.llm.storage import binaries, one, saved, value_bytes, whole_groups

#: Standard deviations by which linked vectors may stray towards another list.
SURE = 2.5


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of ``a`` and ``b``."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def _centres(x: np.ndarray, k: int, passes: int = 8) -> np.ndarray:
    """k-means, started from the first ``k`` rows."""
    centres = x[:k].copy()
    for _ in range(passes):
        near = _squares(x, centres).argmin(axis=1)
        count = np.bincount(near, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, near, x)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


@dataclass
class Index:
    """Centroids of the lists, codewords of each subspace, and how far linked unit vectors lie apart at most.

    ``margins`` holds, for each two lists, how far linked vectors may stray from
    one towards the other, times the distance of their centroids.
    """

    lists: np.ndarray
    margins: np.ndarray
    spaces: list[np.ndarray]
    words: list[np.ndarray]
    reach: float

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and squared coding error of each unit vector."""
        near = _squares(x, self.lists).argmin(axis=1)
        rest = x - self.lists[near]
        codes = np.stack([_squares(rest[:, s], w).argmin(axis=1) for s, w in zip(self.spaces, self.words)], axis=1)
        error = sum(((rest[:, s] - w[codes[:, i]]) ** 2).sum(axis=1) for i, (s, w) in enumerate(zip(self.spaces, self.words)))
        return near, codes.astype(np.uint8), error

    def probes(self, x: np.ndarray) -> np.ndarray:
        """Which lists may hold vectors linked with each row.

        A linked vector is in another list only if it crosses the plane between
        the two centroids.
        """
        squares = _squares(x, self.lists)
        best = squares.argmin(axis=1)
        away = squares - squares[np.arange(len(x)), best][:, None]
        return away <= 2 * self.margins[best] + 1e-9

    def close(self, x: np.ndarray, at: int, codes: np.ndarray, error: np.ndarray) -> np.ndarray:
        """Whether each row of ``x`` may be linked with each coded vector of list ``at``.

        No linked vector is left out: its code lies no further away than the
        vector itself and the coding error together.
        """
        rest, found = x - self.lists[at], np.zeros((len(x), len(codes)), np.float32)
        for i, (space, words) in enumerate(zip(self.spaces, self.words)):
            found += _squares(rest[:, space], words).astype(np.float32)[:, codes[:, i]]
        return found <= ((self.reach + np.sqrt(error)) ** 2 * 1.0001 + 1e-6).astype(np.float32)


def _margins(centres: np.ndarray, rest: np.ndarray, sample: np.ndarray, reach: float) -> np.ndarray:
    """How far linked vectors stray along the line between two centroids, times its length.

    They differ most in the directions in which the sample does, within its
    lists or as a whole; whichever is more counts. No vector strays further
    than ``reach``.
    """
    spread = np.zeros((len(centres), len(centres)))
    for x in (rest, sample - sample.mean(axis=0)):
        shares, axes = np.linalg.eigh(x.T @ x / max((x * x).sum(), 1e-300))
        scaled = centres @ (axes * np.sqrt(np.maximum(shares, 0)))
        spread = np.maximum(spread, np.sqrt(_squares(scaled, scaled)))
    return reach * np.minimum(SURE * spread, np.sqrt(_squares(centres, centres)))


def fit(sample: np.ndarray, lists: int, reach: float, subspaces: int = 8) -> Index:
    """An index from unit vectors."""
    centres = _centres(sample, min(lists, len(sample)))
    rest = sample - centres[_squares(sample, centres).argmin(axis=1)]
    spaces = [s for s in np.array_split(np.arange(sample.shape[1]), subspaces) if len(s)]
    words = [_centres(rest[:, s], min(256, len(sample))) for s in spaces]
    return Index(centres, _margins(centres, rest, sample, reach), spaces, words, reach)


def whole(dimension: int, reach: float) -> Index:
    """An index of one list that leaves every pair to the exact comparison."""
    return Index(np.zeros((1, dimension)), np.zeros((1, 1)), [np.arange(dimension)], [np.zeros((1, dimension))], reach)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a batch by the length of their vector."""
    lengths = pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        yield length, batch.take(pa.array(np.flatnonzero(lengths == length)))


def _unit(column: pa.Array) -> np.ndarray:
    rows = one(column)
    x = rows.flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_duplicates(
    vectors: DataFrame, column: str = "embedding", cosine: float = 0.9, sample: int = 20_000, list_size: int = 50, block: int = 4000
) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``, whatever their other columns say.

    Returns a row for each input row: vec_id, n_links (other vectors linked
    with it), component_id (smallest vec_id it can reach, itself included) and
    kept (it is that vector). Vectors of each length are compared among
    themselves and have an index of their own. It is fitted on ``sample``
    vectors chosen by a hash of their id, and holds every vector; lists of more
    than ``block`` are compared in blocks. There is a list for every
    ``list_size`` vectors, up to one for 50 of the sample.

    Vectors that are null or zero, or hold a null or non-finite number, link
    with nothing. A row without vec_id links with nothing. Rows that repeat a vec_id count as
    vectors of their own under that id.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col(column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = rows.where(F.col("vec_id").isNotNull() & finite & (length > 0) & (length < float("inf")))
    distinct = saved(usable.groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies")), "distinct_vectors")
    numbers = {r["length"]: r["count"] for r in distinct.groupBy(F.size("vector").alias("length")).count().collect()}
    alone = [F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")]
    if not numbers:
        return rows.select("vec_id", *alone).withColumn("kept", F.lit(True))

    # By length: the index, and the number of its first list among those of all lengths.
    indexes: dict[int, tuple[Index, int]] = {}
    n_lists, reach = 0, (2 - 2 * cosine) ** 0.5
    for size, number in sorted(numbers.items()):
        if number <= list_size:
            index = whole(size, reach)
        else:
            chosen = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("first_id"), "first_id").limit(sample).select("vector").toArrow()
            index = fit(_unit(chosen["vector"]), max(1, min(number // list_size, sample // 50)), reach)
        indexes[size] = index, n_lists
        n_lists += len(index.lists)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, same in _by_length(batch):
                index, first = indexes[size]
                near, codes, error = index.encode(_unit(same.column("vector")))
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(first + near), binaries(list(codes)), pa.array(error)], [*same.schema.names, "list", "codes", "error"])

    coded = distinct.mapInArrow(encode, "vector array<double>, first_id long, copies long, list long, codes binary, error double")
    coded = saved(coded, "coded_vectors")
    parts = np.ones(n_lists, np.int64)
    for r in coded.groupBy("list").count().collect():
        parts[r["list"]] = -(-r["count"] // block)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector as a member of its list, for each part of the questions, and as a question to each block."""
        for batch in batches:
            for size, piece in (x for i in range(0, batch.num_rows, 500) for x in _by_length(batch.slice(i, 500))):
                index, first = indexes[size]
                ids, own = piece.column("first_id").to_numpy(), piece.column("list").to_numpy()
                asks, lists = np.nonzero(index.probes(_unit(piece.column("vector"))))
                for row, at, asking in ((np.arange(len(ids)), own, False), (asks, first + lists, True)):
                    row, at = np.repeat(row, parts[at]), np.repeat(at, parts[at])
                    each = _places(row, at)
                    fixed = ids[row] % parts[at]
                    yield pa.RecordBatch.from_arrays(
                        [*piece.take(pa.array(row)).drop_columns(["list"]).columns, pa.array(at), pa.array(each if asking else fixed), pa.array(fixed if asking else each), pa.array(np.full(len(row), asking))],
                        ["vector", "first_id", "copies", "codes", "error", "list", "block", "part", "asks"],
                    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["list", "block", "part"]):
            key = np.stack([table[k].to_numpy() for k in ("list", "block", "part")])
            cuts = [0, *(np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                index, first = indexes[len(table["vector"][begin])]
                yield from _links(table.slice(begin, end - begin), index, int(key[0, begin]) - first, cosine)

    dealt = coded.mapInArrow(deal, "vector array<double>, first_id long, copies long, codes binary, error double, list long, block long, part long, asks boolean")
    dealt = dealt.repartition("list", "block", "part").sortWithinPartitions("list", "block", "part")
    links = saved(dealt.mapInArrow(compare, "first_id long, n long, root long"), "vector_links")
    counts = links.groupBy("first_id").agg(F.sum("n").alias("n"))
    joined = components(links.select(F.col("first_id").alias("a"), F.col("root").alias("b"))).toDF("first_id", "root")

    known = distinct.join(counts, "first_id", "left").join(joined, "first_id", "left").withColumnRenamed("vector", "same")
    found = rows.join(known, (F.col("vector") == F.col("same")) & F.col("vec_id").isNotNull(), "left")
    n_links = F.coalesce(F.col("copies") - 1 + F.coalesce("n", F.lit(0)), F.lit(0)).alias("n_links")
    found = found.select("vec_id", n_links, F.coalesce("root", "first_id", "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _places(row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """0, 1, 2 ... within each run of equal (row, at)."""
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (at[1:] != at[:-1])
    here = np.arange(len(row))
    return here - np.maximum.accumulate(np.where(new, here, 0))


def _links(group: pa.Table, index: Index, at: int, cosine: float) -> Iterator[pa.RecordBatch]:
    """For the vectors of a group, how many they are linked with here and the smallest id they reach here."""
    asks = group["asks"].to_numpy(zero_copy_only=False)
    members, questions = np.flatnonzero(~asks), np.flatnonzero(asks)
    if not len(members) or not len(questions):
        return
    x, ids, copies = _unit(group["vector"]), group["first_id"].to_numpy(), group["copies"].to_numpy()
    codes = value_bytes(one(group["codes"]))[0].reshape(len(ids), -1)[members]
    error = group["error"].to_numpy()[members]
    a, b = [], []
    for begin in range(0, len(questions), 256):
        some = questions[begin : begin + 256]
        left, right = np.nonzero(index.close(x[some], at, codes, error))
        left, right = some[left], members[right]
        for part in range(0, len(left), 100_000):
            p, q = left[part : part + 100_000], right[part : part + 100_000]
            near = (np.einsum("ij,ij->i", x[p], x[q]) >= cosine) & (ids[p] != ids[q])
            a.append(p[near])
            b.append(q[near])
    a, b = np.concatenate([*a, []]).astype(np.int64), np.concatenate([*b, []]).astype(np.int64)
    if len(a):
        vertices, root = roots(ids[a], ids[b])
        n = np.zeros(len(vertices), np.int64)
        np.add.at(n, np.searchsorted(vertices, ids[a]), copies[b])
        yield pa.RecordBatch.from_arrays([pa.array(vertices), pa.array(n), pa.array(root)], ["first_id", "n", "root"])
