"""Draw documents as if they came from a target collection, by importance weights.

Words and runs of two or three words are hashed into buckets. What a bucket
gains, the logarithm of how much commoner it is in the target, sums up to a
document's weight. Gumbel noise on the weights makes the highest scores a
weighted draw without replacement. Their cutoff is found by weighted medians
of medians: no task sorts all scores, and only the winners are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.llm.storage import saved, slices

#: Words are runs of digits, letters (A-Z in lower case) and bytes of characters beyond ASCII; all else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Words of a text that are hashed at once.
STRETCH = 1 << 18
#: What sorts documents for the draw, best first: ``loss`` is the negative score; ``row`` tells repeated rows apart.
ORDER = ["loss", "tie", "row"]


def features(text: bytes) -> Iterator[tuple[int, np.ndarray]]:
    """The number of words in each stretch of a text, and the CRC-32 of every run of one to three words that ends there."""
    rest, before = text.translate(LETTERS), []
    while rest:
        words = rest.split(None, STRETCH)
        rest = words.pop() if len(words) > STRETCH else b""
        number, old = len(words), len(before)
        words = before + words
        # The checksum of a longer run goes on from that of the run without its last word.
        spaced = [b" " + word for word in words]
        one = list(map(crc32, words))
        two = list(map(crc32, spaced[1:], one))
        three = list(map(crc32, spaced[2:], two))
        yield number, np.array(one[old:] + two[max(old - 1, 0) :] + three, np.int64)
        before = words[-2:]


def bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text").drop_null().to_pylist():
                for _, found in features(text.encode()):
                    total += np.bincount(found % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "bucket long, n long")
    found = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    size = len(corpus)
    likelier = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(likelier)).astype(np.int64)


def weighted(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight) of each text."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sums = np.zeros((batch.num_rows, 3), np.int64)
            for row, text in enumerate(batch.column("text").to_pylist()):
                for n_words, found in features((text or "").encode()):
                    sums[row] += n_words, len(found), gains[found % len(gains)].sum()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, sums.T.copy())], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def noise(seed: int) -> Column:
    """A thousand times a Gumbel variate, rounded down, that hangs on the seed and the doc_id alone."""
    key = F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return F.floor(-1000 * F.log(-F.log(chance)))


def _median(values: np.ndarray) -> int | None:
    middle = (len(values) - 1) // 2
    return int(np.partition(values, middle)[middle]) if len(values) else None


def nth_smallest(rows: DataFrame, column: str, number: int) -> tuple[int, int, int]:
    """The ``number``-th smallest of a long column, its own number among rows with that value, and their count.

    In each pass every task splits its remaining values at a pivot and names
    the size and median of either side. The next pivot is the median of the
    medians on the side that holds the value looked for, weighted by size, so
    each pass discards at least a quarter of what remained.
    """
    low, high, pivot = -np.inf, np.inf, None
    while True:

        def survey(batches: Iterator[pa.RecordBatch], low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            values = [b.column(0).to_numpy() for b in batches]
            values = np.concatenate([np.zeros(0, np.int64), *[v[(v > low) & (v < high)] for v in values]])
            below, above = (values[:0], values) if pivot is None else (values[values < pivot], values[values > pivot])
            found = len(below), _median(below), len(values) - len(below) - len(above), len(above), _median(above)
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in found], ["below", "low", "equal", "above", "high"])

        parts = rows.select(column).mapInArrow(survey, "below long, low long, equal long, above long, high long").collect()
        below, equal = sum(r.below for r in parts), sum(r.equal for r in parts)
        if below < number <= below + equal:
            return pivot, number - below, equal
        if number <= below:
            high = pivot
            medians = sorted((r.low, r.below) for r in parts if r.below)
        else:
            low, number = low if pivot is None else pivot, number - below - equal
            medians = sorted((r.high, r.above) for r in parts if r.above)
        sizes = np.cumsum([n for _, n in medians])
        pivot = medians[int(np.searchsorted(2 * sizes, sizes[-1]))][0]


def first_rows(rows: DataFrame, number: int) -> Column:
    """Whether a row is among the first ``number`` by ``ORDER``; there must be so many."""
    first, tied = F.lit(False), F.lit(True)
    for column in ORDER:
        value, number, equal = nth_smallest(rows.where(tied), column, number)
        first, tied = first | (tied & (F.col(column) < value)), tied & (F.col(column) == value)
        if number == equal:
            break
    return first | tied


def ranked(rows: DataFrame) -> DataFrame:
    """Number all rows from 1 by ``ORDER``, as ``rank``."""
    # The id that Spark gives a row holds its partition and its place there; the partitions are in order.
    ordered = rows.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).withColumn("place", F.monotonically_increasing_id())
    ordered = saved(ordered, "drawn_documents").withColumn("part", F.shiftright("place", 33))
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"))
    before = parts.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(before, "part").select(*rows.columns, rank.alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, buckets: int = 10_000, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, the likelier the more they are like ``target``.

    Both tables have a ``text``. Returns a row for each document: doc_id,
    n_words, n_features (runs of one to three words, repeats counted), weight
    (sum of their gains), score (weight and noise) and rank: 1 for the highest
    score and so on, null for what is not drawn. The number drawn is rounded
    down, and equal scores go to the smaller doc_id.

    A null or empty text has no features and weight 0. Rows without doc_id
    come last among equals; rows that repeat one are drawn each for itself.
    Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    rows = weighted(documents, gains).withColumn("score", F.col("weight") + noise(seed))
    tie = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    rows = rows.withColumns({"loss": -F.col("score"), "tie": tie, "row": F.monotonically_increasing_id()})
    rows = saved(rows, "document_weights")
    able = rows.where(F.col("n_words") >= least_words)
    number = able.count() * percent // 100
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    if not number:
        return rows.select(*columns, F.lit(None).cast("long").alias("rank"))
    drawn = (F.col("n_words") >= least_words) & first_rows(able, number)
    rest = rows.where(~drawn).select(*columns, F.lit(None).cast("long"))
    return ranked(rows.where(drawn)).select(*columns, "rank").union(rest)
