"""Language-model scores of documents from n-gram counts over the whole corpus.

Stupid backoff over pairs of words: a word scores the count of the pair it
makes with the word before it, over the count of that word. A text's first
word scores its own share of all words, and so does a word whose pair was never
counted, times a constant: it backs off.

:func:`scores` is for the documents that are themselves counted. The corpus has
each of their pairs, so none of their words backs off, and a document's score is
a sum over its n-grams: each pair adds the logarithm of its count, and each word
but the last takes off that of its own. So one table holds the count of every
n-gram, and the documents' n-grams are joined to it.

:func:`scores_under` scores any documents by the counts of a corpus. Whether a
pair was counted decides which single word a position needs, so its n-grams are
joined to the table of counts twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.llm.storage import saved, slices
from skydesk.llm.words import mixed, words

#: N-grams that make up at least one in so many are common: at most this many words and as many pairs.
COMMON = 100_000
#: The tables are partitioned by hash in so many parts; one part at a time is counted or joined, so that its
#: shuffles are gone before the next begins.
PARTS = 2
#: What a word that backs off has its own share multiplied by.
BACKOFF = 0.4
#: Occurrences that a word counts for which the corpus lacks.
UNSEEN = 0.5


def union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, parts)


def _pair_ids(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """One 64-bit number for each pair of word hashes."""
    return word ^ (before << np.uint64(1) | before >> np.uint64(63))


def _in_part(grams: np.ndarray, part: int) -> np.ndarray:
    return (grams >> np.uint64(20)) % np.uint64(PARTS) == part


def counted(documents: DataFrame, part: int) -> DataFrame:
    """How often each word and each pair of words of a part occurs: gram, count.

    With the first part, the row without gram has the number of all words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, _, _, bounds, _ = words(batch.column("text"))
            inside = np.ones(len(word) + 1, bool)
            inside[bounds] = False
            at = np.flatnonzero(inside[:-1])
            grams = np.concatenate([word, _pair_ids(word[at - 1], word[at])])
            grams, times = np.unique(grams[_in_part(grams, part)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(times)], ["gram", "n"])
            if not part:
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([len(word)], pa.int64())], ["gram", "n"])

    rows = documents.select(F.col("text").cast("string")).mapInArrow(count, "gram long, n long")
    return rows.groupBy("gram").agg(F.sum("n").alias("count"))


def exploded(documents: DataFrame, common: np.ndarray, logs: np.ndarray, total: int, part: int) -> DataFrame:
    """The n-grams of each text that are in a part: doc_id, gram, times, base.

    times is how often the logarithm of the n-gram's count enters the text's
    score. ``common`` (ascending) are n-grams for which ``logs`` has it. With
    the first part, they are summed in one further row of each text: times is
    its number of words, base (null elsewhere) its score as far as it is known,
    and gram any number.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, _, _, bounds, _ = words(batch.column("text"))
            size = np.diff(bounds)
            text = np.repeat(np.arange(len(size)), size)
            inside = np.ones(len(word) + 1, bool)
            inside[bounds] = False
            at = np.flatnonzero(inside[:-1])
            grams, text = np.concatenate([word, _pair_ids(word[at - 1], word[at])]), np.concatenate([text, text[at]])
            # The last word of a text comes before no other; the first one scores its own count.
            times = np.where(np.arange(len(grams)) < len(word), -1, 1)
            times[bounds[1:][size > 0] - 1] += 1
            times[bounds[:-1][size > 0]] += 1
            base = np.where(size > 0, -log(total), 0.0)
            if part:
                here = _in_part(grams, part)
                grams, text, times = grams[here], text[here], times[here]
            if len(common):
                place = np.minimum(np.searchsorted(common, grams), len(common) - 1)
                known = common[place] == grams
                base += np.bincount(text[known], times[known] * logs[place[known]], len(size))
                grams, text, times = grams[~known], text[~known], times[~known]
            if part:
                size, base = size[:0], base[:0]
            else:
                here = _in_part(grams, part)
                grams, text, times = grams[here], text[here], times[here]
            _, first, same = np.unique(grams ^ text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_inverse=True)
            times = np.bincount(same, times, len(first)).astype(np.int64)
            # In the order of the texts, equal ids lie together and compress well.
            order = np.argsort(first)
            first, times = first[order], times[order]
            rest = np.arange(len(size) + len(first)) >= len(size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(np.concatenate([np.arange(len(size)), text[first]]))),
                    pa.array(np.concatenate([mixed(np.arange(len(size))), grams[first]]).view(np.int64)),
                    pa.array(np.concatenate([size, times])),
                    pa.array(np.concatenate([base, np.zeros(len(first))]), mask=rest),
                ],
                ["doc_id", "gram", "times", "base"],
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(explode, "doc_id long, gram long, times long, base double")


def scores(documents: DataFrame) -> DataFrame:
    """Score each document by the counts of all of them.

    Returns a row for each distinct doc_id: n_words, and log_score, the sum of
    the natural logarithms of its words' scores (0 without words). Words are
    those of :mod:`skydesk.llm.words`; a null text has none. Rows that repeat a
    doc_id, or have none, are summed up together.
    """
    counts = union([saved(counted(documents, part), "ngram_counts") for part in range(PARTS)])
    total = counts.where("gram is null").agg(F.sum("count")).first()[0] or 1
    # Common n-grams are few whatever the corpus, and they are the ones that would crowd a join.
    often = F.col("count") >= total / COMMON
    common = counts.where(often & F.col("gram").isNotNull()).toPandas()
    grams = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    grams, logs = grams[order], np.log(common["count"].to_numpy(float)[order])

    # An n-gram that occurs once adds log 1 = 0, which is what a row without a match adds.
    # The n-grams of the table are distinct, so its partitions are even and small enough to hash.
    others = counts.where(~often & (F.col("count") > 1)).hint("shuffle_hash")
    summed = []
    for part in range(PARTS):
        met = exploded(documents, grams, logs, total, part).join(others, "gram", "left")
        n_words = F.sum(F.when(F.col("base").isNotNull(), F.col("times")))
        score = F.sum(F.coalesce("base", F.col("times") * F.log("count"), F.lit(0.0)))
        summed.append(saved(met.groupBy("doc_id").agg(n_words.alias("n_words"), score.alias("log_score")), "part_scores"))
    return union(summed).groupBy("doc_id").agg(F.sum("n_words").alias("n_words"), F.sum("log_score").alias("log_score"))


def positions(documents: DataFrame) -> DataFrame:
    """A row for each word of each text: doc_id, word, and before and pair (null for a text's first word).

    Each text has a further row without word.
    """

    def list_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, _, _, bounds, _ = words(batch.column("text"))
            texts = np.arange(batch.num_rows)
            text = np.concatenate([texts, np.repeat(texts, np.diff(bounds))])
            # The rows without word come first; what stands before a text's first word is not its own.
            word = np.concatenate([np.zeros(batch.num_rows, np.uint64), word])
            none = np.arange(len(word)) < batch.num_rows
            first = none | (text != np.roll(text, 1)) | np.roll(none, 1)
            before = np.roll(word, 1)
            columns = [(word, none), (before, first), (_pair_ids(before, word), first)]
            arrays = [pa.array(values.view(np.int64), mask=mask) for values, mask in columns]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(text)), *arrays], ["doc_id", "word", "before", "pair"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(list_words, "doc_id long, word long, before long, pair long")


def looked_up(rows: DataFrame, gram: str, counts: DataFrame, least: float, name: str) -> DataFrame:
    """Add the count of the n-gram in column ``gram`` as ``name``; null if there is none.

    N-grams counted ``least`` times or more are broadcast. Rows that have
    found theirs, or have none to look for, are spread over the second join.
    """
    common = counts.where(F.col("count") >= least).select(F.col("gram").alias(gram), F.col("count").alias("_common"))
    others = counts.where(F.col("count") < least).select(F.col("gram").alias("_key"), F.lit(True).alias("_open"), F.col("count").alias("_other"))
    still_open = F.col(gram).isNotNull() & F.col("_common").isNull()
    met = rows.join(F.broadcast(common), gram, "left").withColumn("_open", still_open)
    met = met.withColumn("_key", F.when(F.col("_open"), F.col(gram)).otherwise(F.xxhash64(*rows.columns)))
    return met.join(others, ["_key", "_open"], "left").select(*rows.columns, F.coalesce("_common", "_other").alias(name))


def scores_under(documents: DataFrame, corpus: DataFrame) -> DataFrame:
    """Score each document by the counts of ``corpus``, which need not hold it.

    Returns the columns of :func:`scores`, which gives the same for the
    documents of the corpus itself, and n_backed_off, the number of words that
    back off to their own share. A word that the corpus lacks counts as half
    an occurrence. Odd rows count as there.
    """
    counts = union([saved(counted(corpus, part), "ngram_counts") for part in range(PARTS)])
    total = counts.where("gram is null").agg(F.sum("count")).first()[0] or 1
    counts, least = counts.where("gram is not null"), total / COMMON

    pairs = looked_up(positions(documents), "pair", counts, least, "pair_count")
    paired = F.col("pair_count").isNotNull()
    backs_off = F.col("pair").isNotNull() & ~paired
    # A pair's count is over that of the word before it; all other positions need their own word's.
    needed = pairs.select(
        "doc_id",
        F.when(paired, F.col("before")).otherwise(F.col("word")).alias("gram"),
        F.when(paired, -1).otherwise(1).alias("sign"),
        F.when(paired, F.log("pair_count")).when(backs_off, log(BACKOFF / total)).otherwise(-log(total)).alias("known"),
        backs_off.alias("backs_off"),
    )
    score = F.col("known") + F.col("sign") * F.log(F.coalesce("word_count", F.lit(UNSEEN)))
    return looked_up(needed, "gram", counts, least, "word_count").groupBy("doc_id").agg(
        F.count("gram").alias("n_words"),
        F.coalesce(F.sum(F.when(F.col("gram").isNotNull(), score)), F.lit(0.0)).alias("log_score"),
        F.count_if("backs_off").alias("n_backed_off"),
    )
