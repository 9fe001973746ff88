"""Language of whole texts by rank-order profiles of letter n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.llm.storage import slices

#: The language of a text without letters.
UNKNOWN = "und"
#: Fit below which a text is in none of the languages; running text of a known one has about 0.4 to 0.9.
LEAST_FIT = 0.2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def ranked_grams(text: str, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``depth`` most frequent runs of one to three letters, and how often each occurs.

    Case does not count; what stands between two words counts as one space.
    Equally frequent runs are in order of their letters.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    # 1 stands for what is between words; with 0, " a" would have the number of "a".
    codes = np.where(_letters()[codes], codes, 1)
    codes = np.concatenate([[1], codes, [1]])
    codes = codes[np.concatenate([[True], (codes[1:] != 1) | (codes[:-1] != 1)])]
    two = codes[:-1] << 21 | codes[1:]
    grams, counts = np.unique(np.concatenate([codes[codes > 1], two, two[:-1] << 21 | codes[2:]]), return_counts=True)
    if not (codes > 1).any():
        return grams[:0], counts[:0]
    top = np.argsort(-counts, kind="stable")[:depth]
    return grams[top], counts[top]


@dataclass
class Profiles:
    """Place of each n-gram in each language's list of most frequent ones; -1 if it has none."""

    languages: list[str]
    grams: np.ndarray
    places: np.ndarray
    depth: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language whose profile is least out of place, and how well it fits (0 to 1)."""
        grams, _ = ranked_grams(text or "", self.depth)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        places = np.where((self.grams[at] == grams)[:, None], self.places[at], -1)
        out = np.where(places < 0, self.depth, np.abs(places - np.arange(len(grams))[:, None])).sum(axis=0)
        best = int(out.argmin())
        return self.languages[best], 1 - float(out[best]) / (self.depth * len(grams))


def learn_profiles(labelled: DataFrame, depth: int = 400, sample: int = 400) -> Profiles:
    """Profiles of the languages in ``labelled`` (text, lang).

    ``sample`` different texts of each language, chosen by their hash, are
    counted once each; rows without text or language teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                grams, counts = ranked_grams(text, 1 << 30)
                yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": counts})

    def first(df: DataFrame, n: int, *order) -> DataFrame:
        return df.withColumn("place", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("place") <= n)

    rows = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    rows = rows.withColumn("hash", F.xxhash64("text"))
    chosen = first(rows.select("lang", "hash").distinct(), sample, "hash").select("lang", "hash")
    texts = rows.join(F.broadcast(chosen), ["lang", "hash"]).groupBy("lang", "hash").agg(F.min("text").alias("text"))
    grams = texts.select("text", "lang").mapInArrow(count, "lang string, gram long, n long")
    totals = grams.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = first(totals, depth, F.desc("n"), "gram").select("lang", "gram", "place").collect()
    languages = sorted({r.lang for r in top})
    known = np.unique(np.array([r.gram for r in top], np.int64))
    places = np.full((len(known), len(languages)), -1)
    for r in top:
        places[np.searchsorted(known, r.gram), languages.index(r.lang)] = r.place - 1
    return Profiles(languages, known, places, depth)


def identify(documents: DataFrame, profiles: Profiles) -> DataFrame:
    """``documents`` with lang_pred and score, from the text column alone.

    A null text or one without letters gets ``und`` and 0. Columns named
    lang_pred or score are replaced; all others stay.
    """

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [profiles.nearest(text) for text in batch]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    guess = F.pandas_udf(predict, "lang_pred string, score double")
    rest = documents.drop("lang_pred", "score")
    found = guess(F.col("text").cast("string")).alias("found")
    return rest.select(F.struct("*").alias("rest"), found).select("rest.*", "found.*")
