"""From raw documents to packed training sequences, stage by stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skydesk.llm import language, near_text, packing, quality
from skydesk.llm.jobs import tokenizer_file
from skydesk.llm.storage import saved, table


def folded(docs: DataFrame) -> DataFrame:
    """Each text with the row's other columns in one named ``document``, where no operator replaces them."""
    return docs.select("text", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def unfolded(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The ``columns`` that :func:`folded` has put away."""
    return rows.select(*[c if c == "text" else f"document.{c}" for c in columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learned from all labels, scores below one half."""
    model = quality.learn(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return unfolded(quality.scored(folded(docs), model).where("predicted = 1"), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or far from the profile of every language.

    Profiles are learned from all documents. If none of these has a language,
    every text with letters stays.
    """
    profiles = language.learn_profiles(table(spark, sf_dir, "documents"))
    if not profiles.languages:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    found = language.identify(folded(docs), profiles)
    return unfolded(found.where((found.lang_pred != language.UNKNOWN) & (found.score >= language.LEAST_FIT)), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest doc_id, if any has one.

    Ids may be missing or repeated, so rows are told apart by a number of their own.
    """
    rows = saved(folded(docs).withColumn("row_number", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_text.near_duplicates(rows.select(F.col("row_number").alias("doc_id"), "text"))
    groups = groups.select(F.col("doc_id").alias("row_number"), "component_id").join(rows.select("row_number", "document.doc_id"), "row_number")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_number")).alias("best")
    kept = groups.groupBy("component_id").agg(best).select("best.row_number")
    return unfolded(rows.join(kept, "row_number", "left_semi"), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the remaining documents into sequences of 2,048 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end=50256)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written and read again before the next."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline/{name}")
    return docs
