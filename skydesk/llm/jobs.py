"""The operators applied to whole tables: each job takes the session and a folder of parquet tables.

Tokenizer files are taken from the folder that the environment variable
TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skydesk.llm import alignment, fingerprints, language, near_text, near_vectors, ngram_scores, packing, pieces, quality, records, resampling, url_filter
from skydesk.llm.storage import table
from skydesk.sources.sinks import new_work_dir


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int):
    """Deals rows into fixed folds by document."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def near_duplicate_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_text.near_duplicates(table(spark, base_dir, "documents"), shingle_words=2)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of each document; a quarter of the documents is held out from learning."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", "lang", (_remainder(4) == 2).alias("held_out"))
    profiles = language.learn_profiles(documents.where("not held_out"))
    return language.identify(documents.drop("lang"), profiles).drop("text")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; labels of a third of the documents are held out from learning."""
    documents = table(spark, base_dir, "documents").select("doc_id", "text", (_remainder(3) == 1).alias("held_out"))
    labels = table(spark, base_dir, "labels").where(_remainder(3) != 1)
    return quality.scored(documents, quality.learn(documents, labels)).drop("text")


def token_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and sum up each record."""
    path = new_work_dir(spark, "llm/token_records")
    index = records.write_records(table(spark, base_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end=2)
    back = records.read_records(index, path)
    return back.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    packed = packing.pack(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end=1)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more, whatever their labels."""
    return near_vectors.near_duplicates(table(spark, base_dir, "embeddings"))


def varied_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode each document with a tenth of the merges skipped, decode it, and tell whether the text came back."""
    model = tokenizer_file("piece_bpe_32k.model")
    back = pieces.decode(pieces.encode(table(spark, base_dir, "documents"), model, dropout=0.1, seed=1), model)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return back.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), same.alias("lossless"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stupid-backoff score of each document under counts of the whole corpus."""
    return ngram_scores.scores(table(spark, base_dir, "documents"))


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of each document, and how alike it is to that of its edited text and of the next document."""
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fingerprints.fingerprints(table(spark, base_dir, "documents"), parts)


def aligned_tokenizers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up on each document."""
    return alignment.align_tokenizers(table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A twentieth of the documents, drawn by how much their words are those of the benchmark."""
    return resampling.resample(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


#: Hosts, with the beginning of a path, that are blocked or allowed whatever the URL looks like.
URL_RULES = {"net/": url_filter.BLOCK, "example.net/en/": url_filter.ALLOW, "example.com/de/": url_filter.BLOCK, "org/fr/": url_filter.ALLOW}


def filtered_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which pages to keep, by their URLs."""
    return url_filter.filter_urls(table(spark, base_dir, "pages"), URL_RULES)
