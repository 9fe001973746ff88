from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_near_duplicates_are_dropped_by_row(spark, scratch):
    """Made-up texts: repeated rows, copies without an id, and an id with two texts."""
    same, other = "one two three four five six seven", "a text that is like no other one here"
    rows = [(None, same), (3, same), (1, same), (1, same), (1, same), (2, same), (2, other), (None, "alone without any id at all")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, same), (2, other), rows[-1]], key=str)


def test_languages_are_learned_from_all_documents(spark, scratch):
    """Documents without a language stay if they have letters, or if others teach their language."""
    schema, english = "doc_id long, text string, lang string", "the cat and the dog sat on the mat"
    docs = spark.createDataFrame([(1, english, None), (2, "12 !!", None), (3, None, None)], schema)
    taught = docs.union(spark.createDataFrame([(4, english, "en")], schema))
    for name, documents in (("none", docs), ("some", taught)):
        documents.write.parquet(f"{scratch}/{name}/documents.parquet")
        kept = corpus_pipeline.keep_known_languages(spark, docs, f"{scratch}/{name}")
        assert [r.doc_id for r in kept.collect()] == [1]


def test_stages_keep_every_column(spark, data_dir):
    """Columns named like those that the operators add come through unchanged, also from empty tables."""
    base = f"{data_dir}/sf0.001"
    names = ["score", "predicted", "lang_pred", "guess", "row_number", "document", "found"]
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, base)
        assert kept.columns == docs.columns and kept.count() > 100
        assert kept.exceptAll(docs).isEmpty()
        assert stage(spark, docs.limit(0), base).isEmpty()
