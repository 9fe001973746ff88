from __future__ import annotations

from pyspark.sql import functions as F

from skydesk.llm import language
from skydesk.llm.storage import table


def test_held_out_accuracy_and_odd_rows(spark, data_dir):
    documents = table(spark, f"{data_dir}/sf0.01", "documents").select("doc_id", "text", "lang")
    odd = [(-1, None, "en"), (-2, "12 !!", None), (-3, "", "de"), (-4, "the and of " * 50_000, None)]
    documents = documents.union(spark.createDataFrame(odd, "doc_id long, text string, lang string")).withColumns({"score": F.lit("own"), "guess": F.lit("kept")})
    profiles = language.learn_profiles(documents.where("doc_id % 2 = 0"))
    found = language.identify(documents, profiles)
    assert found.columns == ["doc_id", "text", "lang", "guess", "lang_pred", "score"]
    rows = {r.doc_id: r for r in found.collect()}
    assert {r.guess for r in rows.values()} == {"kept"}
    held_out = [r for r in rows.values() if r.doc_id > 0 and r.doc_id % 2]
    assert sum(r.lang == r.lang_pred for r in held_out) > 0.97 * len(held_out)
    assert [(rows[i].lang_pred, rows[i].score) for i in (-1, -2, -3)] == [("und", 0.0)] * 3 and rows[-4].lang_pred == "en"
    nothing = language.learn_profiles(documents.limit(0))
    assert nothing.nearest("text") == ("und", 0.0)


def test_grams_are_ranked():
    grams, counts = language.ranked_grams("Aa 1 b", 3)
    assert counts.tolist() == [2, 1, 1] and grams[0] == ord("a")


def test_copies_count_as_one_text(spark):
    rows = [("aaa", "x")] * 5 + [("bbb", "x")] * 5
    profiles = language.learn_profiles(spark.createDataFrame(rows, "text string, lang string"), sample=2)
    assert {ord("a"), ord("b")} <= set(profiles.grams.tolist())
