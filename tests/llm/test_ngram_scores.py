from __future__ import annotations

import re
from collections import Counter
from math import log

import pytest

from skydesk.llm import ngram_scores
from skydesk.llm.ngram_scores import scores, scores_under
from skydesk.llm.storage import table


def brute(rows):
    texts = {}
    for i, text in rows:
        low = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        texts.setdefault(i, []).append(re.findall(r"[^\x20\x09-\x0D]+", low))
    every = [words for some in texts.values() for words in some]
    one, two = Counter(w for words in every for w in words), Counter(p for words in every for p in zip(words, words[1:]))
    total, out = sum(one.values()), {}
    for i, some in texts.items():
        score = 0.0
        for words in some:
            for before, word in zip([None, *words], words):
                score += log(one[word] / total) if before is None else log(two[before, word] / one[before])
        out[i] = (sum(map(len, some)), score)
    return out


@pytest.mark.parametrize("common", [ngram_scores.COMMON, 20])
def test_matches_brute_force(spark, data_dir, monkeypatch, common):
    monkeypatch.setattr(ngram_scores, "COMMON", common)
    documents = table(spark, f"{data_dir}/odd", "documents").select("doc_id", "text")
    extra = [(None, "a b"), (None, "a b a"), (-5, None), (-6, " "), (-7, "b"), (-7, "B c")]
    documents = documents.union(spark.createDataFrame(extra, "doc_id long, text string"))
    expected = brute([tuple(r) for r in documents.collect()])
    found = {r.doc_id: (r.n_words, r.log_score) for r in scores(documents).collect()}
    assert found.keys() == expected.keys()
    for i, (n, score) in expected.items():
        assert found[i] == (n, pytest.approx(score, rel=1e-9, abs=1e-9))


def test_empty_table(spark):
    assert scores(spark.createDataFrame([], "doc_id long, text string, count int")).collect() == []


def test_pairs_that_occur_once_count(spark):
    found = scores(spark.createDataFrame([(1, "a b"), (2, "a c"), (3, "a c")], "doc_id long, text string")).collect()
    expected = {1: log(3 / 6) + log(1 / 3), 2: log(3 / 6) + log(2 / 3), 3: log(3 / 6) + log(2 / 3)}
    assert {r.doc_id: r.log_score for r in found} == pytest.approx(expected)


@pytest.mark.parametrize("common", [ngram_scores.COMMON, 20])
def test_other_texts_back_off(spark, data_dir, monkeypatch, common):
    """Texts that the corpus lacks, with words and pairs that it lacks, against plain Python."""
    monkeypatch.setattr(ngram_scores, "COMMON", common)
    corpus = table(spark, f"{data_dir}/sf0.001", "documents").select("doc_id", "text")
    counted = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), r.text or "")) for r in corpus.collect()]
    one, two = Counter(w for x in counted for w in x), Counter(p for x in counted for p in zip(x, x[1:]))
    total = sum(one.values())
    texts = {1: counted[0][::-1], 2: ["neverseen", *counted[1][:5], "neverseen", "alone"], 3: [], 4: counted[2], 5: counted[3][:1]}
    rows = [(i, " ".join(x), "x") for i, x in texts.items()] + [(6, None, "x")]
    found = {r.doc_id: r for r in scores_under(spark.createDataFrame(rows, "doc_id long, text string, word string"), corpus).collect()}
    assert found.keys() == {*texts, 6} and found[6].n_words == found[6].log_score == 0
    for i, some in texts.items():
        score, back = 0.0, 0
        for before, word in zip([None, *some], some):
            if before is not None and two[before, word]:
                score += log(two[before, word] / one[before])
            else:
                score += log((one[word] or 0.5) / total) + (log(0.4) if before is not None else 0)
                back += before is not None
        assert (found[i].n_words, found[i].n_backed_off) == (len(some), back)
        assert found[i].log_score == pytest.approx(score, rel=1e-9, abs=1e-9)


def test_same_scores_for_the_corpus_itself(spark, data_dir):
    corpus = table(spark, f"{data_dir}/odd", "documents")
    some, others = scores(corpus).collect(), scores_under(corpus, corpus).collect()
    assert {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in some} == {r.doc_id: (r.n_words, round(r.log_score, 6)) for r in others}
    assert sum(r.n_backed_off for r in others) == 0
    empty = corpus.limit(0)
    assert scores_under(empty, corpus).collect() == [] and scores_under(corpus, empty).count() == len(others)
