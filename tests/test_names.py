from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from skydesk.functions.names import name_form_value
from skydesk.operators import integrity, names

letters = st.text(
    alphabet=st.sampled_from(list("abcdefghijklmnopqrstuvwxyzéèüñçšåøßÉÜÑ明云Лена")), min_size=1, max_size=12
)


@given(st.lists(letters, min_size=1, max_size=4), st.integers(1, 3), st.booleans())
@settings(max_examples=200, deadline=None)
def test_form_ignores_case_spacing_and_composition(words, gap, decompose):
    plain = " ".join(words)
    typed = (" " * gap) + (" " * gap).join(w.upper() for w in words) + "\t"
    if decompose:
        typed = unicodedata.normalize("NFD", typed)
    assert name_form_value(typed) == name_form_value(plain)


def test_form_details():
    assert name_form_value(None) is None
    assert name_form_value("  Straße  Ölm ") == "strasse ölm"
    assert name_form_value("Ле́на") == name_form_value("ЛЕ́НА")


# The names below are made up for the test.
ROWS = [
    (1, "José  Núñez"),
    (2, " JOSÉ NÚÑEZ"),
    (3, unicodedata.normalize("NFD", "josé núñez")),
    (4, "Ana Lee"),
    (5, None),
    (6, "明云  星明"),
    (7, "明云 星明"),
]


def test_duplicate_names_and_lookup(spark):
    df = spark.createDataFrame(ROWS, "passenger_id bigint, passenger_name string")
    dups = {r.name_form: (r.n_passengers, r.min_passenger_id, r.max_passenger_id)
            for r in names.duplicate_passenger_names(df).collect()}
    assert dups == {"josé núñez": (3, 1, 3), "明云 星明": (2, 6, 7)}
    queries = spark.createDataFrame([("jose nunez",), ("JOSÉ núñez",), (None,), ("ana  LEE",)], "query string")
    hits = {(r.query, r.passenger_id) for r in names.passenger_name_lookup(queries, df).collect()}
    assert hits == {("JOSÉ núñez", 1), ("JOSÉ núñez", 2), ("JOSÉ núñez", 3), ("ana  LEE", 4)}


def test_name_rules(spark):
    df = spark.createDataFrame(ROWS, "passenger_id bigint, passenger_name string")
    got = {(r.passenger_id, r.rule) for r in integrity.passenger_rule_violations(df).collect()}
    assert got == {
        (1, "name_single_spaced"),
        (2, "name_trimmed"),
        (3, "name_nfc"),
        (5, "name_required"),
        (6, "name_single_spaced"),
    }


def _brute_force_rules(name):
    if name is None:
        return {"name_required"}
    broken = set()
    if name != name.strip():
        broken.add("name_trimmed")
    if any(a.isspace() and b.isspace() for a, b in zip(name, name[1:])):
        broken.add("name_single_spaced")
    if unicodedata.normalize("NFC", name) != name:
        broken.add("name_nfc")
    return broken


def test_name_jobs_match_brute_force_on_odd_tables(spark, data_dir):
    from collections import Counter, defaultdict

    import pyarrow.parquet as pq

    from skydesk.plans import reports as jobs

    base = f"{data_dir}/odd"
    rows = pq.read_table(f"{base}/passengers.parquet").to_pylist()

    by_form = defaultdict(set)
    for r in rows:
        if r["passenger_name"] is not None:
            by_form[name_form_value(r["passenger_name"])].add(r["passenger_id"])
    expected = {f: (len(ids), min(ids), max(ids)) for f, ids in by_form.items() if len(ids) >= 2}
    got = {r.name_form: (r.n_passengers, r.min_passenger_id, r.max_passenger_id)
           for r in jobs.duplicate_passenger_names(spark, base).collect()}
    assert got == expected

    expected_rules = Counter(
        (r["passenger_id"], rule) for r in rows for rule in _brute_force_rules(r["passenger_name"])
    )
    got_rules = Counter((r.passenger_id, r.rule) for r in jobs.passenger_rule_violations(spark, base).collect())
    assert got_rules == expected_rules
