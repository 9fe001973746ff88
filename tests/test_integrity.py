from __future__ import annotations

import fixture
import pytest
from pyspark.sql import functions as F

from skydesk.operators import integrity
from skydesk.plans import runs
from skydesk.sources.schemas import TABLE_SCHEMAS
from skydesk.sources.tables import SchemaMismatch, conform, read_table


def test_planted_faults_are_found(spark):
    base = fixture.rows()
    dirty = base["reservations"] + [
        (1, 1, 1, fixture.ts("2024-01-10 09:00:00"), "TICKETED"),  # repeated key
        (20, 77, 1, fixture.ts("2024-01-10 09:00:00"), "X"),  # orphan passenger, invalid status
        (21, None, 1, fixture.ts("2024-01-10 09:00:00"), None),  # null passenger and status
    ]
    t = fixture.tables(spark, {"reservations": dirty})
    dups = integrity.check_unique(t.reservations, ["reservation_id"]).collect()
    assert [(r.reservation_id, r.n_rows) for r in dups] == [(1, 2)]
    orphans = integrity.check_references(t.reservations, t.passengers, "passenger_id").collect()
    assert [r.reservation_id for r in orphans] == [20]
    broken = {(r.reservation_id, r.rule) for r in
              integrity.check_rules(t.reservations, integrity.reservation_rules()).collect()}
    assert broken == {(20, "status_valid"), (21, "passenger_required"), (21, "status_required")}


def test_clean_tables_pass(spark):
    t = fixture.tables(spark)
    assert integrity.check_unique(t.staff, ["staff_id"]).count() == 0
    assert integrity.check_references(t.tickets, t.staff, "staff_id").count() == 0
    assert integrity.check_rules(t.tickets, integrity.ticket_rules()).count() == 0


def test_null_keys_group_together(spark):
    df = spark.createDataFrame([(None,), (None,), (1,)], "k bigint")
    got = integrity.check_unique(df, ["k"]).collect()
    assert [(r.k, r.n_rows) for r in got] == [(None, 2)]


def test_audit_counts_every_check(spark):
    t = fixture.tables(spark)
    audit = {(r.table_name, r.check_name): r.n_violations for r in integrity.integrity_audit(t.as_dict()).collect()}
    assert audit[("ticket_requests", "unique:request_id")] == 3
    assert audit[("ticket_requests", "not_null:reservation_id")] == 1
    assert audit[("ticket_requests", "refers:staff_id")] == 2
    assert audit[("ticket_requests", "refers:reservation_id")] == 2
    assert ("tickets", "not_null:request_id") not in audit
    assert audit[("reservations", "valid:status")] == 0
    assert len(audit) == 34


def test_row_counts_flag_small_tables(spark):
    t = fixture.tables(spark)
    tables = t.as_dict()
    tables["staff"] = tables["staff"].limit(3)
    got = {r.table_name: (r.n_rows, r.meets_minimum) for r in integrity.table_row_counts(tables).collect()}
    assert got["staff"] == (3, False)
    assert got["reservations"] == (14, True)


def test_conform_rejects_missing_and_unreadable_columns(spark):
    df = spark.createDataFrame([(1, "x")], "staff_id bigint, staff_nm string")
    with pytest.raises(SchemaMismatch, match="missing column staff_name"):
        conform(df, TABLE_SCHEMAS["staff"], "staff")
    df = spark.createDataFrame([("1", "x")], "staff_id string, staff_name string")
    with pytest.raises(SchemaMismatch, match="staff_id is string"):
        conform(df, TABLE_SCHEMAS["staff"], "staff")
    widened = conform(spark.createDataFrame([(1, "x")], "staff_id int, staff_name string"),
                      TABLE_SCHEMAS["staff"])
    assert widened.schema == TABLE_SCHEMAS["staff"]


def test_ingest_writes_typed_copies(spark, scratch):
    fixture.write(spark, f"{scratch}/in")
    report = {r.table_name: (r.n_rows, r.n_distinct_rows)
              for r in runs.table_ingest_job(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    assert report["ticket_requests"] == (16, 15)
    assert report["staff"] == (7, 7)
    copy = spark.read.parquet(f"{scratch}/out/reservations.parquet")
    assert copy.schema == TABLE_SCHEMAS["reservations"] and copy.count() == 14


def test_ingest_fails_on_missing_column(spark, scratch):
    fixture.write(spark, f"{scratch}/in")
    bad = spark.createDataFrame([(1,)], "staff_id bigint")
    bad.write.mode("overwrite").parquet(f"{scratch}/in/staff.parquet")
    with pytest.raises(SchemaMismatch):
        runs.table_ingest_job(spark, f"{scratch}/in", f"{scratch}/out")


@pytest.mark.parametrize("part", ["staff_id bigint", "staff_id bigint, staff_name int"])
def test_loading_fails_if_one_part_file_differs(spark, scratch, part):
    fixture.write(spark, f"{scratch}/in")
    bad = spark.createDataFrame([(1, 2)[: part.count(",") + 1]], part)
    assert read_table(spark, f"{scratch}/in", "staff").count() == 7
    bad.write.mode("append").parquet(f"{scratch}/in/staff.parquet")
    with pytest.raises(SchemaMismatch, match="part-"):
        read_table(spark, f"{scratch}/in", "staff")
    with pytest.raises(SchemaMismatch):
        runs.table_ingest_job(spark, f"{scratch}/in", f"{scratch}/out")


def test_request_rules(spark):
    t = fixture.tables(spark)
    got = integrity.check_rules(t.ticket_requests, integrity.request_rules())
    assert {(r.request_id, r.rule) for r in got.collect()} == {(11, "reservation_id_required")}
    assert got.where(F.col("rule") == "received_after_request").count() == 0
