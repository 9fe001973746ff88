from __future__ import annotations

import fixture
from pyspark.sql import functions as F

from skydesk.operators import issuing as ops
from skydesk.plans import runs
from skydesk.sources import sinks


def test_retry_replaces_only_its_own_batch(spark, scratch):
    t = fixture.tables(spark)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    path = f"{scratch}/tickets"
    sinks.write_ticket_batch(t.tickets, path, 0)
    sinks.write_ticket_batch(new, path, 1)
    sinks.write_ticket_batch(new, path, 1)
    assert sinks.list_batch_ids(spark, path) == [0, 1]
    assert sinks.read_ticket_batches(spark, path).count() == 12
    assert sinks.read_ticket_batches(spark, path, before=1).count() == 7
    assert sinks.read_ticket_batches(spark, f"{scratch}/none").count() == 0


def test_merge_inserts_only_unticketed_reservations(spark, scratch):
    t = fixture.tables(spark)
    table = f"{scratch}/table"
    t.tickets.write.parquet(table)
    for _ in range(3):
        stored = spark.read.parquet(table)
        new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, stored)
        sinks.merge_new_tickets(spark, table, new)
    merged = spark.read.parquet(table)
    assert merged.count() == 12
    assert merged.select("reservation_id").distinct().count() == 12
    # a ticket for an already ticketed reservation is never inserted
    dup = t.tickets.where(F.col("reservation_id") == 1).withColumn("ticket_no", F.lit("TK1R"))
    sinks.merge_new_tickets(spark, table, dup)
    assert spark.read.parquet(table).count() == 12


def test_issuing_run_rerun_replaces_its_output(spark, scratch):
    t = fixture.tables(spark)
    first = sorted(runs.ticket_issuing_run_job(t, scratch).collect())
    again = sorted(runs.ticket_issuing_run_job(t, scratch).collect())
    assert first == again and len(first) == 5
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() == 9
    refreshed = spark.read.parquet(f"{scratch}/reservations")
    assert refreshed.where(F.col("status") == "TICKETED").count() == 12


def test_report_tables_are_written_and_registered(spark, scratch):
    t = fixture.tables(spark)
    counts = {r.report_name: r.n_rows for r in runs.report_tables_refresh_job(t, scratch).collect()}
    assert counts == {"ticket_details": 7, "pending_reservations": 7, "staff_activity": 7, "flight_summary": 7}
    assert spark.sql("SELECT count(*) AS n FROM flight_summary").first().n == 7
