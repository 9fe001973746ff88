from __future__ import annotations

import fixture
from pyspark.sql import functions as F

from skydesk.operators import issuing as ops


def _outcomes(df):
    return {r.request_id: r.outcome for r in df.collect()}


def test_every_outcome_on_hand_fixture(spark):
    t = fixture.tables(spark)
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    assert _outcomes(resolved) == fixture.EXPECTED_OUTCOMES
    assert resolved.count() == 14  # repeats and resubmissions collapse to one request


def test_validation_keeps_eligible_before_settling(spark):
    t = fixture.tables(spark)
    validated = _outcomes(ops.validate_requests(t.ticket_requests, t.staff, t.reservations, t.tickets))
    assert validated[1] == validated[2] == "ELIGIBLE"
    assert validated[13] == validated[14] == "ELIGIBLE"
    assert validated[5] == "ALREADY_TICKETED"


def test_new_tickets(spark):
    t = fixture.tables(spark)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    got = {(r.ticket_no, r.reservation_id, r.staff_id, r.request_id) for r in new.collect()}
    assert got == {
        ("TK8", 8, 2, 1),
        ("TK9", 9, 3, 3),
        ("TK10", 10, 4, 8),
        ("TK12", 12, 2, 10),
        ("TK13", 13, 6, 14),
    }
    issued_at = {
        r.reservation_id: r.us for r in new.select("reservation_id", F.unix_micros("issued_at").alias("us")).collect()
    }
    assert issued_at[12] == int(fixture.ts("2024-01-10 09:00:00").timestamp() * 1_000_000)


def test_replay_issues_nothing(spark):
    t = fixture.tables(spark)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    after = ops.current_tickets(t.tickets, new)
    again = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, after)
    assert again.count() == 0
    assert after.count() == 12


def test_rejected_plus_issued_is_all_requests(spark):
    t = fixture.tables(spark)
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    rejected = ops.rejected_requests(resolved)
    issued = resolved.where(F.col("outcome") == ops.ISSUED)
    assert rejected.count() + issued.count() == resolved.count()
    assert rejected.where(F.col("outcome") == ops.ISSUED).count() == 0


def test_competing_groups_report_ties(spark):
    t = fixture.tables(spark)
    groups = ops.competing_request_groups(
        ops.validate_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    )
    got = {r.reservation_id: (r.n_eligible, r.winner_request_id, r.tied_at_first) for r in groups.collect()}
    assert got == {8: (2, 1, False), 9: (2, 3, True), 13: (2, 14, False)}


def test_outcome_counts_include_zeros(spark):
    t = fixture.tables(spark)
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    counts = {r.outcome: r.n_requests for r in ops.count_by_outcome(resolved).collect()}
    assert counts == {
        "ISSUED": 5,
        "ALREADY_TICKETED": 4,
        "INVALID_REQUEST": 1,
        "UNKNOWN_STAFF": 2,
        "NO_RESERVATION": 1,
        "NOT_YET_RESERVED": 1,
    }
    empty = resolved.where(F.lit(False))
    assert {r.n_requests for r in ops.count_by_outcome(empty).collect()} == {0}


def test_repeated_reservation_and_ticket_rows_change_nothing(spark):
    base = fixture.rows()
    t = fixture.tables(
        spark,
        {
            "reservations": base["reservations"] + base["reservations"][7:10],
            "tickets": base["tickets"] + base["tickets"][:2],
        },
    )
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    assert _outcomes(resolved) == fixture.EXPECTED_OUTCOMES


def test_result_independent_of_row_order_and_partitioning(spark):
    t = fixture.tables(spark)
    shuffled = t.ticket_requests.repartition(7).orderBy(F.rand(3))
    a = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    b = ops.issue_tickets(shuffled, t.staff, t.reservations.repartition(5), t.tickets.repartition(3))
    assert sorted(a.collect()) == sorted(b.collect())


def test_empty_request_batch(spark):
    t = fixture.tables(spark)
    empty = t.ticket_requests.where(F.lit(False))
    assert ops.issue_tickets(empty, t.staff, t.reservations, t.tickets).count() == 0
    assert ops.resolve_competing_requests(empty, t.staff, t.reservations, t.tickets).count() == 0


def test_one_ticket_per_reservation_on_real_tables(spark, data_dir):
    from skydesk.sources.tables import load_tables

    t = load_tables(spark, f"{data_dir}/sf0.01")
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    issued = resolved.where(F.col("outcome") == ops.ISSUED)
    assert issued.count() == issued.select("reservation_id").distinct().count()
    # every new ticket names an existing, previously made reservation
    new = ops.tickets_from_issued(resolved)
    res = t.reservations.select("reservation_id", "reserved_at").distinct()
    joined = new.join(res, "reservation_id")
    assert joined.count() == new.count()
    assert joined.where(F.col("reserved_at") > F.col("issued_at")).count() == 0
    # one row per distinct request
    assert resolved.count() == ops.dedup_requests(t.ticket_requests).count()
