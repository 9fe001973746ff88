from __future__ import annotations

import fixture
from pyspark.sql import functions as F

from skydesk.operators import issuing as ops
from skydesk.operators import reports, status


def _after_issuing(spark):
    t = fixture.tables(spark)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    return t, ops.current_tickets(t.tickets, new)


def test_pending_after_issuing(spark):
    t, tickets = _after_issuing(spark)
    pending = {r.reservation_id for r in reports.pending_reservations(t.reservations, tickets).collect()}
    assert pending == {11, 14}


def test_idle_staff_and_empty_flights_have_zero_rows(spark):
    t, tickets = _after_issuing(spark)
    activity = {r.staff_id: r.n_tickets for r in reports.staff_activity(t.staff, tickets).collect()}
    assert activity[5] == 0 and activity[7] == 0
    assert sum(activity.values()) == 12
    summary = {r.flight_id: (r.n_reservations, r.n_ticketed, r.n_pending)
               for r in reports.flight_summary(t.flights, t.reservations, tickets).collect()}
    assert summary[6] == (0, 0, 0) and summary[7] == (0, 0, 0)
    assert sum(v[2] for v in summary.values()) == 2


def test_itinerary_and_manifest(spark):
    t, tickets = _after_issuing(spark)
    ids = t.passengers.select("passenger_id")
    itinerary = reports.passenger_itinerary(ids, t.reservations, t.flights, tickets)
    assert itinerary.where(F.col("passenger_id") == 7).count() == 0
    assert itinerary.count() == 14
    assert itinerary.where(F.col("ticket_no").isNull()).count() == 2
    manifest = reports.flight_manifest(t.flights.select("flight_id"), t.reservations, tickets, t.passengers)
    assert manifest.count() == 12


def test_ticket_details_drop_unknown_references(spark):
    base = fixture.rows()
    t = fixture.tables(spark, {"tickets": base["tickets"] + [("TK99", 99, 1, fixture.ts("2024-01-10 10:00:00"), None)]})
    details = reports.ticket_details(t.tickets, t.reservations, t.passengers, t.flights, t.staff)
    assert details.count() == 7


def test_status_derived_from_tickets(spark):
    t, tickets = _after_issuing(spark)
    synced = {r.reservation_id: r.status for r in status.sync_reservation_status(t.reservations, tickets).collect()}
    assert synced[11] == synced[14] == "RESERVED"
    assert synced[8] == "TICKETED"
    mismatches = {r.reservation_id for r in status.status_mismatches(t.reservations, tickets).collect()}
    assert mismatches == {8, 9, 10, 12, 13}


def test_top_flights_rank_ties_by_id(spark):
    t, _ = _after_issuing(spark)
    top = reports.top_flights_by_reservations(t.flights, t.reservations, n=10).collect()
    assert [r.rank for r in top] == list(range(1, 8))
    assert [(r.flight_id, r.n_reservations) for r in top][:5] == [(1, 3), (2, 3), (3, 3), (4, 3), (5, 2)]
    assert top[-1].n_reservations == 0


def test_reissued_tickets(spark):
    base = fixture.rows()
    ts = fixture.ts
    extra = [
        ("TK2R", 2, 3, ts("2024-01-10 16:00:00"), None),  # reissue of TK2, six hours later
        ("TK2R", 2, 3, ts("2024-01-10 16:00:00"), None),  # repeated row counts once
        ("TK12R", 12, 3, ts("2024-01-11 09:00:00"), None),  # reissue whose original is missing
        ("TK3X", 3, 3, ts("2024-01-11 09:00:00"), None),  # neither form
    ]
    t = fixture.tables(spark, {"tickets": base["tickets"] + extra})
    got = {r.reservation_id: (r.original_ticket_no, r.reissue_ticket_no, r.hours_to_reissue)
           for r in reports.reissued_tickets(t.tickets).collect()}
    assert got == {2: ("TK2", "TK2R", 6.0), 12: (None, "TK12R", None)}
