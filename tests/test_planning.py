"""Seats, desks, histories, clashes and clean tables on small made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import fixture
import pytest
from fixture import ts
from pyspark.sql import functions as F

from skydesk.functions.time import MICROS_PER_HOUR
from skydesk.operators import history, publishing
from skydesk.operators import issuing as ops
from skydesk.operators.timelines import close_pairs, latest_before, rank_in_time
from skydesk.plans import planning
from skydesk.sources.schemas import DESK_POSTINGS, FLIGHT_SEATS, TICKETS
from skydesk.sources.sinks import SMALL_TASKS, read_ticket_batches

NOON = ts("2024-02-01 12:00:00")


def minutes(n):
    return NOON + dt.timedelta(minutes=n)


def test_ranks_run_on_over_blocks(spark):
    """One key holds most rows; places agree with a plain sort, ties included."""
    dice = random.Random(5)
    rows = [(dice.choice([1, 1, 1, 1, 2, 3]), minutes(dice.randrange(-300, 300)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k long, at timestamp, i long").repartition(5)
    expected, seen = {}, Counter()
    for k, _, i in sorted(rows):
        seen[k] += 1
        expected[i] = seen[k]
    for micros in (MICROS_PER_HOUR, 7_000_000, 10**15):
        found = rank_in_time(df, "k", "at", ["i"], micros=micros).collect()
        assert {r.i: r["rank"] for r in found} == expected


def test_ranks_sort_the_rows_once(spark):
    """Joined in the order of their places: one sort of the rows, two for the counts per block."""
    df = spark.createDataFrame([(1, NOON, 1)], "k long, at timestamp, i long")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        for name, value in zip(kept, ("-1", "false")):
            spark.conf.set(name, value)
        plan = rank_in_time(df, "k", "at", ["i"])._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert plan.count("Sort [") == 3


def test_history_is_written_in_small_tasks(spark, scratch, monkeypatch):
    """Smaller sizes of the session's own stay, and all are set back."""
    files, shuffled = SMALL_TASKS
    seen = []
    written = planning._written
    monkeypatch.setattr(planning, "_written", lambda df, path: seen.append((spark.conf.get(files), spark.conf.get(shuffled))) or written(df, path))
    before = spark.conf.get(files), spark.conf.get(shuffled)
    try:
        spark.conf.set(shuffled, "300k")
        planning.reservation_history_job(fixture.tables(spark), scratch)
        assert seen == [("32m", "300k")] * 2
        assert (spark.conf.get(files), spark.conf.get(shuffled)) == (before[0], "300k")
    finally:
        spark.conf.set(shuffled, before[1])


def test_as_of_join_agrees_with_a_search(spark):
    dice = random.Random(3)
    changes = [(dice.choice([None, 1, 1, 1, 2]), dice.choice([None, minutes(60 * dice.randrange(200))]), i, dice.choice([None, f"d{i}"])) for i in range(120)]
    facts = [(dice.choice([None, 1, 1, 2, 3]), dice.choice([None, minutes(30 * dice.randrange(-9, 450))]), i) for i in range(300)]
    found = latest_before(
        spark.createDataFrame(facts, "k long, at timestamp, i long"), spark.createDataFrame(changes, "k long, since timestamp, n long, desk string"),
        "k", "at", "since", "n", ["desk"],
    )
    expected = []
    for k, at, i in facts:
        held = [(since, n, desk) for key, since, n, desk in changes if None not in (k, at, since) and key == k and since <= at]
        expected.append((i, max(held, key=lambda c: c[:2])[2] if held else None))
    assert sorted(((r.i, r.desk) for r in found.collect())) == sorted(expected)


def test_pairs_closer_than_the_gap(spark):
    """Exactly the gap apart is not close; rows of one instant are ordered by their number."""
    rows = [(1, minutes(m), i) for i, m in enumerate([0, 0, 119, 120, 240, 1000])] + [(2, minutes(1), 9)]
    df = spark.createDataFrame(rows, "k long, at timestamp, i long")
    found = close_pairs(df, "k", "at", "i", 2 * MICROS_PER_HOUR).select("first.i", F.col("second.i").alias("j")).collect()
    assert sorted(map(tuple, found)) == [(0, 1), (0, 2), (1, 2), (2, 3)]


def test_seats_go_by_time_and_a_replay_issues_nothing(spark, scratch):
    """The feed claims seats for reservations 8, 9, 10, 12 and 13 on flights 3, 4, 5, 2 and 3."""
    t = fixture.tables(spark)
    # Flight 3 has one seat beside that of ticketed reservation 3, flight 4 none left, flight 5 is not listed.
    seats = spark.createDataFrame([(3, 2), (4, 1), (2, None), (1, -5)], FLIGHT_SEATS)
    rows = planning.seat_limited_issuing_job(t, seats, f"{scratch}/first").collect()
    assert {r.reservation_id: (r.flight_id, r.seat_rank, r.decision, r.ticket_no) for r in rows} == {
        8: (3, 1, "ISSUED", "TK8"),
        13: (3, 2, "WAITLISTED", None),
        9: (4, 1, "WAITLISTED", None),
        10: (5, 1, "WAITLISTED", None),
        12: (2, 1, "WAITLISTED", None),
    }
    assert spark.read.parquet(f"{scratch}/first/waiting_list").count() == 4
    issued = read_ticket_batches(spark, f"{scratch}/first/tickets")
    assert [r.ticket_no for r in issued.collect()] == ["TK8"]
    later = fixture.tables(spark, {"tickets": [*fixture.rows()["tickets"], *map(tuple, issued.collect())]})
    again = planning.seat_limited_issuing_job(later, seats, f"{scratch}/second")
    assert {r.decision for r in again.collect()} == {"WAITLISTED"} and again.count() == 4


def test_desk_load_counts_every_timed_request(spark, scratch):
    fixture.write(spark, scratch)
    postings = [
        (1, 2, " c01", ts("2024-01-11 09:00:00")), (2, 3, "C01 ", ts("2024-01-01 00:00:00")),
        (3, 3, "B2", ts("2024-01-11 09:05:00")), (4, 3, "C01", ts("2024-01-11 09:05:00")), (5, 4, None, ts("2024-01-01 00:00:00")),
    ]
    spark.createDataFrame(postings, DESK_POSTINGS).write.parquet(f"{scratch}/desk_postings.parquet")
    rows = {(r.desk, r.hour_start.hour, r.hour_start.day): (r.n_requests, r.n_staff) for r in planning.desk_load_by_hour(spark, scratch).collect()}
    assert sum(n for n, _ in rows.values()) == 14
    assert rows["C01", 9, 11] == (2, 2) and rows["C01", 10, 11] == (2, 2)
    assert rows[None, 12, 11] == (2, 2) and {desk for desk, *_ in rows} == {"C01", None}


def test_history_orders_events_of_one_instant(spark, scratch):
    at = ts("2024-01-10 09:00:00")
    t = fixture.tables(spark, {"tickets": [("TK12", 12, 1, at, None), ("TK77", 77, 1, at, None)] * 2, "flights": [(2, "FL2", at)]})
    rows = planning.reservation_history_job(t, scratch).orderBy("reservation_id", "seq").collect()
    events = defaultdict(list)
    for r in rows:
        events[r.reservation_id].append((r.seq, r.event, r.request_id, r.outcome))
    assert events[12] == [(1, "RESERVED", None, None), (2, "REQUESTED", 10, "ALREADY_TICKETED"), (3, "TICKETED", None, None), (4, "DEPARTED", None, None)]
    assert [e[1:] for e in events[9]] == [("RESERVED", None, None), ("REQUESTED", 3, "ISSUED"), ("REQUESTED", 4, "ALREADY_TICKETED")]
    assert set(events) == set(range(1, 15))


def test_open_reservations_balance(spark):
    """Reservations that are ticketed, ticketed after departure, lapsed, ticketed before they were made, and never closed."""
    day = {n: ts(f"2024-03-0{n} 10:00:00") for n in range(1, 8)}
    reservations = [(1, 1, 1, day[1], ""), (2, 1, 2, day[1], ""), (3, 1, 2, day[2], ""), (4, 1, 1, day[3], ""), (5, 1, 99, day[3], "")]
    t = fixture.tables(spark, {
        "reservations": reservations + reservations[:2],
        "flights": [(1, "F1", day[7]), (2, "F2", day[4])],
        "tickets": [("TK1", 1, 1, day[2], None), ("TK1R", 1, 1, day[6], None), ("TK2", 2, 1, day[5], None), ("TK4", 4, 1, day[1], None)],
    })
    rows = history.open_reservations_by_day(t.reservations, t.flights, t.tickets).orderBy("day").collect()
    assert [(r.day.day, *r[1:]) for r in rows] == [(1, 2, 0, 0, 2), (2, 1, 1, 0, 2), (3, 2, 1, 0, 3), (4, 0, 0, 2, 1)]


def test_clean_tables_keep_or_quarantine_each_row(spark, scratch):
    at = ts("2024-01-10 10:00:00")
    reservations = fixture.rows()["reservations"] + [(20, None, 1, at, "x"), (21, 999, 999, at, "x"), (22, 1, 999, at, "x")]
    tickets = fixture.rows()["tickets"] + [
        ("TK1R", 1, 1, at, None), ("TK0", 2, 1, at, None), ("TK8", 8, 999, at, None), ("TK8R", 8, 1, at + dt.timedelta(1), None),
        ("TK20", 20, 999, at, None), ("TK50", 50, 1, at, None),
    ]
    t = fixture.tables(spark, {"reservations": reservations * 2, "tickets": tickets * 2})
    faulty = {r.row_key: r.reason for r in planning.clean_tables_publish_job(t, scratch).collect()}
    assert faulty == {
        "20": publishing.UNKNOWN_PASSENGER, "21": publishing.UNKNOWN_PASSENGER, "22": publishing.UNKNOWN_FLIGHT,
        "TK1R": publishing.SECOND_TICKET, "TK2": publishing.SECOND_TICKET, "TK8": publishing.UNKNOWN_STAFF,
        "TK20": publishing.QUARANTINED_RESERVATION, "TK50": publishing.UNKNOWN_RESERVATION,
    }
    kept = spark.read.parquet(f"{scratch}/reservations.parquet").collect()
    assert {r.reservation_id for r in kept} == set(range(1, 15)) and len(kept) == 14
    assert {r.reservation_id for r in kept if r.status == "TICKETED"} == set(range(1, 9))
    numbers = [r.ticket_no for r in spark.read.parquet(f"{scratch}/tickets.parquet").collect()]
    assert sorted(numbers) == sorted({x[0] for x in tickets} - set(faulty))


def test_tables_that_break_a_reference_are_not_published(spark):
    t = fixture.tables(spark, {"tickets": [("TK1", 1, 999, NOON, None), ("TK1R", 1, 1, NOON, None)]})
    clean = publishing.CleanTables(t.staff, t.flights, t.passengers, t.reservations, t.tickets)
    with pytest.raises(publishing.TablesNotClean, match="two tickets.*tickets.staff_id"):
        publishing.check_clean(clean)


def test_empty_tables(spark, scratch):
    t = fixture.tables(spark, {name: [] for name in fixture.rows()})
    assert planning.seat_limited_issuing_job(t, spark.createDataFrame([], FLIGHT_SEATS), f"{scratch}/seats").count() == 0
    assert planning.reservation_history_job(t, f"{scratch}/history").count() == 0
    assert planning.clean_tables_publish_job(t, f"{scratch}/clean").count() == 0
    assert history.open_reservations_by_day(t.reservations, t.flights, t.tickets).count() == 0
    assert spark.read.schema(TICKETS).parquet(f"{scratch}/clean/tickets.parquet").count() == 0
    assert ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets).count() == 0
