"""Rebooking, withdrawn days, archiving and double bookings against plain Python on small made-up rows and the odd tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import fixture
import pytest
from fixture import ts

from skydesk.functions.names import name_form_value
from skydesk.operators import names
from skydesk.plans import changes, issuing
from skydesk.sources.schemas import FLIGHT_SEATS, PASSENGERS, RESERVATIONS
from skydesk.sources.tables import load_tables, read_table

NOON = ts("2024-02-01 12:00:00")


def placed_one_by_one(flights, seats, reservations, tickets):
    """{reservation: (seat_rank, new flight)} by serving a queue for each flight number."""
    first = {}
    for _, r, _, at, _ in tickets:
        first[r] = min(first.get(r, at), at)
    holders = defaultdict(list)
    for r, _, f, *_ in set(reservations):
        if r in first:
            holders[f].append((first[r], r))
    queues, out, seats = defaultdict(list), {}, dict(seats)
    for f, number, _ in sorted(set(flights), key=lambda x: (x[2], x[0])):
        if seats.get(f) is None:
            continue
        n, held = max(seats[f], 0), sorted(holders[f])
        for _ in range(n - len(held)):
            if queues[number]:
                r = queues[number].pop(0)
                out[r] = (out[r][0], f)
        for rank, (_, r) in enumerate(held[n:], n + 1):
            queues[number].append(r)
            out[r] = (rank, None)
    return out


def test_rebooking_serves_the_queue(spark, scratch):
    dice = random.Random(4)
    flights = [(f, dice.choice("AAB"), NOON + dt.timedelta(days=dice.randrange(200))) for f in range(60)]
    seats = [(f, dice.choice([None, -1, 0, 3, 6, 9, 12])) for f in range(55)]
    reservations = [(r, dice.choice([None, r]), dice.randrange(62), NOON, "") for r in range(450)]
    tickets = [(f"TK{i}", dice.randrange(460), 1, NOON + dt.timedelta(hours=dice.randrange(50)), None) for i in range(700)]
    t = fixture.tables(spark, {"flights": flights, "reservations": reservations + reservations[:50], "tickets": tickets + tickets[:50]})
    rows = changes.rebook_bumped_passengers_job(t, spark.createDataFrame(seats, FLIGHT_SEATS), scratch).collect()
    expected = placed_one_by_one(flights, seats, reservations, tickets)
    assert {r.reservation_id: (r.seat_rank, r.new_flight_id) for r in rows} == expected and len(rows) == len(expected)
    assert 0 < sum(new is None for _, new in expected.values()) < len(expected)
    flight = {r.reservation_id: r.flight_id for r in spark.read.parquet(f"{scratch}/reservations.parquet").collect()}
    assert flight == {r: expected.get(r, (0, None))[1] or f for r, _, f, *_ in reservations}
    assert spark.read.parquet(f"{scratch}/unplaced").count() == sum(new is None for _, new in expected.values())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rebooking_whole_tables(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    t = load_tables(spark, base)
    plain = [[tuple(r) for r in df.collect()] for df in (t.flights, read_table(spark, base, "flight_seats"), t.reservations, t.tickets)]
    rows = changes.rebook_bumped_passengers(spark, base).collect()
    assert sorted((r.reservation_id, (r.seat_rank, r.new_flight_id)) for r in rows) == sorted(placed_one_by_one(*plain).items())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_withdrawn_days_lose_their_tickets_only(spark, data_dir, scratch, folder):
    t = load_tables(spark, f"{data_dir}/{folder}")
    first, last = dt.date(2024, 3, 1), dt.date(2024, 3, 7)
    rows = changes.withdraw_request_days_job(t, first, last, scratch).collect()
    replayed = {r.reservation_id: r for r in issuing.request_replay_by_day(spark, f"{data_dir}/{folder}").collect()}
    faulty = {i: r for i, r in replayed.items() if first <= r.batch_date <= last}
    assert {r.reservation_id: (r.old_request_id, r.old_issued_at, r.old_batch_date) for r in rows} == {
        i: (r.request_id, r.issued_at, r.batch_date) for i, r in faulty.items()
    }
    assert all(r.new_batch_date is None or r.new_batch_date > last for r in rows)
    new = {r.reservation_id: r.new_request_id for r in rows if r.new_request_id is not None}
    stored = {tuple(r) for r in t.tickets.collect()}
    corrected = [tuple(r) for r in spark.read.parquet(f"{scratch}/tickets.parquet").collect()]
    added = {r[1]: r[4] for r in corrected if r not in stored}
    assert stored <= set(corrected) and len(corrected) == len(stored) + len(added)
    assert added == {i: r.request_id for i, r in replayed.items() if i not in faulty} | new


def test_a_later_request_wins_instead(spark, scratch):
    """Reservation 8 was asked for on the 11th only, also by a repeat that arrived later; 13 on the 12th; 12 gets another request."""
    requests = [*fixture.rows()["ticket_requests"], (20, 12, 3, ts("2024-01-10 10:00:00"), ts("2024-01-13 00:00:00"))]
    rows = changes.withdraw_request_days_job(fixture.tables(spark, {"ticket_requests": requests}), "2024-01-11", "2024-01-11", scratch)
    assert {r.reservation_id: (r.old_request_id, r.new_request_id) for r in rows.collect()} == {8: (1, None), 9: (3, None), 10: (8, None), 12: (10, 20)}
    status = {r.reservation_id: r.status for r in spark.read.parquet(f"{scratch}/reservations.parquet").collect()}
    assert {i for i, s in status.items() if s == "TICKETED"} == {*range(1, 8), 12, 13}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archive_takes_what_belongs_to_departed_flights(spark, data_dir, scratch, folder):
    base, cutoff = f"{data_dir}/{folder}", ts("2024-04-01 00:00:00")
    t, seats = load_tables(spark, base), read_table(spark, base, "flight_seats")
    found = changes.archive_departed_flights_job(t, seats, cutoff, f"{scratch}/one").collect()
    departs = {r.flight_id: r.departs_at.astimezone(dt.timezone.utc) for r in t.flights.collect()}
    gone = {f: at.date().replace(day=1) for f, at in departs.items() if at < cutoff}
    reserved = {r.reservation_id: gone.get(r.flight_id) for r in t.reservations.collect()}
    expected = Counter()
    for name, df in {**t.as_dict(), "flight_seats": seats}.items():
        if name not in ("staff", "passengers"):
            by_flight = "flight_id" in df.columns
            expected.update((name, (gone if by_flight else reserved).get(r.flight_id if by_flight else r.reservation_id)) for r in df.collect())
    assert {(r.table_name, r.departure_month): r.n_rows for r in found} == expected

    t.staff.write.parquet(f"{scratch}/one/working/staff.parquet")
    t.passengers.write.parquet(f"{scratch}/one/working/passengers.parquet")
    again = changes.archive_departed_flights(spark, f"{scratch}/one/working", cutoff).collect()
    assert {r.departure_month for r in again} == {None}


def one_slip(a, b):
    """All strings that one slip makes of ``a`` are too many, so compare what is left between common ends."""
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return max(len(a), len(b)) <= 1 or (len(a) == 2 and a == b[::-1])


def test_slips_agree_with_comparing_all(spark):
    dice = random.Random(8)
    forms = {"".join(dice.choice("ab") for _ in range(dice.choice([7, 8, 9, 9]))) for _ in range(150)} | {"josé núñez", "josé núñze", "jose núñez", ""}
    found = names.one_slip_apart(spark.createDataFrame([(f,) for f in forms], "name_form string")).collect()
    expected = {(a, b) for a in forms for b in forms if a != b and min(len(a), len(b)) >= 8 and one_slip(a, b)}
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_booked_twice(spark, data_dir, scratch, folder):
    """The given tables, with some passengers entered and booked again under a mistyped name."""
    t = load_tables(spark, f"{data_dir}/{folder}")
    people, booked = [tuple(r) for r in t.passengers.collect()], [tuple(r) for r in t.reservations.collect()]
    name = dict(people)
    copies = [(r, p, f) for r, p, f, *_ in booked if name.get(p)][:60]
    typed = {p: name[p].upper() if r % 3 else name[p][:2] + name[p][3:] for r, p, _ in copies}
    people += [(-p - 1, n) for p, n in typed.items()]
    booked += [(-r - 1, -p - 1, f, NOON, "") for r, p, f in copies]
    spark.createDataFrame(people * 2, PASSENGERS).write.parquet(f"{scratch}/passengers.parquet")
    spark.createDataFrame(booked, RESERVATIONS).write.parquet(f"{scratch}/reservations.parquet")
    for other in ("staff", "flights", "tickets", "ticket_requests"):
        t.as_dict()[other].write.parquet(f"{scratch}/{other}.parquet")
    found = [tuple(r) for r in changes.passengers_booked_twice(spark, scratch).collect()]

    forms, aboard, expected = {p: name_form_value(n) for p, n in people}, defaultdict(set), set()
    name = dict(people)
    for _, p, f, *_ in booked:
        if forms.get(p) is not None:
            aboard[f].add(p)
    for f, some in aboard.items():
        for a in some:
            for b in some:
                x, y = forms[a], forms[b]
                if a < b and (x == y or (min(len(x), len(y)) >= 8 and one_slip(x, y))):
                    expected.add((f, a, b, name[a], name[b], x == y))
    assert len(found) == len(set(found)) and set(found) == expected and {r[-1] for r in found} == {True, False}
