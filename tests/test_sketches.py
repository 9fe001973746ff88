from __future__ import annotations

from pyspark.sql import functions as F

from skydesk.functions.time import utc_date
from skydesk.operators import sketches
from skydesk.sources.tables import load_tables


def test_distinct_counts_are_exact(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.1")
    for found, rows, key, value in (
        (sketches.approx_distinct_passengers_by_flight(t.reservations), t.reservations, F.col("flight_id"), "passenger_id"),
        (
            sketches.approx_distinct_requested_reservations_by_day(t.ticket_requests),
            t.ticket_requests.where(F.col("requested_at").isNotNull()),
            utc_date("requested_at"),
            "reservation_id",
        ),
    ):
        exact = rows.where(F.col(value).isNotNull()).groupBy(key).agg(F.count_distinct(value))
        assert sorted(found.collect()) == sorted(exact.collect())


def test_heavy_staff_shares(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    total = t.ticket_requests.count()
    exact = {r.staff_id: r["count"] / total for r in t.ticket_requests.groupBy("staff_id").count().collect()}
    got = {r.staff_id: r.approx_share for r in sketches.heavy_staff(t.ticket_requests).collect()}
    assert set(got) == {k for k, v in exact.items() if k is not None and v >= 0.05}
    assert all(abs(v - exact[k]) <= 0.005 for k, v in got.items())


def test_quantiles_have_small_rank_error(spark, data_dir):
    from skydesk.functions.time import hours_between
    from skydesk.operators.issuing import distinct_reservations
    from skydesk.operators.reports import distinct_tickets

    t = load_tables(spark, f"{data_dir}/sf0.01")
    res = distinct_reservations(t.reservations).select("reservation_id", "reserved_at")
    delays = sorted(
        r[0] for r in distinct_tickets(t.tickets).join(res, "reservation_id")
        .select(hours_between("reserved_at", "issued_at")).collect()
    )
    n = len(delays)
    for row in sketches.approx_time_to_ticket_quantiles(t.tickets, t.reservations).collect():
        rank = sum(1 for d in delays if d <= row.delay_hours)
        assert abs(rank - row.q * n) <= 0.01 * n + 1


def test_requested_reservations_per_day_within_five_percent(spark, data_dir):
    from skydesk.functions.time import utc_date

    t = load_tables(spark, f"{data_dir}/sf0.01")
    approx = sketches.approx_distinct_requested_reservations_by_day(t.ticket_requests)
    exact = (
        t.ticket_requests.where(F.col("requested_at").isNotNull() & F.col("reservation_id").isNotNull())
        .groupBy(utc_date("requested_at").alias("request_date"))
        .agg(F.count_distinct("reservation_id").alias("exact"))
    )
    joined = approx.join(exact, "request_date", "full")
    assert joined.where(F.col("exact").isNull() | F.col("approx_reservations").isNull()).count() == 0
    assert joined.where(
        F.abs(F.col("approx_reservations") - F.col("exact")) > 0.05 * F.col("exact")
    ).count() == 0
