"""Approximate answers from mergeable sketches.

The Greenwald-Khanna quantile summary (``percentile_approx``) is built per task
and merged in the shuffle. Distinct counts per flight and day are exact: most
groups are small, where a sketch that is off by one is off by many per cent, and
each distinct pair is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.functions.time import hours_between, utc_date
from skydesk.operators.reports import distinct_tickets, join_reservations

# Accuracy of the quantile summary: rank error about 1/accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_distinct_passengers_by_flight(reservations: DataFrame) -> DataFrame:
    """Per flight_id: distinct non-null passenger ids booked on it."""
    return (
        reservations.where(F.col("passenger_id").isNotNull())
        .select("flight_id", "passenger_id")
        .distinct()
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("approx_passengers"))
    )


def approx_distinct_requested_reservations_by_day(requests: DataFrame) -> DataFrame:
    """Per UTC request date: distinct reservation ids requested."""
    return (
        requests.where(F.col("requested_at").isNotNull() & F.col("reservation_id").isNotNull())
        .select(utc_date("requested_at").alias("request_date"), "reservation_id")
        .distinct()
        .groupBy("request_date")
        .agg(F.count(F.lit(1)).alias("approx_reservations"))
    )


def approx_time_to_ticket_quantiles(
    tickets: DataFrame, reservations: DataFrame, qs: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of the reservation-to-ticket delay in hours."""
    delays = join_reservations(
        distinct_tickets(tickets), reservations, "reserved_at"
    ).select(
        hours_between("reserved_at", "issued_at").alias("delay_hours")
    )
    summary = delays.agg(
        F.percentile_approx("delay_hours", list(qs), QUANTILE_ACCURACY).alias("v")
    )
    return summary.select(
        F.posexplode(F.col("v")).alias("i", "delay_hours")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "delay_hours",
    )


def heavy_staff(requests: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Staff ids sending at least ``min_share`` of all feed rows, with their share.

    Per-id counts are a grouped aggregate with map-side combining, so a desk
    holding a third of the feed is reduced to one partial count per task; the
    total is an uncorrelated scalar subquery, not a join. The shares are exact,
    which is within any tolerance an approximate answer would be given.
    """
    total = requests.select(F.count(F.lit(1))).scalar()
    return (
        requests.where(F.col("staff_id").isNotNull())
        .groupBy("staff_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("staff_id", (F.col("n_rows") / total).alias("approx_share"))
        .where(F.col("approx_share") >= F.lit(min_share))
    )
