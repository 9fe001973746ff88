"""Time checks: late feed rows, tickets and reservations stamped out of order.

Differences are taken on epoch microseconds, so they are exact and do not
depend on the session time zone; whole seconds round down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.functions.time import (
    MICROS_PER_HOUR,
    hours_between,
    micros_between,
    utc_date,
    whole_seconds_between,
)
from skydesk.operators.reports import (
    distinct_tickets,
    flight_calendar,
    join_flights,
    join_reservations,
)
from skydesk.operators.issuing import distinct_reservations


def late_requests(requests: DataFrame, max_lag_hours: float = 1.0) -> DataFrame:
    """Feed rows received more than ``max_lag_hours`` after they were requested."""
    lag = micros_between("requested_at", "received_at")
    return requests.where(
        F.col("requested_at").isNotNull() & (lag > F.lit(int(max_lag_hours * MICROS_PER_HOUR)))
    ).select(
        "request_id",
        "reservation_id",
        "staff_id",
        "requested_at",
        "received_at",
        whole_seconds_between("requested_at", "received_at").alias("lag_seconds"),
    )


def request_lag_by_day(requests: DataFrame, max_lag_hours: float = 1.0) -> DataFrame:
    """Per UTC arrival day: rows, timed rows, late rows and the worst lag in seconds."""
    lag = micros_between("requested_at", "received_at")
    return requests.groupBy(utc_date("received_at").alias("receive_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("requested_at").alias("n_timed"),
        F.count(F.when(lag > F.lit(int(max_lag_hours * MICROS_PER_HOUR)), 1)).alias("n_late"),
        F.max(whole_seconds_between("requested_at", "received_at")).alias("max_lag_seconds"),
    )


def _tickets_with_reservations(tickets: DataFrame, reservations: DataFrame) -> DataFrame:
    return join_reservations(
        distinct_tickets(tickets), reservations, "flight_id", "reserved_at"
    )


def tickets_before_reservation(tickets: DataFrame, reservations: DataFrame) -> DataFrame:
    """Distinct tickets issued before their (existing) reservation was made."""
    return (
        _tickets_with_reservations(tickets, reservations)
        .where(F.col("issued_at") < F.col("reserved_at"))
        .select(
            "ticket_no",
            "reservation_id",
            "reserved_at",
            "issued_at",
            whole_seconds_between("issued_at", "reserved_at").alias("gap_seconds"),
        )
    )


def tickets_after_departure(tickets: DataFrame, reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct tickets issued after their reservation's flight departed."""
    return (
        join_flights(
            _tickets_with_reservations(tickets, reservations), flights, "departs_at"
        )
        .where(F.col("issued_at") > F.col("departs_at"))
        .select("ticket_no", "reservation_id", "flight_id", "departs_at", "issued_at")
    )


def reservations_after_departure(reservations: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct reservations made after their flight departed, with the delay in hours."""
    return (
        join_flights(distinct_reservations(reservations), flights, "departs_at")
        .where(F.col("reserved_at") > F.col("departs_at"))
        .select(
            "reservation_id",
            "flight_id",
            "departs_at",
            "reserved_at",
            hours_between("departs_at", "reserved_at").alias("hours_late"),
        )
    )


def time_to_ticket_by_flight(flights: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per flight with tickets: ticket count, mean and largest reservation-to-ticket delay."""
    delays = _tickets_with_reservations(tickets, reservations).withColumn(
        "delay_hours", hours_between("reserved_at", "issued_at")
    )
    return (
        delays.groupBy("flight_id")
        .agg(
            F.count(F.lit(1)).alias("n_tickets"),
            F.avg("delay_hours").alias("avg_hours"),
            F.max("delay_hours").alias("max_hours"),
        )
        .join(flight_calendar(flights).select("flight_id"), "flight_id", "left_semi")
    )
