"""What happened to reservations over time, from every table that knows of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skydesk.functions.time import utc_date
from skydesk.operators.issuing import TICKET_COLUMNS, distinct_reservations
from skydesk.operators.timelines import rank_in_time

#: Kinds of event, in the order in which they count at one instant.
RESERVED, REQUESTED, TICKETED, DEPARTED = EVENTS = ["RESERVED", "REQUESTED", "TICKETED", "DEPARTED"]
EVENT_COLUMNS = ["reservation_id", "event_at", "event", "staff_id", "request_id", "outcome"]


def reservation_events(reservations: DataFrame, flights: DataFrame, tickets: DataFrame, resolved: DataFrame) -> DataFrame:
    """One row per event of each reservation; ``resolved`` are requests with their final outcome.

    Requests without a time and requests and tickets for unknown reservations
    are left out.
    """
    known = distinct_reservations(reservations).select("reservation_id", "flight_id", "reserved_at")
    departures = flights.select("flight_id", "departs_at").dropDuplicates(["flight_id"])

    def events(rows: DataFrame, event: str, at: str, *own: str) -> DataFrame:
        others = [F.col(c) if c in own else F.lit(None).cast("string" if c == "outcome" else "long").alias(c) for c in EVENT_COLUMNS[3:]]
        return rows.select("reservation_id", F.col(at).alias("event_at"), F.lit(event).alias("event"), *others)

    asked = events(resolved.where(F.col("requested_at").isNotNull()), REQUESTED, "requested_at", "staff_id", "request_id", "outcome")
    ticketed = events(tickets.select(*TICKET_COLUMNS).distinct(), TICKETED, "issued_at", "staff_id", "request_id")
    named = asked.unionByName(ticketed).join(reservations.select("reservation_id"), "reservation_id", "left_semi")
    booked = events(known, RESERVED, "reserved_at").unionByName(events(known.join(departures, "flight_id"), DEPARTED, "departs_at"))
    return booked.unionByName(named)


def number_events(events: DataFrame) -> DataFrame:
    """Put each reservation's events in order: ``seq`` from 1 by time, kind, request and staff member. Reads ``events`` twice."""
    kind = F.array_position(F.array(*map(F.lit, EVENTS)), F.col("event"))
    order = [kind, F.asc_nulls_last("request_id"), F.asc_nulls_last("staff_id")]
    return rank_in_time(events, "reservation_id", "event_at", order, "seq").select("reservation_id", "seq", *EVENT_COLUMNS[1:])


def open_reservations_by_day(reservations: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per UTC day on which any reservation opens or closes: n_opened, n_ticketed, n_lapsed, and n_open at the end of the day.

    A reservation closes with its first ticket or, if that comes first or there
    is no ticket, when its flight departs; never before it was made. Only one
    row per day reaches the running balance.
    """
    first = tickets.groupBy("reservation_id").agg(F.min("issued_at").alias("issued_at"))
    departures = flights.select("flight_id", "departs_at").dropDuplicates(["flight_id"])
    rows = distinct_reservations(reservations).join(first, "reservation_id", "left").join(departures, "flight_id", "left")
    lapsed = F.col("issued_at").isNull() | (F.col("departs_at") < F.col("issued_at"))
    closed = F.greatest("reserved_at", F.least("issued_at", "departs_at"))
    closed = F.when(F.col("issued_at").isNotNull() | F.col("departs_at").isNotNull(), closed)
    changes = F.array(
        F.struct(utc_date("reserved_at").alias("day"), F.lit("opened").alias("change")),
        F.struct(utc_date(closed).alias("day"), F.when(lapsed, F.lit("lapsed")).otherwise(F.lit("ticketed")).alias("change")),
    )
    days = rows.select(F.inline(changes)).where(F.col("day").isNotNull()).groupBy("day")
    days = days.agg(*[F.count_if(F.col("change") == c).alias(f"n_{c}") for c in ("opened", "ticketed", "lapsed")])
    balance = F.sum(F.col("n_opened") - F.col("n_ticketed") - F.col("n_lapsed")).over(W.orderBy("day"))
    return days.withColumn("n_open", balance)
