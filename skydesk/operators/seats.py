"""Issuing no more tickets than a departure has seats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.operators.issuing import ISSUED, TICKET_COLUMNS, distinct_reservations, ticketed_reservation_ids
from skydesk.operators.timelines import rank_in_time

WAITLISTED = "WAITLISTED"


def free_seats(seats: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """(flight_id, free_seats): seats that no ticketed reservation takes, at least 0.

    Flights without a row or a number in ``seats`` have none.
    """
    taken = distinct_reservations(reservations).join(ticketed_reservation_ids(tickets), "reservation_id", "left_semi")
    taken = taken.groupBy("flight_id").agg(F.count(F.lit(1)).alias("taken"))
    free = F.coalesce("seats", F.lit(0)) - F.coalesce("taken", F.lit(0))
    known = seats.groupBy("flight_id").agg(F.max("seats").alias("seats"))
    return known.join(taken, "flight_id", "left").select("flight_id", F.greatest(free, F.lit(0)).alias("free_seats"))


def seat_claims(new_tickets: DataFrame, reservations: DataFrame) -> DataFrame:
    """Tickets about to be issued, each with the flight on which it claims a seat."""
    return new_tickets.join(distinct_reservations(reservations).select("reservation_id", "flight_id"), "reservation_id")


def allot_seats(claims: DataFrame, free: DataFrame) -> DataFrame:
    """Decide each claim: ISSUED while its flight has free seats, then WAITLISTED.

    Claims on a flight are served by ``issued_at``, then reservation id. A
    waitlisted claim has no ticket_no. ``claims`` is read twice.
    """
    ranked = rank_in_time(claims, "flight_id", "issued_at", ["reservation_id"], "seat_rank")
    served = F.col("seat_rank") <= F.coalesce("free_seats", F.lit(0))
    return ranked.join(free, "flight_id", "left").select(
        "reservation_id",
        "flight_id",
        "staff_id",
        "request_id",
        F.col("issued_at").alias("requested_at"),
        "seat_rank",
        F.when(served, F.lit(ISSUED)).otherwise(F.lit(WAITLISTED)).alias("decision"),
        F.when(served, F.col("ticket_no")).alias("ticket_no"),
    )


def seated_tickets(decisions: DataFrame) -> DataFrame:
    """The tickets of the claims that got a seat."""
    return decisions.where(F.col("decision") == ISSUED).withColumnRenamed("requested_at", "issued_at").select(*TICKET_COLUMNS)


def waiting_list(decisions: DataFrame) -> DataFrame:
    """The claims that got no seat, in the order given by seat_rank on each flight."""
    return decisions.where(F.col("decision") == WAITLISTED).drop("decision", "ticket_no")
