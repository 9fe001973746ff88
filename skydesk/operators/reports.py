"""Standing reports and lookups over reservations, tickets and dimensions.

All reports count a repeated tickets or reservations row once: tickets are
de-duplicated on the whole row, reservations on reservation_id (rows with one
id are copies). The stored reservation ``status`` is never trusted; whether a
reservation is ticketed is decided by the tickets table.

Fact rows meet their dimension rows (staff, flights, passengers, reservations)
in ordinary joins, the same at every size: adaptive execution broadcasts a side
that turns out small and splits the partitions of popular flights and busy
desks. Dimensions are reduced to one row per key first, so joins never multiply
rows. Lookups apply the caller's ids before any row is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from skydesk.functions.time import utc_date
from skydesk.operators.issuing import (
    TICKET_COLUMNS,
    distinct_reservations,
    reservation_facts,
    ticketed_reservation_ids,
)


def distinct_tickets(tickets: DataFrame) -> DataFrame:
    """Tickets with exact repeated rows removed; each task drops its own repeats before the shuffle."""
    return tickets.select(*TICKET_COLUMNS).distinct()


def flight_calendar(flights: DataFrame, *cols: str) -> DataFrame:
    """Flights, one row per flight_id, with the given columns."""
    return flights.select("flight_id", *cols).dropDuplicates(["flight_id"])


def join_flights(big: DataFrame, flights: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """Attach flight columns to fact rows by flight_id."""
    return big.join(flight_calendar(flights, *cols), "flight_id", how)


def join_passengers(big: DataFrame, passengers: DataFrame, how: str = "inner") -> DataFrame:
    """Attach passenger names to fact rows by passenger_id."""
    return big.join(passenger_names(passengers), "passenger_id", how)


def join_reservations(big: DataFrame, reservations: DataFrame, *cols: str, how: str = "inner") -> DataFrame:
    """Attach reservation columns (one row per id) to fact rows by reservation_id."""
    return big.join(distinct_reservations(reservations).select("reservation_id", *cols), "reservation_id", how)


def staff_roster(staff: DataFrame) -> DataFrame:
    """Staff, one row per staff_id, with names."""
    return staff.select("staff_id", "staff_name").dropDuplicates(["staff_id"])


def passenger_names(passengers: DataFrame) -> DataFrame:
    """Passengers, one row per passenger_id, with names as stored."""
    return passengers.select("passenger_id", "passenger_name").dropDuplicates(["passenger_id"])


def ticket_details(
    tickets: DataFrame,
    reservations: DataFrame,
    passengers: DataFrame,
    flights: DataFrame,
    staff: DataFrame,
    distinct: bool = True,
) -> DataFrame:
    """One readable row per ticket whose reservation, passenger, flight and staff exist."""
    tk = distinct_tickets(tickets) if distinct else tickets.select(*TICKET_COLUMNS)
    with_res = join_reservations(tk, reservations, "passenger_id", "flight_id")
    with_names = join_passengers(with_res, passengers)
    return (
        join_flights(with_names, flights, "flight_no", "departs_at")
        .join(staff_roster(staff), "staff_id")
        .select(
            "ticket_no",
            "reservation_id",
            "passenger_name",
            "flight_no",
            "departs_at",
            "staff_name",
            "issued_at",
        )
    )


def pending_reservations(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Reservations (one per id, as stored) that no tickets row names."""
    return distinct_reservations(reservations).join(
        ticketed_reservation_ids(tickets), "reservation_id", "left_anti"
    ).select("reservation_id", "passenger_id", "flight_id", "reserved_at", "status")


def staff_activity(staff: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per roster member: tickets issued and the first and last issue instants."""
    per_staff = distinct_tickets(tickets).groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("n_tickets"),
        F.min("issued_at").alias("first_issued_at"),
        F.max("issued_at").alias("last_issued_at"),
    )
    return (
        staff.select("staff_id", "staff_name")
        .dropDuplicates(["staff_id"])
        .join(per_staff, "staff_id", "left")
        .select(
            "staff_id",
            "staff_name",
            F.coalesce(F.col("n_tickets"), F.lit(0)).cast("long").alias("n_tickets"),
            "first_issued_at",
            "last_issued_at",
        )
    )


def reservations_per_flight(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per flight_id named by reservations: distinct reservations and ticketed ones."""
    return reservation_facts(reservations, tickets).groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("n_reservations"),
        F.count(F.when(F.col("ticketed"), 1)).alias("n_ticketed"),
    )


def flight_summary(flights: DataFrame, reservations: DataFrame, tickets: DataFrame, *cols: str) -> DataFrame:
    """Per flight, empty ones included: reservations, ticketed and pending; ``cols`` are more flight columns."""
    counts = reservations_per_flight(reservations, tickets)
    return (
        flights.select("flight_id", "flight_no", *cols)
        .dropDuplicates(["flight_id"])
        .join(counts, "flight_id", "left")
        .select(
            "flight_id",
            "flight_no",
            *cols,
            F.coalesce(F.col("n_reservations"), F.lit(0)).cast("long").alias("n_reservations"),
            F.coalesce(F.col("n_ticketed"), F.lit(0)).cast("long").alias("n_ticketed"),
        )
        .withColumn("n_pending", F.col("n_reservations") - F.col("n_ticketed"))
    )


def passenger_itinerary(
    passenger_ids: DataFrame, reservations: DataFrame, flights: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Reservations of the given passengers with flight and ticket (null if pending).

    ``passenger_ids`` is a DataFrame with a ``passenger_id`` column; it is
    applied as a semi-join so that it may be as large as the caller needs.
    """
    chosen = distinct_reservations(
        reservations.join(passenger_ids.select("passenger_id").distinct(), "passenger_id", "left_semi")
    )
    res = join_flights(chosen, flights, "flight_no", "departs_at")
    ticket_nos = tickets.select("reservation_id", "ticket_no").distinct()
    return res.join(ticket_nos, "reservation_id", "left").select(
        "passenger_id", "reservation_id", "flight_no", "departs_at", "ticket_no"
    )


def flight_manifest(
    flight_ids: DataFrame, reservations: DataFrame, tickets: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Ticketed passengers on the given flights (``flight_ids`` has ``flight_id``)."""
    res = (
        reservations.select("reservation_id", "flight_id", "passenger_id")
        .join(flight_ids.select("flight_id").distinct(), "flight_id", "left_semi")
        .dropDuplicates(["reservation_id"])
    )
    ticketed = distinct_tickets(tickets).select("ticket_no", "reservation_id").join(res, "reservation_id")
    return join_passengers(ticketed, passengers).select(
        "flight_id", "passenger_id", "passenger_name", "ticket_no"
    )


def day_manifest(
    day, flights: DataFrame, tickets: DataFrame, reservations: DataFrame, passengers: DataFrame
) -> DataFrame:
    """Ticketed passengers of every flight departing on a UTC date (a date literal)."""
    from skydesk.functions.time import date_literal

    on_day = flights.select("flight_id", "flight_no", "departs_at").where(
        utc_date("departs_at") == date_literal(day)
    ).dropDuplicates(["flight_id"])
    manifest = flight_manifest(on_day, reservations, tickets, passengers)
    return manifest.join(on_day, "flight_id").select(
        "flight_id", "flight_no", "departs_at", "passenger_id", "passenger_name", "ticket_no"
    )


def flight_number_summary(flights: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per flight number over its departures: departures, reservations, tickets, span."""
    per_flight = flight_summary(flights, reservations, tickets, "departs_at")
    return per_flight.groupBy("flight_no").agg(
        F.count(F.lit(1)).alias("n_departures"),
        F.sum("n_reservations").cast("long").alias("n_reservations"),
        F.sum("n_ticketed").cast("long").alias("n_ticketed"),
        F.min("departs_at").alias("first_departure"),
        F.max("departs_at").alias("last_departure"),
    )


def tickets_by_departure_day(flights: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per UTC departure date: departures, their reservations and ticketed ones."""
    return (
        flight_summary(flights, reservations, tickets, "departs_at")
        .groupBy(utc_date("departs_at").alias("departure_date"))
        .agg(
            F.count(F.lit(1)).alias("n_flights"),
            F.sum("n_reservations").cast("long").alias("n_reservations"),
            F.sum("n_ticketed").cast("long").alias("n_ticketed"),
        )
    )


def pending_by_departure_day(flights: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per UTC departure date, zeros included: reservations still without a ticket."""
    return (
        flight_summary(flights, reservations, tickets, "departs_at")
        .groupBy(utc_date("departs_at").alias("departure_date"))
        .agg(F.sum("n_pending").cast("long").alias("n_pending"))
    )


def top_flights_by_reservations(flights: DataFrame, reservations: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` flights with most distinct reservations, ties by flight_id.

    The top-n is a distributed ``orderBy().limit()`` (per-task top-n, then a
    merge of at most ``n`` rows per task); only the final ``n`` rows are ranked.
    """
    counts = (
        distinct_reservations(reservations)
        .groupBy("flight_id")
        .agg(F.count(F.lit(1)).alias("n_reservations"))
    )
    top = (
        flights.select("flight_id", "flight_no", "departs_at")
        .dropDuplicates(["flight_id"])
        .join(counts, "flight_id", "left")
        .withColumn("n_reservations", F.coalesce(F.col("n_reservations"), F.lit(0)).cast("long"))
        .orderBy(F.desc("n_reservations"), F.asc("flight_id"))
        .limit(n)
    )
    rank = Window.orderBy(F.desc("n_reservations"), F.asc("flight_id"))
    return top.select(
        F.row_number().over(rank).alias("rank"),
        "flight_id",
        "flight_no",
        "departs_at",
        "n_reservations",
    )


def passenger_multi_reservations(reservations: DataFrame) -> DataFrame:
    """(passenger, flight) pairs with two or more distinct reservations."""
    return (
        distinct_reservations(reservations)
        .where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id", "flight_id")
        .agg(
            F.count(F.lit(1)).alias("n_reservations"),
            F.min("reserved_at").alias("first_reserved_at"),
        )
        .where(F.col("n_reservations") >= 2)
    )


def most_requested_reservations(requests: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` reservation ids named by most requests, with distinct requesting staff."""
    from skydesk.operators.issuing import dedup_requests

    counts = (
        dedup_requests(requests)
        .where(F.col("reservation_id").isNotNull())
        .groupBy("reservation_id")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("staff_id").alias("n_staff"),
        )
    )
    top = counts.orderBy(F.desc("n_requests"), F.asc("reservation_id")).limit(n)
    rank = Window.orderBy(F.desc("n_requests"), F.asc("reservation_id"))
    return top.select(
        F.row_number().over(rank).alias("rank"), "reservation_id", "n_requests", "n_staff"
    )


def passenger_ticket_counts(passengers: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per passenger, those without reservations included: reservations and ticketed ones."""
    per_passenger = (
        reservation_facts(reservations, tickets)
        .where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("n_reservations"),
            F.count(F.when(F.col("ticketed"), 1)).alias("n_ticketed"),
        )
    )
    return (
        passengers.select("passenger_id")
        .dropDuplicates(["passenger_id"])
        .join(per_passenger, "passenger_id", "left")
        .select(
            "passenger_id",
            F.coalesce(F.col("n_reservations"), F.lit(0)).cast("long").alias("n_reservations"),
            F.coalesce(F.col("n_ticketed"), F.lit(0)).cast("long").alias("n_ticketed"),
        )
    )


def ticketless_passengers(passengers: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Passengers holding reservations of which none is ticketed."""
    per_passenger = (
        reservation_facts(reservations, tickets)
        .where(F.col("passenger_id").isNotNull())
        .groupBy("passenger_id")
        .agg(
            F.count(F.lit(1)).alias("n_reservations"),
            F.count(F.when(F.col("ticketed"), 1)).alias("n_ticketed"),
        )
        .where(F.col("n_ticketed") == 0)
    )
    return per_passenger.join(passenger_names(passengers), "passenger_id").select(
        "passenger_id", "passenger_name", "n_reservations"
    )


def idle_staff(staff: DataFrame, tickets: DataFrame, requests: DataFrame) -> DataFrame:
    """Roster members named by no tickets row and no request row."""
    issued = tickets.select("staff_id").where(F.col("staff_id").isNotNull()).distinct()
    asked = requests.select("staff_id").where(F.col("staff_id").isNotNull()).distinct()
    return (
        staff.select("staff_id", "staff_name")
        .join(issued, "staff_id", "left_anti")
        .join(asked, "staff_id", "left_anti")
    )


def empty_flights(flights: DataFrame, reservations: DataFrame) -> DataFrame:
    """Flights no reservation names."""
    booked = reservations.select("flight_id").where(F.col("flight_id").isNotNull()).distinct()
    return flights.select("flight_id", "flight_no", "departs_at").join(booked, "flight_id", "left_anti")


def unticketed_departed(as_of, reservations: DataFrame, flights: DataFrame, tickets: DataFrame) -> DataFrame:
    """Reservations without a ticket whose flight departed before ``as_of`` (a UTC instant)."""
    from skydesk.functions.time import instant_literal

    departed = flights.select("flight_id", "departs_at").where(
        F.col("departs_at") < instant_literal(as_of)
    ).dropDuplicates(["flight_id"])
    return pending_reservations(reservations, tickets).join(departed, "flight_id").select("reservation_id", "passenger_id", "flight_id", "departs_at")


def stuck_reservations(
    requests: DataFrame, staff: DataFrame, reservations: DataFrame, tickets: DataFrame
) -> DataFrame:
    """Requested reservations without a ticket and without any valid request, with reasons.

    Counts are over raw feed rows (repeats included) naming the reservation.
    """
    from skydesk.operators.issuing import known_staff, valid_request

    pending = pending_reservations(reservations, tickets).select("reservation_id", "reserved_at")
    rows = requests.where(F.col("reservation_id").isNotNull()).join(pending, "reservation_id")
    rows = rows.join(known_staff(staff), "staff_id", "left")
    return (
        rows.groupBy("reservation_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(F.col("requested_at") < F.col("reserved_at"), 1)).alias("n_too_early"),
            F.count(
                F.when(F.col("staff_id").isNotNull() & F.col("_known_staff").isNull(), 1)
            ).alias("n_unknown_staff"),
            F.count(
                F.when(
                    F.col("request_id").isNull()
                    | F.col("staff_id").isNull()
                    | F.col("requested_at").isNull(),
                    1,
                )
            ).alias("n_incomplete"),
            F.count(F.when(valid_request(), 1)).alias("_n_valid"),
        )
        .where(F.col("_n_valid") == 0)
        .drop("_n_valid")
    )


def reissued_tickets(tickets: DataFrame) -> DataFrame:
    """Reservations holding a reissued ticket (``TK<id>R``), with the original next to it.

    One grouped pass over the distinct tickets: per reservation the reissue
    and the original (``TK<id>``, null when absent) are picked with
    conditional aggregates, so no self-join is needed.
    """
    from skydesk.functions.time import hours_between
    from skydesk.operators.issuing import ticket_no_for

    tk = distinct_tickets(tickets).withColumn("_original", ticket_no_for("reservation_id"))
    is_reissue = F.col("ticket_no") == F.concat(F.col("_original"), F.lit("R"))
    is_original = F.col("ticket_no") == F.col("_original")
    per_reservation = tk.groupBy("reservation_id").agg(
        F.min(F.when(is_original, F.col("ticket_no"))).alias("original_ticket_no"),
        F.min(F.when(is_original, F.col("issued_at"))).alias("original_issued_at"),
        F.min(F.when(is_reissue, F.col("ticket_no"))).alias("reissue_ticket_no"),
        F.min(F.when(is_reissue, F.col("issued_at"))).alias("reissued_at"),
    )
    return per_reservation.where(F.col("reissue_ticket_no").isNotNull()).withColumn(
        "hours_to_reissue", hours_between("original_issued_at", "reissued_at")
    )


def flight_ticketing_progress(flights: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per departure and whole hours before it: tickets issued then, and all tickets issued up to then.

    Hours are rounded down, so a ticket issued within the last hour counts at 0
    and one issued after departure below 0. Flights without tickets have no
    rows. Tickets are summed by hour before the running total, which so holds
    a row for each hour of a flight and not for each ticket.
    """
    from skydesk.functions.time import MICROS_PER_HOUR, floor_div, micros_between

    booked = join_reservations(tickets.select("ticket_no", "reservation_id", "issued_at").distinct(), reservations, "flight_id")
    hourly = (
        join_flights(booked, flights, "flight_no", "departs_at")
        .withColumn("hours_before", floor_div(micros_between("issued_at", "departs_at"), MICROS_PER_HOUR))
        .groupBy("flight_id", "flight_no", "departs_at", "hours_before")
        .agg(F.count(F.lit(1)).alias("n_tickets"))
    )
    so_far = Window.partitionBy("flight_id").orderBy(F.desc("hours_before"))
    booked_in_all = distinct_reservations(reservations).groupBy("flight_id").agg(F.count(F.lit(1)).alias("n_reservations"))
    return hourly.withColumn("cumulative_tickets", F.sum("n_tickets").over(so_far)).join(booked_in_all, "flight_id").select(
        "flight_id", "flight_no", "departs_at", "hours_before", "n_tickets", "cumulative_tickets", "n_reservations"
    )


def flight_load(flights: DataFrame, seats: DataFrame, reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Per departure: seats, how much of them is ticketed, and reservations beyond them.

    Seats are null where none are known; a negative number counts as 0.
    """
    known = seats.select("flight_id", F.when(F.col("seats") < 0, 0).otherwise(F.col("seats")).alias("seats")).dropDuplicates(["flight_id"])
    return flight_summary(flights, reservations, tickets, "departs_at").join(known, "flight_id", "left").select(
        "flight_id",
        "flight_no",
        "departs_at",
        "seats",
        "n_reservations",
        "n_ticketed",
        F.when(F.col("seats") > 0, F.col("n_ticketed") / F.col("seats")).alias("load_factor"),
        F.when(F.col("seats").isNotNull(), F.greatest(F.col("n_reservations") - F.col("seats"), F.lit(0))).alias("n_overbooked"),
    )
