"""Moving passengers without a seat to later departures of their flight number.

Those without a seat form a queue for each flight number. A departure's free
seats go to the front of the queue as it stands when that departure's turn
comes. How far the queue has been served by then follows from running sums and
a running minimum over the departures, so no passenger is placed one by one:
each place in the queue that gets a seat meets its seat in an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.operators.issuing import distinct_reservations
from skydesk.operators.timelines import rank_in_time, totals_before


def seat_holders(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Ticketed reservations with the instant of their first ticket, ``ticketed_at``."""
    first = tickets.groupBy("reservation_id").agg(F.min("issued_at").alias("ticketed_at"))
    return distinct_reservations(reservations).select("reservation_id", "passenger_id", "flight_id").join(first, "reservation_id")


def rank_holders(holders: DataFrame) -> DataFrame:
    """Number each flight's holders by when they got their ticket, as seat_rank. ``holders`` is read twice."""
    return rank_in_time(holders, "flight_id", "ticketed_at", ["reservation_id"], "seat_rank")


def departure_seats(flights: DataFrame, flight_seats: DataFrame, ranked: DataFrame) -> DataFrame:
    """Departures whose seats are known: seats, how many are free, and how many holders have none (bumped)."""
    seats = flight_seats.groupBy("flight_id").agg(F.greatest(F.max("seats"), F.lit(0)).alias("seats"), F.count("seats").alias("known"))
    held = ranked.groupBy("flight_id").agg(F.count(F.lit(1)).alias("held"))
    known = flights.dropDuplicates(["flight_id"]).join(seats.where("known > 0"), "flight_id").join(held, "flight_id", "left")
    over = F.coalesce("held", F.lit(0)) - F.col("seats")
    return known.select(
        "flight_id", "flight_no", "departs_at", "seats",
        F.greatest(-over, F.lit(0)).alias("free"), F.greatest(over, F.lit(0)).alias("bumped"),
    )


def queue_before(departures: DataFrame) -> DataFrame:
    """Add to each departure how many of its flight number were bumped before it, and of their free seats the sum.

    ``departures`` is read twice.
    """
    return totals_before(departures, "flight_no", "departs_at", ["flight_id"], sums={"bumped_before": "bumped", "free_before": "free"})


def queue_served(queued: DataFrame) -> DataFrame:
    """Add served_before and served: how much of the queue has a seat before and after each departure.

    After a departure, served is what it was before plus the free seats, but
    at most the queue's length by then. Unrolled over all departures so far,
    that is all free seats less the most that any one of them left over.
    ``queued`` is read twice.
    """
    short = F.col("bumped_before") - F.col("free_before") - F.col("free")
    rows = totals_before(queued.withColumn("short", short), "flight_no", "departs_at", ["flight_id"], minima={"least": "short"})
    before = F.coalesce(F.col("free_before") + F.col("least"), F.lit(0))
    after = F.col("free_before") + F.col("free") + F.least("least", "short")
    return rows.select(*queued.columns, before.alias("served_before"), after.alias("served"))


def rebook(ranked: DataFrame, served: DataFrame) -> DataFrame:
    """Each holder above a departure's seats, with the departure that takes them (nulls if none does)."""
    queue = ranked.join(served.select("flight_id", "flight_no", "seats", "bumped_before"), "flight_id").where("seat_rank > seats")
    queue = queue.withColumn("place", F.col("bumped_before") + F.col("seat_rank") - F.col("seats"))
    # A departure hands out no more places than it has seats.
    places = F.explode(F.sequence(F.col("served_before") + 1, F.col("served"))).alias("place")
    given = served.where("served > served_before")
    given = given.select("flight_no", places, F.col("flight_id").alias("new_flight_id"), F.col("departs_at").alias("new_departs_at"))
    found = queue.join(given, ["flight_no", "place"], "left")
    return found.select("reservation_id", "passenger_id", "flight_id", "seat_rank", "new_flight_id", "new_departs_at")


def moved_reservations(reservations: DataFrame, rebooked: DataFrame) -> DataFrame:
    """Every distinct reservation, on its new flight if it has one."""
    new = rebooked.where(F.col("new_flight_id").isNotNull()).select("reservation_id", "new_flight_id")
    rows = distinct_reservations(reservations).join(new, "reservation_id", "left")
    return rows.withColumn("flight_id", F.coalesce("new_flight_id", "flight_id")).select(*reservations.columns)
