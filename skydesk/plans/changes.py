"""Jobs that change what was settled before: rebooking, withdrawing faulty days, archiving.

Each ``*_job`` takes explicit output folders, which must not exist yet; the
other forms write under a fresh folder inside the cluster's shared folder. No
job changes its input tables: it writes those that take their place. A result
that several outputs need is written once and read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skydesk.functions.time import date_literal, instant_literal, utc_date
from skydesk.operators import archiving, names, rebooking
from skydesk.operators import issuing as ops
from skydesk.operators.status import sync_reservation_status
from skydesk.sources.sinks import new_work_dir
from skydesk.sources.tables import Tables, load_tables, read_table, table_path


def _written(df: DataFrame, path: str, *partitions: str) -> DataFrame:
    df.write.mode("errorifexists").partitionBy(*partitions).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Passengers without a seat ------------------------------------------------------

def rebook_bumped_passengers_job(t: Tables, flight_seats: DataFrame, out_dir: str) -> DataFrame:
    """Give ticketed passengers without a seat the next free one on their flight number.

    Writes ``rebooked`` (all who have no seat on their flight, with their new
    one if any), ``unplaced`` (those who get none) and the reservations table
    with the new flights under ``out_dir``. Returns ``rebooked``.
    """
    holders = _written(rebooking.seat_holders(t.reservations, t.tickets), f"{out_dir}/holders")
    ranked = _written(rebooking.rank_holders(holders), f"{out_dir}/ranked")
    departures = _written(rebooking.departure_seats(t.flights, flight_seats, ranked), f"{out_dir}/departures")
    queued = _written(rebooking.queue_before(departures), f"{out_dir}/queued")
    served = _written(rebooking.queue_served(queued), f"{out_dir}/served")
    rebooked = _written(rebooking.rebook(ranked, served), f"{out_dir}/rebooked")
    _written(rebooked.where(F.col("new_flight_id").isNull()), f"{out_dir}/unplaced")
    _written(rebooking.moved_reservations(t.reservations, rebooked), table_path(out_dir, "reservations"))
    return rebooked


def rebook_bumped_passengers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where ticketed passengers go for whom their departure has no seat."""
    flight_seats = read_table(spark, base_dir, "flight_seats")
    return rebook_bumped_passengers_job(load_tables(spark, base_dir), flight_seats, new_work_dir(spark, "rebooking"))


# Faulty days ----------------------------------------------------------------------

def withdraw_request_days_job(t: Tables, first_day: str | dt.date, last_day: str | dt.date, out_dir: str) -> DataFrame:
    """Take back the tickets that requests of some arrival days got; later requests may win instead.

    Both days are included. Writes the corrected tickets table, reservations
    with their status by it, and ``withdrawn``: each ticket taken back, beside
    the one that the reservation gets now (nulls if none). Returns the latter.
    Stored tickets stay as they are.
    """
    days = date_literal(first_day), date_literal(last_day)
    requests = ops.dedup_requests(t.ticket_requests).withColumn("batch_date", utc_date("received_at")).select(*ops.REQUEST_KEY, "batch_date")
    classified = ops.classify_requests(requests, t.staff, t.reservations, t.tickets)
    winners = _written(ops.replay_without_days(classified, *days), f"{out_dir}/winners")

    new = ops.tickets_of(winners.where(F.col("new").isNotNull()).select("reservation_id", "new.*"))
    tickets = _written(ops.current_tickets(t.tickets, new), table_path(out_dir, "tickets"))
    _written(sync_reservation_status(t.reservations, tickets), table_path(out_dir, "reservations"))

    fields = {"request_id": "request_id", "staff_id": "staff_id", "issued_at": "requested_at", "batch_date": "batch_date"}
    sides = [F.col(f"{side}.{field}").alias(f"{side}_{name}") for side in ("old", "new") for name, field in fields.items()]
    return _written(winners.where(F.col("old.batch_date").between(*days)).select("reservation_id", *sides), f"{out_dir}/withdrawn")


def withdraw_request_days(spark: SparkSession, base_dir: str, first_day: str | dt.date, last_day: str | dt.date) -> DataFrame:
    """The tickets of faulty arrival days, and those that later requests get in their place."""
    return withdraw_request_days_job(load_tables(spark, base_dir), first_day, last_day, new_work_dir(spark, "withdrawn_days"))


# Departed flights -------------------------------------------------------------------

def archive_departed_flights_job(t: Tables, flight_seats: DataFrame, cutoff: str | dt.datetime, out_dir: str) -> DataFrame:
    """Part flights that left before ``cutoff``, and all that belongs to them, from the working tables.

    Writes ``archive/{table}`` in folders by departure month and the reduced
    tables to ``working``, both under ``out_dir``. Raises RowsLost unless each
    row is in exactly one of them. Returns the rows of each table and month;
    those that stay have no month.
    """
    flights = _written(archiving.departed_flights(t.flights, instant_literal(cutoff)), f"{out_dir}/departed/flights")
    reservations = _written(archiving.departed_reservations(t.reservations, flights), f"{out_dir}/departed/reservations")
    tables = {
        "flights": (t.flights, flights, "flight_id"),
        "flight_seats": (flight_seats, flights, "flight_id"),
        "reservations": (t.reservations, flights, "flight_id"),
        "tickets": (t.tickets, reservations, "reservation_id"),
        "ticket_requests": (t.ticket_requests, reservations, "reservation_id"),
    }
    counts = []
    for name, (rows, departed, key) in tables.items():
        parts = archiving.split(rows, departed, key)
        # Rebalancing makes few files a month, and several tasks for a month that holds most rows.
        archived = _written(parts.archived.hint("rebalance", archiving.MONTH), f"{out_dir}/archive/{name}", archiving.MONTH)
        kept = _written(parts.kept, table_path(f"{out_dir}/working", name)).withColumn(archiving.MONTH, F.lit(None).cast("date"))
        both = archived.select(archiving.MONTH).unionByName(kept.select(archiving.MONTH))
        if both.count() != rows.count():
            raise archiving.RowsLost(name)
        counts.append(both.groupBy(F.lit(name).alias("table_name"), archiving.MONTH).agg(F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def archive_departed_flights(spark: SparkSession, base_dir: str, cutoff: str | dt.datetime) -> DataFrame:
    """How many rows of each table go to which month of the archive, and how many stay."""
    flight_seats = read_table(spark, base_dir, "flight_seats")
    return archive_departed_flights_job(load_tables(spark, base_dir), flight_seats, cutoff, new_work_dir(spark, "archive"))


# Double bookings ---------------------------------------------------------------------

def passengers_booked_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """People who seem to be on one departure under two passenger ids, allowing for one typing slip."""
    t = load_tables(spark, base_dir)
    named = _written(names.named_passengers(t.passengers), new_work_dir(spark, "named_passengers"))
    return names.booked_twice(t.reservations, named)
