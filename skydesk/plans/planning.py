"""Jobs for planning seats, desks and open reservations, and for publishing clean tables.

Each ``*_job`` takes explicit output folders; the ``(spark, base_dir)`` forms
write under a fresh folder inside the cluster's shared folder and return what
was written. A result that several outputs need is written once and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skydesk.functions.time import MICROS_PER_HOUR, floor_div
from skydesk.operators import history, publishing, seats
from skydesk.operators import issuing as ops
from skydesk.operators.timelines import close_pairs, latest_before
from skydesk.sources.sinks import batch_path, new_work_dir, small_tasks, write_batch, write_ticket_batch
from skydesk.sources.tables import Tables, load_tables, read_table, table_path


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _written_batch(df: DataFrame, path: str, batch_id: int) -> DataFrame:
    write_batch(df, path, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(batch_path(path, batch_id))


# Seats ------------------------------------------------------------------------

def seat_limited_issuing_job(t: Tables, flight_seats: DataFrame, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Issue one request batch's tickets while its departures have free seats.

    Writes ``tickets`` (those with a seat) and ``waiting_list`` under
    ``out_dir``, each as batch ``batch_id``, besides the ``claims`` and
    ``decisions`` that they come from. Rerunning a batch replaces only its own
    folders. Returns every claim with its decision.
    """
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    claims = _written_batch(seats.seat_claims(new, t.reservations), f"{out_dir}/claims", batch_id)
    free = seats.free_seats(flight_seats, t.reservations, t.tickets)
    decisions = _written_batch(seats.allot_seats(claims, free), f"{out_dir}/decisions", batch_id)
    write_ticket_batch(seats.seated_tickets(decisions), f"{out_dir}/tickets", batch_id)
    write_batch(seats.waiting_list(decisions), f"{out_dir}/waiting_list", batch_id)
    return decisions


def seat_limited_issuing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the feed's tickets are issued and which wait for a seat."""
    flight_seats = read_table(spark, base_dir, "flight_seats")
    return seat_limited_issuing_job(load_tables(spark, base_dir), flight_seats, new_work_dir(spark, "seat_limited_issuing"))


# Desks ------------------------------------------------------------------------

def desk_load_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per desk and UTC hour, by where each staff member was posted when asking.

    Requests from people without a posting, or posted to no desk, count under
    a null desk, so the counts add up to all requests that have a time.
    """
    requests = ops.dedup_requests(read_table(spark, base_dir, "ticket_requests")).where(F.col("requested_at").isNotNull())
    postings = read_table(spark, base_dir, "desk_postings")
    posted = latest_before(requests.select("staff_id", "requested_at"), postings, "staff_id", "requested_at", "starts_at", "posting_id", ["desk"])
    hour = floor_div(F.unix_micros("requested_at"), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR)
    per_person = posted.groupBy(F.upper(F.trim("desk")).alias("desk"), F.timestamp_micros(hour).alias("hour_start"), "staff_id")
    per_person = per_person.agg(F.count(F.lit(1)).alias("n"))
    return per_person.groupBy("desk", "hour_start").agg(F.sum("n").alias("n_requests"), F.count("staff_id").alias("n_staff"))


# Reservations over time ----------------------------------------------------------

def reservation_history_job(t: Tables, out_dir: str) -> DataFrame:
    """Write every reservation's events in order to ``out_dir/history`` and return them."""
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    with small_tasks(t.reservations.sparkSession):
        events = _written(history.reservation_events(t.reservations, t.flights, t.tickets, resolved), f"{out_dir}/events")
        return _written(history.number_events(events), f"{out_dir}/history")


def reservation_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """What happened to each reservation: reserved, requested with outcome, ticketed, departed."""
    return reservation_history_job(load_tables(spark, base_dir), new_work_dir(spark, "reservation_history"))


def open_reservations_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, reservations opened, ticketed and lapsed, and how many stood open at its end."""
    t = load_tables(spark, base_dir)
    return history.open_reservations_by_day(t.reservations, t.flights, t.tickets)


def clashing_tickets(spark: SparkSession, base_dir: str, gap_hours: int = 2) -> DataFrame:
    """Passengers ticketed on two departures less than ``gap_hours`` apart, once per pair of flights."""
    t = load_tables(spark, base_dir)
    booked = t.reservations.where(F.col("passenger_id").isNotNull())
    booked = booked.join(ops.ticketed_reservation_ids(t.tickets), "reservation_id", "left_semi").select("passenger_id", "flight_id").distinct()
    departures = t.flights.select("flight_id", "departs_at").dropDuplicates(["flight_id"])
    pairs = close_pairs(booked.join(departures, "flight_id"), "passenger_id", "departs_at", "flight_id", gap_hours * MICROS_PER_HOUR)
    sides = [F.col(f"{side}.{c}").alias(f"{side}_{c}") for side in ("first", "second") for c in ("flight_id", "departs_at")]
    return pairs.select("passenger_id", *sides)


# Clean tables -----------------------------------------------------------------

def clean_tables_publish_job(t: Tables, out_dir: str) -> DataFrame:
    """Write the five stored tables without faulty rows under ``out_dir``, and those rows to ``out_dir/quarantine``.

    Raises TablesNotClean if what was written still breaks a key or a
    reference. Returns the quarantined rows with their reasons.
    """
    reservations = _written(publishing.judge_reservations(t.reservations, t.passengers, t.flights), f"{out_dir}/judged/reservations")
    tickets = _written(publishing.judge_tickets(t.tickets, reservations, t.staff), f"{out_dir}/judged/tickets")
    clean_tickets = tickets.where(F.col("reason").isNull()).drop("reason")
    clean = {
        "staff": t.staff.distinct(),
        "flights": t.flights.distinct(),
        "passengers": t.passengers.distinct(),
        "reservations": publishing.clean_reservations(reservations, clean_tickets),
        "tickets": clean_tickets,
    }
    publishing.check_clean(publishing.CleanTables(**{name: _written(df, table_path(out_dir, name)) for name, df in clean.items()}))
    faulty = publishing.quarantine("reservations", "reservation_id", reservations)
    return _written(faulty.unionByName(publishing.quarantine("tickets", "ticket_no", tickets)), f"{out_dir}/quarantine")


def clean_tables_publish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish clean copies of the five stored tables; return the rows left out, with the reason."""
    return clean_tables_publish_job(load_tables(spark, base_dir), new_work_dir(spark, "clean_tables"))
