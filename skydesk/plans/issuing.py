"""Issuing jobs over a folder of ticketing tables.

Each job takes ``(spark, base_dir)``, loads the tables it needs under their
declared schemas and returns a lazy DataFrame. The whole request feed in
``ticket_requests`` is treated as one batch settled against ``tickets``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skydesk.functions.time import utc_date
from skydesk.operators import issuing as ops
from skydesk.sources.tables import load_tables


def _resolved(spark: SparkSession, base_dir: str) -> DataFrame:
    t = load_tables(spark, base_dir)
    return ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)


def validate_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with the first validation rule it fails, or ELIGIBLE."""
    t = load_tables(spark, base_dir)
    return ops.validate_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)


def resolve_competing_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every request with its final outcome after competitors are settled."""
    return _resolved(spark, base_dir)


def issue_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The new tickets the request feed issues."""
    t = load_tables(spark, base_dir)
    return ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)


def rejected_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests that did not produce a ticket, with the reason."""
    return ops.rejected_requests(_resolved(spark, base_dir))


def current_tickets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored tickets plus those the request feed issues."""
    t = load_tables(spark, base_dir)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    return ops.current_tickets(t.tickets, new)


def request_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request with its earliest arrival and number of feed rows."""
    t = load_tables(spark, base_dir)
    return ops.dedup_requests(t.ticket_requests)


def competing_request_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reservations that several eligible requests competed for."""
    t = load_tables(spark, base_dir)
    return ops.competing_request_groups(
        ops.validate_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    )


def outcome_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per final outcome; all six outcomes appear, zeros included."""
    return ops.count_by_outcome(_resolved(spark, base_dir))


def outcome_counts_by_staff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per requesting staff id (unknown and null ids too) and outcome."""
    return (
        _resolved(spark, base_dir)
        .groupBy("staff_id", "outcome")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def outcome_counts_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per UTC day of requested_at and final outcome."""
    return (
        _resolved(spark, base_dir)
        .groupBy(utc_date("requested_at").alias("request_date"), "outcome")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )


def staff_rejection_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per roster member with requests: requests, rejections and their share."""
    t = load_tables(spark, base_dir)
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    per_staff = resolved.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count(F.when(F.col("outcome") != ops.ISSUED, 1)).alias("n_rejected"),
    )
    roster = ops.known_staff(t.staff).select("staff_id")
    return per_staff.join(roster, "staff_id", "left_semi").select(
        "staff_id",
        "n_requests",
        "n_rejected",
        (F.col("n_rejected") / F.col("n_requests")).alias("rejected_share"),
    )


def new_ticket_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable rows for the tickets the request feed issues."""
    from skydesk.operators.reports import ticket_details

    t = load_tables(spark, base_dir)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    return ticket_details(new, t.reservations, t.passengers, t.flights, t.staff, distinct=False)


def request_replay_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay the feed one UTC arrival day at a time, each day after the last.

    A request belongs to the day of its earliest arrival. Because validity
    apart from ALREADY_TICKETED does not depend on other requests, replaying
    days in order is the same as settling each reservation's valid requests by
    (day, requested_at, request_id, staff_id): the first day with a valid
    request issues the ticket and every later day finds it ticketed. That
    ordering is one grouped aggregate, so the replay runs as one job instead
    of one job per day.
    """
    t = load_tables(spark, base_dir)
    requests = ops.dedup_requests(t.ticket_requests).select(
        *ops.REQUEST_KEY, utc_date("received_at").alias("batch_date")
    )
    classified = ops.classify_requests(requests, t.staff, t.reservations, t.tickets)
    return ops.tickets_of(ops.winning_requests(classified, ["batch_date"]), "batch_date")


def staff_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests per staff id and UTC hour of request time, with the share that issued.

    Built from the settled feed: one grouped aggregate with map-side combining,
    so a busy desk costs one partial row per task and hour. Requests without a
    request time are left out.
    """
    from skydesk.functions.time import MICROS_PER_HOUR, floor_div

    hour = F.timestamp_micros(
        floor_div(F.unix_micros("requested_at"), MICROS_PER_HOUR) * F.lit(MICROS_PER_HOUR)
    )
    return (
        _resolved(spark, base_dir)
        .where(F.col("requested_at").isNotNull())
        .groupBy("staff_id", hour.alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count(F.when(F.col("outcome") == ops.ISSUED, 1)).alias("n_issued"),
        )
        .withColumn("issued_share", F.col("n_issued") / F.col("n_requests"))
    )
