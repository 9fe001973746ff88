"""Jobs that write tables: batch runs, ingestion, refreshes and merges.

Each ``*_job`` takes explicit output folders; the ``(spark, base_dir)`` forms
write under a fresh folder inside the cluster's shared folder
(``spark.checkpoint.dir``) and return the written result read back. Whole
tables are written only where nothing exists yet, so a job never deletes a
folder it did not make; only batch folders, the job's own output, are
replaced when their batch is retried.
Intermediate results used by several outputs are written once and read back,
which cuts their lineage: a lost executor then recomputes from the written
table, not from the raw feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skydesk.operators import integrity
from skydesk.operators import issuing as ops
from skydesk.operators import reports
from skydesk.operators.status import sync_reservation_status
from skydesk.sources.schemas import RESERVATIONS, TABLE_SCHEMAS, TICKETS
from skydesk.sources import sinks
from skydesk.sources.sinks import (
    batch_path,
    merge_new_tickets,
    new_work_dir,
    read_ticket_batches,
    write_batch,
)
from skydesk.sources.tables import Tables, load_tables, table_path

RESOLVED_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("reservation_id", T.LongType()),
        T.StructField("staff_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("outcome", T.StringType()),
    ]
)


# Saving a batch -------------------------------------------------------------

def write_ticket_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the feed's new tickets as batch 0, retry the save, and read the folder back."""
    t = load_tables(spark, base_dir)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    out = new_work_dir(spark, "ticket_batches")
    sinks.write_ticket_batch(new, out, 0)
    sinks.write_ticket_batch(new, out, 0)  # a retry replaces batch 0 and nothing else
    return read_ticket_batches(spark, out)


# One issuing run ------------------------------------------------------------

def ticket_issuing_run_job(t: Tables, out_dir: str, batch_id: int = 0) -> DataFrame:
    """Run one request batch end to end and write its outputs under ``out_dir``.

    Writes ``outcomes``, ``tickets`` (the new ones), ``rejected`` and
    ``reservations`` (status derived from stored plus new tickets), each as
    batch ``batch_id``. Rerunning the batch replaces only its own folders.
    Returns the new tickets read back from their batch folder.
    """
    spark = t.tickets.sparkSession
    resolved = ops.resolve_competing_requests(t.ticket_requests, t.staff, t.reservations, t.tickets)
    write_batch(resolved, f"{out_dir}/outcomes", batch_id)
    outcomes = spark.read.schema(RESOLVED_SCHEMA).parquet(batch_path(f"{out_dir}/outcomes", batch_id))

    new = ops.tickets_from_issued(outcomes)
    sinks.write_ticket_batch(new, f"{out_dir}/tickets", batch_id)
    new_written = spark.read.schema(TICKETS).parquet(batch_path(f"{out_dir}/tickets", batch_id))

    write_batch(ops.rejected_requests(outcomes), f"{out_dir}/rejected", batch_id)
    refreshed = sync_reservation_status(
        t.reservations, ops.current_tickets(t.tickets, new_written)
    )
    write_batch(refreshed, f"{out_dir}/reservations", batch_id)
    return new_written


def ticket_issuing_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, settle, issue, record rejections and refresh statuses for the feed."""
    return ticket_issuing_run_job(load_tables(spark, base_dir), new_work_dir(spark, "issuing_run"))


def reservation_status_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rewrite reservations with status from stored tickets and the feed's valid requests.

    A reservation with a valid request either already holds a ticket or gets
    one from this batch, so the refreshed status equals the status derived
    from the stored tickets plus the batch's new tickets.
    """
    t = load_tables(spark, base_dir)
    new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, t.tickets)
    refreshed = sync_reservation_status(t.reservations, ops.current_tickets(t.tickets, new))
    out = new_work_dir(spark, "reservations")
    refreshed.write.mode("errorifexists").parquet(out)
    return spark.read.schema(RESERVATIONS).parquet(out)


# Merging into a tickets table -----------------------------------------------

def tickets_table_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a tickets table from the stored tickets and merge the feed's new tickets twice.

    The second merge is a rerun with the same requests; it finds every
    reservation ticketed and adds nothing.
    """
    t = load_tables(spark, base_dir)
    table = new_work_dir(spark, "tickets_table")
    reports.distinct_tickets(t.tickets).write.mode("errorifexists").parquet(table)
    for _ in range(2):
        stored = spark.read.schema(TICKETS).parquet(table)
        new = ops.issue_tickets(t.ticket_requests, t.staff, t.reservations, stored)
        merge_new_tickets(spark, table, new)
    return spark.read.schema(TICKETS).parquet(table)


# Ingestion ------------------------------------------------------------------

def table_ingest_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Read the six tables under their declared schemas and write typed copies.

    A missing column or an unreadable type in any part file raises before
    anything is written.
    Returns, per table, the input row count and the count without exact repeats
    (null equal to null), both computed from the written copy.
    """
    frames = load_tables(spark, base_dir).as_dict()
    parts = []
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(table_path(out_dir, name))
        written = spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(out_dir, name))
        counts = written.groupBy(*written.columns).agg(F.count(F.lit(1)).alias("n")).agg(
            F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")
        )
        parts.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                F.col("n_distinct_rows").cast("long").alias("n_distinct_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed copies of the six tables and what was loaded."""
    return table_ingest_job(spark, base_dir, new_work_dir(spark, "ingest"))


# Integrity report -----------------------------------------------------------

def integrity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation counts per table and check, written as a report table."""
    t = load_tables(spark, base_dir)
    out = new_work_dir(spark, "integrity_audit")
    integrity.integrity_audit(t.as_dict()).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# Standing report tables -----------------------------------------------------

REPORT_NAMES = ["ticket_details", "pending_reservations", "staff_activity", "flight_summary"]


def report_tables_refresh_job(t: Tables, out_dir: str) -> DataFrame:
    """Write the four standing reports as tables, register them as views, count them."""
    spark = t.tickets.sparkSession
    built = {
        "ticket_details": reports.ticket_details(t.tickets, t.reservations, t.passengers, t.flights, t.staff),
        "pending_reservations": reports.pending_reservations(t.reservations, t.tickets),
        "staff_activity": reports.staff_activity(t.staff, t.tickets),
        "flight_summary": reports.flight_summary(t.flights, t.reservations, t.tickets),
    }
    parts = []
    for name in REPORT_NAMES:
        path = f"{out_dir}/{name}"
        built[name].write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        written.createOrReplaceTempView(name)
        parts.append(written.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("report_name"), "n_rows"
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_tables_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild the four standing report tables and report their row counts."""
    return report_tables_refresh_job(load_tables(spark, base_dir), new_work_dir(spark, "reports"))


__all__ = [
    "write_ticket_batch",
    "ticket_issuing_run",
    "ticket_issuing_run_job",
    "reservation_status_refresh",
    "tickets_table_merge",
    "table_ingest",
    "table_ingest_job",
    "integrity_audit",
    "report_tables_refresh",
    "report_tables_refresh_job",
]
