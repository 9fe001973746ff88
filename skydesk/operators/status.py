"""Reservation status derived from the tickets table.

The stored ``status`` of the booking export is stale or mistyped in places;
the tickets table decides. These operators rewrite or audit the status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.operators.issuing import reservation_facts
from skydesk.sources.schemas import RESERVED, TICKETED

RESERVATION_COLUMNS = ["reservation_id", "passenger_id", "flight_id", "reserved_at", "status"]


def derived_status(ticketed: str = "ticketed"):
    return F.when(F.col(ticketed), F.lit(TICKETED)).otherwise(F.lit(RESERVED))


def sync_reservation_status(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every distinct reservation with status TICKETED if a ticket names it, else RESERVED."""
    return reservation_facts(reservations, tickets).select(
        "reservation_id", "passenger_id", "flight_id", "reserved_at",
        derived_status().alias("status"),
    )


def status_mismatches(reservations: DataFrame, tickets: DataFrame) -> DataFrame:
    """Distinct reservations whose stored status is not exactly the derived one."""
    return (
        reservation_facts(reservations, tickets)
        .select(
            "reservation_id",
            F.col("status").alias("stored_status"),
            derived_status().alias("derived_status"),
        )
        .where(~F.col("stored_status").eqNullSafe(F.col("derived_status")))
    )


def reservation_dedup(reservations: DataFrame) -> DataFrame:
    """One row per reservation id, as stored, with the number of export rows holding it.

    Rows with one id are copies, so the smallest row per id is that row; the
    aggregate partially combines per task before the shuffle on the id.
    """
    rows = reservations.groupBy("reservation_id").agg(
        F.min(F.struct("passenger_id", "flight_id", "reserved_at", "status")).alias("_row"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    return rows.select(
        "reservation_id",
        "_row.passenger_id",
        "_row.flight_id",
        "_row.reserved_at",
        "_row.status",
        "n_rows",
    )
