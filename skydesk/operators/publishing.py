"""Splitting the stored tables into rows that keep every key and reference, and quarantined rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skydesk.operators import integrity
from skydesk.operators.status import derived_status

UNKNOWN_PASSENGER = "UNKNOWN_PASSENGER"
UNKNOWN_FLIGHT = "UNKNOWN_FLIGHT"
UNKNOWN_RESERVATION = "UNKNOWN_RESERVATION"
QUARANTINED_RESERVATION = "QUARANTINED_RESERVATION"
UNKNOWN_STAFF = "UNKNOWN_STAFF"
SECOND_TICKET = "SECOND_TICKET"


class TablesNotClean(RuntimeError):
    """Tables meant for publication break a key or a reference."""


def _present(parent: DataFrame, key: str, name: str) -> DataFrame:
    return parent.select(key).where(F.col(key).isNotNull()).distinct().withColumn(name, F.lit(True))


def judge_reservations(reservations: DataFrame, passengers: DataFrame, flights: DataFrame) -> DataFrame:
    """Distinct reservations with ``reason``: why the row is to be quarantined, or null."""
    rows = reservations.dropDuplicates(["reservation_id"])
    rows = rows.join(_present(passengers, "passenger_id", "_passenger"), "passenger_id", "left")
    rows = rows.join(_present(flights, "flight_id", "_flight"), "flight_id", "left")
    reason = F.when(F.col("_passenger").isNull(), F.lit(UNKNOWN_PASSENGER)).when(F.col("_flight").isNull(), F.lit(UNKNOWN_FLIGHT))
    return rows.select(*reservations.columns, reason.alias("reason"))


def judge_tickets(tickets: DataFrame, judged_reservations: DataFrame, staff: DataFrame) -> DataFrame:
    """Distinct tickets with ``reason``: why the row is to be quarantined, or null.

    Of a reservation's tickets without another fault, the first by issued_at
    and ticket_no stays.
    """
    rows = tickets.dropDuplicates(["ticket_no"])
    stays = judged_reservations.select("reservation_id", F.col("reason").isNull().alias("_stays"))
    rows = rows.join(stays, "reservation_id", "left").join(_present(staff, "staff_id", "_staff"), "staff_id", "left")
    reason = (
        F.when(F.col("_stays").isNull(), F.lit(UNKNOWN_RESERVATION))
        .when(~F.col("_stays"), F.lit(QUARANTINED_RESERVATION))
        .when(F.col("_staff").isNull(), F.lit(UNKNOWN_STAFF))
    )
    rows = rows.select(*tickets.columns, reason.alias("_fault"))
    first = rows.where(F.col("_fault").isNull()).groupBy("reservation_id")
    first = first.agg(F.min(F.struct("issued_at", "ticket_no")).alias("_first"))
    later = F.when(F.col("ticket_no") != F.col("_first.ticket_no"), F.lit(SECOND_TICKET))
    return rows.join(first, "reservation_id", "left").select(*tickets.columns, F.coalesce("_fault", later).alias("reason"))


@dataclass(frozen=True)
class CleanTables:
    """The five stored tables without quarantined rows."""

    staff: DataFrame
    flights: DataFrame
    passengers: DataFrame
    reservations: DataFrame
    tickets: DataFrame


def clean_reservations(judged: DataFrame, clean_tickets: DataFrame) -> DataFrame:
    """The reservations that stay, with status TICKETED where a clean ticket names them, else RESERVED."""
    rows = judged.where(F.col("reason").isNull()).drop("reason")
    named = clean_tickets.select("reservation_id").withColumn("_named", F.lit(True))
    rows = rows.join(named, "reservation_id", "left").withColumn("_named", F.coalesce("_named", F.lit(False)))
    return rows.withColumn("status", derived_status("_named")).select(*[c for c in judged.columns if c != "reason"])


def quarantine(table: str, key: str, judged: DataFrame) -> DataFrame:
    """(table_name, row_key, reason) of the rows that are to be quarantined."""
    return judged.where(F.col("reason").isNotNull()).select(F.lit(table).alias("table_name"), F.col(key).cast("string").alias("row_key"), "reason")


def check_clean(t: CleanTables) -> None:
    """Raise TablesNotClean if a key occurs twice or a reference leads nowhere."""
    keys = {"staff": "staff_id", "flights": "flight_id", "passengers": "passenger_id", "reservations": "reservation_id", "tickets": "ticket_no"}
    faults = {f"{name}.{key} is not unique": integrity.check_unique(getattr(t, name), [key]) for name, key in keys.items()}
    faults["a reservation has two tickets"] = integrity.check_unique(t.tickets, ["reservation_id"])
    for child, column, parent, parent_column in integrity.REFERENCES:
        if child in keys:
            broken = integrity.check_references(getattr(t, child), getattr(t, parent), column, parent_column)
            faults[f"{child}.{column} names no row of {parent}"] = broken
    found = [name for name, rows in faults.items() if not rows.isEmpty()]
    if found:
        raise TablesNotClean("; ".join(found))
