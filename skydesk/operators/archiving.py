"""Moving departed flights, and all rows that belong to them, out of the working tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skydesk.functions.time import utc_date

MONTH = "departure_month"


class RowsLost(ValueError):
    """Archive and working tables together do not hold as many rows as there were."""


@dataclass(frozen=True)
class Split:
    """A table's rows that go to the archive, with their departure_month, and those that stay."""

    archived: DataFrame
    kept: DataFrame


def departed_flights(flights: DataFrame, cutoff: Column) -> DataFrame:
    """(flight_id, departure_month) of flights that left before ``cutoff``: the first day of the UTC month."""
    month = F.trunc(utc_date("departs_at"), "month").alias(MONTH)
    gone = flights.where((F.col("departs_at") < cutoff) & F.col("flight_id").isNotNull())
    return gone.select("flight_id", month).dropDuplicates(["flight_id"])


def departed_reservations(reservations: DataFrame, departed: DataFrame) -> DataFrame:
    """(reservation_id, departure_month) of the reservations on departed flights."""
    ids = reservations.select("reservation_id", "flight_id").where(F.col("reservation_id").isNotNull())
    return ids.dropDuplicates(["reservation_id"]).join(departed, "flight_id").select("reservation_id", MONTH)


def split(rows: DataFrame, departed: DataFrame, key: str) -> Split:
    """Part ``rows`` by whether ``key`` names something departed; null and unknown keys stay. Repeats are kept."""
    return Split(rows.join(departed, key).select(*rows.columns, MONTH), rows.join(departed, key, "left_anti").select(*rows.columns))
