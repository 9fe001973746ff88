"""A hand-checkable set of ticketing tables: seven or more rows each.

Every row is made up for the tests. The requests cover each outcome, ties on
the request instant, a request exactly at the reservation instant and a
reservation with no request.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from skydesk.sources.schemas import TABLE_SCHEMAS
from skydesk.sources.tables import Tables

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def rows() -> dict[str, list[tuple]]:
    return {
        "passengers": [(i, f"P{i}") for i in range(1, 8)],
        "staff": [(i, f"S{i}") for i in range(1, 8)],
        "flights": [
            (i, f"FL{i}", ts("2024-02-01 10:00:00") + dt.timedelta(days=i)) for i in range(1, 8)
        ],
        "reservations": [
            (
                i,
                (i - 1) % 6 + 1,
                (i - 1) % 5 + 1,
                ts("2024-01-10 09:00:00"),
                "TICKETED" if i <= 7 else "RESERVED",
            )
            for i in range(1, 15)
        ],
        "tickets": [(f"TK{i}", i, 1, ts("2024-01-10 10:00:00"), None) for i in range(1, 8)],
        "ticket_requests": [
            (1, 8, 2, ts("2024-01-11 09:00:00"), ts("2024-01-11 09:00:01")),
            (2, 8, 3, ts("2024-01-11 09:05:00"), ts("2024-01-11 09:05:01")),
            (3, 9, 3, ts("2024-01-11 10:00:00"), ts("2024-01-11 10:00:01")),
            (4, 9, 2, ts("2024-01-11 10:00:00"), ts("2024-01-11 10:00:02")),
            (5, 1, 2, ts("2024-01-11 11:00:00"), ts("2024-01-11 11:00:01")),
            (6, 99, 2, ts("2024-01-11 11:30:00"), ts("2024-01-11 11:30:01")),
            (7, 10, 99, ts("2024-01-11 12:00:00"), ts("2024-01-11 12:00:01")),
            (8, 10, 4, ts("2024-01-11 12:05:00"), ts("2024-01-11 12:05:01")),
            (9, 11, 2, ts("2024-01-09 09:00:00"), ts("2024-01-11 12:06:00")),
            (10, 12, 2, ts("2024-01-10 09:00:00"), ts("2024-01-11 12:07:00")),
            (11, None, 2, ts("2024-01-11 13:00:00"), ts("2024-01-11 13:00:01")),
            (12, 99, 99, ts("2024-01-11 14:00:00"), ts("2024-01-11 14:00:01")),
            (13, 13, 5, ts("2024-01-12 10:00:00"), ts("2024-01-12 10:00:01")),
            (14, 13, 6, ts("2024-01-12 09:00:00"), ts("2024-01-12 10:00:02")),
            # a repeated row and a resubmission of request 1
            (1, 8, 2, ts("2024-01-11 09:00:00"), ts("2024-01-11 09:00:01")),
            (1, 8, 2, ts("2024-01-11 09:00:00"), ts("2024-01-12 08:00:00")),
        ],
    }


EXPECTED_OUTCOMES = {
    1: "ISSUED",
    2: "ALREADY_TICKETED",
    3: "ISSUED",
    4: "ALREADY_TICKETED",
    5: "ALREADY_TICKETED",
    6: "NO_RESERVATION",
    7: "UNKNOWN_STAFF",
    8: "ISSUED",
    9: "NOT_YET_RESERVED",
    10: "ISSUED",
    11: "INVALID_REQUEST",
    12: "UNKNOWN_STAFF",
    13: "ALREADY_TICKETED",
    14: "ISSUED",
}


def tables(spark: SparkSession, overrides: dict[str, list[tuple]] | None = None) -> Tables:
    data = rows()
    data.update(overrides or {})
    return Tables(
        **{name: spark.createDataFrame(data[name], TABLE_SCHEMAS[name]) for name in TABLE_SCHEMAS}
    )


def write(spark: SparkSession, base_dir: str, overrides: dict[str, list[tuple]] | None = None) -> None:
    """Write the fixture as ``{base_dir}/{table}.parquet`` folders."""
    t = tables(spark, overrides)
    for name, df in t.as_dict().items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{base_dir}/{name}.parquet")
