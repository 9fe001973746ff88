"""UTC calendar arithmetic that does not depend on the session time zone.

Timestamps are instants; ``to_date`` and ``date_trunc`` would read them in the
session time zone. These helpers work on epoch microseconds instead, so a
query gives the same dates on any cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding toward minus infinity.

    The remainder is removed with exact long arithmetic first, so the final
    division is exact while ``|numerator| < 2**53`` (every microsecond instant
    up to the year 2255).
    """
    whole = numerator - F.pmod(numerator, F.lit(divisor))
    return (whole / F.lit(divisor)).cast("long")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC (null stays null)."""
    days = floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in microseconds."""
    return F.unix_micros(_col(end)) - F.unix_micros(_col(start))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    return floor_div(micros_between(start, end), MICROS_PER_SECOND)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in hours, as a double."""
    return micros_between(start, end) / F.lit(float(MICROS_PER_HOUR))


def date_literal(day: str | dt.date) -> Column:
    """A calendar date (``yyyy-MM-dd`` or ``datetime.date``) as a literal."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return F.lit(day)


def instant_literal(instant: str | dt.datetime) -> Column:
    """A UTC instant as a timestamp literal; naive values are read as UTC."""
    if isinstance(instant, str):
        instant = dt.datetime.fromisoformat(instant)
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (instant - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))
