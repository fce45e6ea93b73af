"""UTC calendar arithmetic that doesn't depend on the session's time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
MINUTE = 60_000_000
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def utc_midnight(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC at the start of the given date."""
    return datetime(year, month, day, tzinfo=UTC)


def period_index(epoch_micros: Column, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing a timestamp, from the Unix epoch."""
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        period_index(F.unix_micros(timestamp), DAY).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(F.unix_micros(timestamp), HOUR), F.lit(24))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a ``yyyyMM`` integer, such as 202503."""
    date = utc_date(timestamp)
    return F.year(date) * 100 + F.month(date)
