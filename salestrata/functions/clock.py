"""Timezone-naive UTC helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import lit, month, timestamp_add, unix_micros, year


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    if dt.tzinfo is not None:
        dt = dt.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(dt.isoformat()).cast("timestamp_ntz")


def to_utc(timestamp: Column) -> Column:
    """Convert a ``timestamp`` in the session time zone to a UTC ``timestamp_ntz``."""
    return timestamp_add(
        "microsecond", unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(24, 6)").cast("double") / 3600


def calendar_months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
