"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from snaptally.functions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
CENTIS_PER_SECOND = 100
MICROS_PER_MILLI = 1_000
MICROS_PER_CENTI = 10_000
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60_000_000

# Business hours run from 08:00 (inclusive) to 18:00 (exclusive).
BUSINESS_START_HOUR = 8
BUSINESS_END_HOUR = 18

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. Plain ``F.lit`` would apply the system time zone."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_utc(local_time: ColumnOrName, time_zone: ColumnOrName = "time_zone") -> Column:
    """Convert a server's local time to UTC. A null time zone is treated as UTC.

    Ambiguous or nonexistent times, such as at a DST transition, use the pre-transition offset.
    """
    return F.convert_timezone(
        F.coalesce(time_zone, F.lit("UTC")), F.lit("UTC"), local_time
    )


def to_local(utc_time: ColumnOrName, time_zone: ColumnOrName = "time_zone") -> Column:
    """Convert a UTC timestamp to a server's local time. A null time zone is treated as UTC."""
    return F.convert_timezone(
        F.lit("UTC"), F.coalesce(time_zone, F.lit("UTC")), utc_time
    )


def interval_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the day-time interval from ``start`` to ``end``, negative if ``end`` is earlier."""
    return as_column(end) - as_column(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return interval_between(start, end).cast("long")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional number of days from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def add_seconds(timestamp: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return as_column(timestamp) + as_column(seconds).cast("interval second")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the seconds since 1970-01-01 00:00, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_seconds`."""
    return add_seconds(timestamp_ntz_literal(_EPOCH), seconds)


def day_of(timestamp: ColumnOrName = "time") -> Column:
    """Return the date of a timestamp, aliased as ``day``."""
    return as_column(timestamp).cast("date").alias("day")


def in_business_hours(local_time: ColumnOrName) -> Column:
    """Check whether a local time is within business hours, regardless of the day of the week."""
    return F.hour(local_time).between(BUSINESS_START_HOUR, BUSINESS_END_HOUR - 1)
