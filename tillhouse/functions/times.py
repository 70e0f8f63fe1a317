"""Arithmetic on timestamps without time zone (``timestamp_ntz``).

Unlike ``date_trunc``, these functions never convert to a time-zone-aware type, so results do not depend on
the session time zone or on daylight saving time.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, day, lit, month, trunc, year

# Sentinel that tills write for an unknown timestamp.
EPOCH = datetime(1970, 1, 1)

# Month or day key for a null timestamp.
NO_PERIOD = 0


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the same date and time of day as ``value``."""
    return lit(value.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def start_of_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def start_of_month(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def month_key(timestamp: Column) -> Column:
    """Return the month as an integer such as 202401, or ``NO_PERIOD`` for null."""
    date = timestamp.cast("date")
    return coalesce(year(date) * 100 + month(date), lit(NO_PERIOD))


def day_key(timestamp: Column) -> Column:
    """Return the day as an integer such as 20240131, or ``NO_PERIOD`` for null."""
    return coalesce(
        month_key(timestamp) * 100 + day(timestamp.cast("date")), lit(NO_PERIOD)
    )


def second_of_day(timestamp: Column) -> Column:
    """Return the number of whole seconds since midnight."""
    return (timestamp - start_of_day(timestamp)).cast("bigint")


def truncate_to_seconds(timestamp: Column) -> Column:
    """Drop the fractional seconds from a timestamp."""
    return start_of_day(timestamp) + second_of_day(timestamp).cast("interval second")


def timestamp_or_default(timestamp: Column, default: datetime) -> Column:
    """Return the timestamp, or ``default`` if it is null, truncated to whole seconds."""
    return coalesce(
        truncate_to_seconds(timestamp),
        timestamp_ntz_lit(default.replace(microsecond=0)),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(20, 6)").cast("double")
