"""UTC date and time functions that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss'Z'", "timeZone": "UTC"}
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def subtract_duration(timestamp: Column, duration: timedelta) -> Column:
    """Subtract an exact duration. Interval subtraction would use local calendar days instead."""
    return F.timestamp_micros(F.unix_micros(timestamp) - to_micros(duration))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / 3_600) * 3_600)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def format_timestamp(timestamp: Column) -> Column:
    """Write a time like `2025-03-01T03:10:00Z`; unlike `date_format`, `to_csv` takes a zone."""
    return F.when(
        timestamp.isNotNull(), F.to_csv(F.struct(timestamp), _TIMESTAMP_OPTIONS)
    )


def parse_timestamp(text: Column) -> Column:
    """Parse the output of `format_timestamp`; return null for other formats and invalid dates."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
