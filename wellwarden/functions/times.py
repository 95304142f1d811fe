"""Timestamp parsing and UTC date arithmetic.

All functions use epoch time rather than local date fields, so results are independent of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# How far in the past or future a reading's timestamp can be and still count as valid.
MAX_AGE = timedelta(days=365)
MAX_FUTURE_SKEW = timedelta(days=1)

_DATE_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d"
_TIMESTAMP_PATTERN = (
    rf"^{_DATE_PATTERN}[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}}+)?+(?:Z|[+-]\d\d:\d\d)?+\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset (default UTC). Return null if invalid."""
    # Spark resolves "Z" twice as fast as the equivalent "+00:00" offset.
    text_with_zone = (
        when(text.endswith("+00:00"), replace(text, lit("+00:00"), lit("Z")))
        .when(text.endswith("Z") | substring(text, -6, 1).isin("+", "-"), text)
        .otherwise(concat(text, lit("Z")))
    )
    return when(text.rlike(_TIMESTAMP_PATTERN), text_with_zone.try_cast("timestamp"))


def parse_date(text: Column) -> Column:
    """Parse a YYYY-MM-DD date, ignoring surrounding spaces. Return null if invalid."""
    return when(text.rlike(rf"^ *{_DATE_PATTERN} *\z"), text.try_cast("date"))


def valid_timestamp_range(now: datetime) -> tuple[datetime, datetime]:
    """Return the inclusive range of valid reading timestamps."""
    return now - MAX_AGE, now + MAX_FUTURE_SKEW


def time_bucket_index(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def period_start(bucket_index: Column, bucket_seconds: int) -> Column:
    """Return the start timestamp of a time bucket."""
    return timestamp_seconds(bucket_index * bucket_seconds)


def epoch_day_to_date(epoch_day: Column) -> Column:
    """Convert days since the Unix epoch to a date."""
    return date_from_unix_date(epoch_day.cast("int"))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_day_to_date(time_bucket_index(timestamp, DAY))


def start_of_day(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return period_start(unix_date(day).cast("long"), DAY)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def add_seconds(timestamp: Column | str, seconds: float) -> Column:
    """Add a number of seconds, which may be negative, to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + round(seconds * MICROS_PER_SECOND))


def elapsed(start: Column | str, end: Column | str, unit_seconds: int = 1) -> Column:
    """Return the fractional duration from start to end, in units of ``unit_seconds`` seconds."""
    return (unix_micros(end) - unix_micros(start)) / (unit_seconds * MICROS_PER_SECOND)
