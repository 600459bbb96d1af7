"""Parsing and arithmetic for TIMESTAMP_NTZ values. Results are independent of the session time zone."""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

# Accepted formats: an ISO date, or an ISO date followed by a space or T, a time with up to six
# fractional digits, and an optional time zone suffix.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"
_ZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})?"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_local_time(text: Column) -> Column:
    """Parse a local timestamp, returning null if it is invalid or not in an accepted format.

    Any time zone suffix is ignored on purpose: fraud detection uses the cardholder's local hour.
    """
    local_time_str = regexp_extract(
        text, rf"\A({_DATE_PATTERN}[ T]{_TIME_PATTERN}){_ZONE_PATTERN}\z", 1
    )
    return local_time_str.try_cast("timestamp_ntz")


def parse_date(text: Column) -> Column:
    """Parse a date, returning null if it is invalid or not formatted exactly as YYYY-MM-DD."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def time_literal(time: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal; plain `lit` would use the system time zone."""
    return lit(time.isoformat()).cast("timestamp_ntz")


def truncate_to_day(time: str | Column) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(time).cast("date")


def truncate_to_week(time: str | Column) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return trunc(truncate_to_day(time), "week")


def truncate_to_month(time: str | Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(time), "month")


def floor_time(time: str | Column, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of `interval` since the Unix epoch."""
    remainder = pmod(epoch_micros(time), lit(interval // timedelta(microseconds=1)))
    return _to_column(time) - _micros_interval(remainder)


def truncate_to_hour(time: str | Column) -> Column:
    """Round a timestamp down to the start of the hour."""
    return floor_time(time, timedelta(hours=1))


def epoch_micros(time: str | Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (_to_column(time) - expr(_EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_epoch_micros(micros: str | Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC TIMESTAMP_NTZ."""
    return expr(_EPOCH) + _micros_interval(_to_column(micros))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, including the fractional part."""
    return (epoch_micros(end) - epoch_micros(start)) / 1e6


def as_instant(time: str | Column) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to TIMESTAMP, the only type that supports watermarks."""
    return timestamp_micros(epoch_micros(time))


def as_utc(instant: str | Column) -> Column:
    """Convert a TIMESTAMP to a UTC TIMESTAMP_NTZ."""
    return from_epoch_micros(unix_micros(instant))


def utc_now() -> Column:
    """Return the current query or micro-batch time as a UTC TIMESTAMP_NTZ."""
    return as_utc(current_timestamp())


def _micros_interval(micros: Column) -> Column:
    return expr("INTERVAL 1 MICROSECOND") * micros


def _to_column(value: str | Column) -> Column:
    return col(value) if isinstance(value, str) else value
