"""Arithmetic on time-zone-naive timestamps (``timestamp_ntz``).

``timestamp_diff`` and ``date_format`` convert through the session time zone and shift timestamps
that fall in a daylight-saving gap, so these functions subtract the timestamps directly.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import dayofmonth, lit, month, substring, year

from carelake.functions.numbers import integer_divide

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 60 * SECONDS_PER_MINUTE
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
EPOCH = date(1970, 1, 1)


def timestamp_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def utc_now() -> Column:
    """Return the current UTC time as a literal, so all rows and retries see the same value."""
    return timestamp_literal(datetime.now(UTC).replace(tzinfo=None, microsecond=0))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds; negative if ``end`` is before ``start``."""
    return (end - start).cast("bigint")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(timestamp_literal(EPOCH), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of ``to_epoch_seconds``."""
    return timestamp_literal(EPOCH) + seconds.cast("interval second")


def minutes_between(start: Column, end: Column) -> Column:
    """Return the elapsed minutes, truncated toward zero."""
    return integer_divide(seconds_between(start, end), SECONDS_PER_MINUTE)


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed hours, truncated toward zero."""
    return integer_divide(seconds_between(start, end), SECONDS_PER_HOUR)


def years_between(start: Column, end: Column) -> Column:
    """Return the completed years between two dates.

    In non-leap years, the anniversary of 29 February is 1 March.
    """
    return integer_divide(_date_to_int(end) - _date_to_int(start), 10_000).cast("int")


def format_year_month(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def _date_to_int(date_col: Column) -> Column:
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)
