"""Time arithmetic in epoch milliseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Bounds well outside the years 1 to 9999, but still within Spark's timestamp range.
MIN_TIMESTAMP_MS = -10_000_000 * DAY
MAX_TIMESTAMP_MS = 10_000_000 * DAY

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_millis(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - _EPOCH) // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a timezone-aware datetime to a timestamp literal."""
    return F.timestamp_millis(F.lit(to_millis(dt)))


def interval_text(duration_ms: int) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{duration_ms} milliseconds"


def floor_to(number: Column, step: int | Column) -> Column:
    """Round `number` down (toward negative infinity) to a multiple of `step`."""
    return number - F.pmod(number, step)


def bucket_start(time: Column | str, size_ms: int) -> Column:
    """Return the start of the epoch-aligned bucket containing `time`."""
    return F.timestamp_millis(floor_to(F.unix_millis(time), size_ms))


def add_millis(time: Column | str, offset_ms: int) -> Column:
    """Add `offset_ms` milliseconds to `time`."""
    return F.timestamp_millis(F.unix_millis(time) + offset_ms)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from `start` to `end`; negative if `end` is earlier."""
    return F.unix_millis(end) - F.unix_millis(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of `time`."""
    return F.date_from_unix_date(F.floor(F.unix_millis(time) / DAY).cast("int"))


def day_start_ms(day: Column | str) -> Column:
    """Return midnight UTC at the start of `day` in epoch milliseconds."""
    return F.unix_date(day).cast("bigint") * DAY
