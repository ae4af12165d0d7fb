"""Parsing and validation helpers for sensor IDs, measured values and text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept padded strings such as " 7", which are not valid sensor IDs.
_SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Sentinel values a sensor reports when a temperature measurement fails.
ERROR_CODES = (-127.0, 85.0)


def as_column(column: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def sensor_number(sensor_id: Column | str = "sensor_id") -> Column:
    """Parse a sensor ID ("007" and "+7" both give 7); return null if it is not a 32-bit integer."""
    text = as_column(sensor_id)
    return F.when(text.rlike(_SIGNED_DIGITS), text.try_cast("int")).cast("bigint")


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinities, null for null. Supports Parquet predicate pushdown."""
    number = as_column(value)
    return (number > float("-inf")) & (number < float("inf"))


def is_error_code(value: Column | str) -> Column:
    """Check whether a value is an error code indicating a failed measurement."""
    return as_column(value).isin(*ERROR_CODES)


def decode_utf8_lenient(payload: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(as_column(payload).cast("string"))


def lower_hex(payload: Column | str) -> Column:
    """Encode bytes as a lowercase hex string."""
    return F.lower(F.hex(payload))
