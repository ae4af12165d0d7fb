"""Line protocol for the time-series store: `measurement,tag=value field=1.5,count=2i millis`."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.functions.entries import entry
from emberline.functions.values import is_finite

# Escaped separators are masked by percent-encoding before a line is split. Order matters.
_MASKS = {"%": "%25", "\\\\": "%5C", "\\,": "%2C", "\\ ": "%20", "\\=": "%3D"}
_LINE_BREAKS = {"\n": "\\n", "\r": "\\r"}

# Patterns for the parts of a masked line. Possessive quantifiers keep matching linear and avoid
# stack overflows on lines of any length.
_NAME = "[^, =]++"
_NUMBER = r"-?[0-9]++(?:i|(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)"
SERIES = f"[^, ]++(?:,{_NAME}={_NAME})*+"
FIELD_SET = f"{_NAME}={_NUMBER}(?:,{_NAME}={_NUMBER})*+"
EPOCH_MILLIS = "[0-9]{1,13}"


def escape_measurement(name: Column) -> Column:
    """Escape a measurement name for line protocol; equals signs need no escaping."""
    return _escape(name, r"\\, ")


def escape_name(name: Column) -> Column:
    """Escape a tag key, tag value or field key for line protocol."""
    return _escape(name, r"\\, =")


def _escape(text: Column, special_chars: str) -> Column:
    escaped = _replace_each(
        F.regexp_replace(text, f"[{special_chars}]", r"\\$0"), _LINE_BREAKS.items()
    )
    return F.when(text.rlike(rf"[{special_chars}\n\r]"), escaped).otherwise(text)


def mask_escapes(line: Column) -> Column:
    """Mask escape sequences so every remaining comma, space and equals sign is a separator."""
    return _replace_if_escaped(line, _MASKS.items())


def unmask(text: Column) -> Column:
    """Decode a token from a masked line to its unescaped value."""
    line_breaks = [(escape, character) for character, escape in _LINE_BREAKS.items()]
    inverse_masks = [(mask, escape[-1]) for escape, mask in reversed(_MASKS.items())]
    return _replace_if_escaped(text, [*line_breaks, ("\\", ""), *inverse_masks])


def _replace_if_escaped(
    text: Column, replacements: Iterable[tuple[str, str]]
) -> Column:
    has_escapes = text.contains("\\") | text.contains("%")
    return F.when(has_escapes, _replace_each(text, replacements)).otherwise(text)


def _replace_each(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def parse_key_value(pair: Column, parse_value: Callable[[Column], Column]) -> Column:
    """Parse a masked `key=value` pair into a (key, value) struct."""
    key = F.substring_index(pair, "=", 1)
    value = F.substring_index(pair, "=", -1)
    return entry(unmask(key), parse_value(value))


def parse_number(value: Column) -> Column:
    """Parse a well-formed number into `float_value` or `int_value`, both null if out of range."""
    is_integer = value.endswith("i")
    number = value.try_cast("double")
    digits = F.substring_index(value, "i", 1)
    return F.struct(
        F.when(~is_integer & is_finite(number), number).alias("float_value"),
        F.when(is_integer, digits.try_cast("bigint")).alias("int_value"),
    )


def format_integer(value: Column) -> Column:
    """Format an integer field value with the `i` suffix that distinguishes it from a float."""
    return F.concat(value.cast("string"), F.lit("i"))


def format_floats(values: Column) -> Column:
    """Format each element as its shortest round-trip decimal, with a fraction and no exponent.

    A cast is not enough: before Java 19 it emits extra digits, such as 1.9999999999999998E23.
    """

    def format_elements(list_array: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            list_array.offsets, format_plain_decimals(list_array.values)
        )

    return F.arrow_udf(format_elements, "array<string>")(values)


def format_plain_decimals(values: pa.Array) -> pa.Array:
    """Format values using Arrow's shortest representation, expanding any scientific notation."""
    shortest = values.cast(pa.string())
    has_exponent = pc.match_substring(shortest, "e").fill_null(False)
    scientific_values = values.filter(has_exponent).to_numpy()
    expanded = pa.array(
        [np.format_float_positional(x, trim="0") for x in scientific_values],
        pa.string(),
    )
    plain = pc.replace_with_mask(shortest, has_exponent, expanded)
    with_fraction = pc.binary_join_element_wise(plain, "0", ".")
    return pc.if_else(pc.match_substring(plain, "."), plain, with_fraction)
