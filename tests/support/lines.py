"""Character-level line protocol codec, implemented independently of the library's regexes."""

import math
import re
from decimal import Decimal


def escape_text(text: str, special_chars: str = "\\, =") -> str:
    newline_escapes = {"\n": "\\n", "\r": "\\r"}
    return "".join(
        "\\" + c if c in special_chars else newline_escapes.get(c, c) for c in text
    )


def format_decimal(value: float) -> str:
    text = format(Decimal(repr(value)), "f")
    return text if "." in text else text + ".0"


def format_tags(tags: dict[str, str]) -> str:
    def escape(text: str) -> str:
        return "".join("\\" + c if c in "\\,=" else c for c in text)

    return ",".join(f"{escape(key)}={escape(tags[key])}" for key in sorted(tags))


def storable_tags(point_write: dict) -> dict[str, str]:
    pairs = (
        (tag["tag_key"], tag["tag_value"])
        for tag in point_write["tag_set"] or []
        if tag
    )
    return {key: value for key, value in pairs if key and value}


def write_line(measurement: str, tags: dict, fields: dict, timestamp_ms: int) -> str:
    series_key = [escape_text(measurement, "\\, ")]
    series_key += [
        f"{escape_text(key)}={escape_text(tags[key])}" for key in sorted(tags)
    ]
    field_set = [
        f"{escape_text(key)}={format_decimal(value) if isinstance(value, float) else f'{value}i'}"
        for key, value in sorted(fields.items())
    ]
    return f"{','.join(series_key)} {','.join(field_set)} {timestamp_ms}"


def read_line(text: str) -> tuple[str, dict, dict, int]:
    """Parse a line into (measurement, tags, fields, timestamp). Raise ValueError if invalid."""
    symbols = re.findall(r"\\.|.", text, re.DOTALL)
    series_key, field_set, timestamp = _split_symbols(symbols, " ")
    measurement, *tags = _split_symbols(series_key, ",")
    if not re.fullmatch("[0-9]{1,13}", "".join(timestamp)):
        raise ValueError("bad time")
    return (
        _parse_name(measurement),
        {
            _parse_name(key): _parse_name(value)
            for key, value in (_split_symbols(tag, "=") for tag in tags)
        },
        {
            _parse_name(k): _parse_number(v)
            for k, v in (_split_symbols(f, "=") for f in _split_symbols(field_set, ","))
        },
        int("".join(timestamp)),
    )


def _split_symbols(symbols: list[str], separator: str) -> list[list[str]]:
    parts = [[]]
    for symbol in symbols:
        if symbol == separator:
            parts.append([])
        else:
            parts[-1].append(symbol)
    return parts


def _parse_name(symbols: list[str]) -> str:
    if not symbols:
        raise ValueError("empty name")
    return "".join(
        {"\\n": "\n", "\\r": "\r"}.get(symbol, symbol[-1]) for symbol in symbols
    )


def _parse_number(symbols: list[str]) -> int | float:
    text = "".join(symbols)
    if re.fullmatch("-?[0-9]+i", text) and -(2**63) <= int(text[:-1]) < 2**63:
        return int(text[:-1])
    if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text) and math.isfinite(
        float(text)
    ):
        return float(text)
    raise ValueError("bad number")
