"""The Avro schema for readings, and resolution of writer schemas against it."""

import json

READING_SCHEMA = {
    "type": "record",
    "name": "SensorReading",
    "namespace": "example.telemetry",
    "fields": [
        {"name": "reading_id", "type": "int"},
        {"name": "reading_guid", "type": ["null", "string"], "default": None},
        {
            "name": "reading_timestamp",
            "type": {"type": "long", "logicalType": "timestamp-millis"},
        },
        {"name": "reading_value", "type": ["null", "double"], "default": None},
        {"name": "reading_description", "type": ["null", "string"], "default": None},
        {"name": "sensor_id", "type": ["null", "string"], "default": None},
    ],
}

# Message framing: the magic byte, a four-byte big-endian schema ID, then the record body.
MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5

# The writer types that Avro's promotion rules accept for each field of a reading.
_NULLABLE_TEXT_TYPES = {"null", "string", "bytes"}
ACCEPTED_TYPES = {
    "reading_id": {"int"},
    "reading_guid": _NULLABLE_TEXT_TYPES,
    "reading_timestamp": {"int", "long"},
    "reading_value": {"null", "int", "long", "float", "double"},
    "reading_description": _NULLABLE_TEXT_TYPES,
    "sensor_id": _NULLABLE_TEXT_TYPES,
}

_PRIMITIVES = ("null", "boolean", "int", "long", "float", "double", "bytes", "string")

# A type name plus the metadata needed to skip a value: a size, an item type or member types.
WireType = tuple[str, object]
Layout = tuple[tuple[str, WireType], ...]


def parse_reading_layout(schema_json: str) -> Layout | None:
    """Return a writer schema's field names and wire types, or None if invalid or incompatible."""
    named_types: dict[str, WireType] = {}
    try:
        fields = json.loads(schema_json)["fields"]
        writer_fields = {
            field["name"]: _resolve_wire_type(field["type"], named_types)
            for field in fields
        }
    except (ValueError, KeyError, TypeError):
        return None
    for name, accepted_types in ACCEPTED_TYPES.items():
        kind, members = writer_fields.get(name, ("null", None))
        writer_types = {member[0] for member in members} if kind == "union" else {kind}
        if not writer_types & accepted_types:
            return None
    return tuple(writer_fields.items())


def _resolve_wire_type(
    schema: str | list | dict, named_types: dict[str, WireType]
) -> WireType:
    if isinstance(schema, str):
        return (
            (schema, None)
            if schema in _PRIMITIVES
            else named_types[schema.rpartition(".")[2]]
        )
    if isinstance(schema, list):
        return "union", tuple(
            _resolve_wire_type(branch, named_types) for branch in schema
        )
    match schema["type"]:
        case "array":
            return "array", _resolve_wire_type(schema["items"], named_types)
        case "map":
            return "array", (
                "record",
                (("string", None), _resolve_wire_type(schema["values"], named_types)),
            )
        case "record":
            wire_type = "record", tuple(
                _resolve_wire_type(field["type"], named_types)
                for field in schema["fields"]
            )
        case "enum":
            wire_type = "enum", len(schema["symbols"])
        case "fixed":
            wire_type = "fixed", int(schema["size"])
        case other:
            return _resolve_wire_type(other, named_types)
    named_types[schema["name"].rpartition(".")[2]] = wire_type
    return wire_type
