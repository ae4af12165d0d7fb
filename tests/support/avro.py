"""Record-at-a-time Avro codec, implemented independently of the library for cross-checking."""

import io
import struct

YEAR_1_MS = -62_135_596_800_000
YEAR_10000_MS = 253_402_300_800_000

NULLABLE_STRING = ["null", "string"]
READING_FIELD_TYPES = {
    "reading_id": "int",
    "reading_guid": NULLABLE_STRING,
    "reading_timestamp": "long",
    "reading_value": ["null", "double"],
    "reading_description": NULLABLE_STRING,
    "sensor_id": NULLABLE_STRING,
}


def record_schema(fields: dict) -> dict:
    field_schemas = [
        {"name": name, "type": avro_type} for name, avro_type in fields.items()
    ]
    return {"type": "record", "name": "SensorReading", "fields": field_schemas}


def encode_varint(value: int) -> bytes:
    remaining = 2 * value if value >= 0 else -2 * value - 1
    octets = []
    while remaining > 127:
        remaining, low_bits = divmod(remaining, 128)
        octets.append(low_bits + 128)
    return bytes([*octets, remaining])


def write_value(avro_type, value) -> bytes:
    if isinstance(avro_type, list):
        branch = next(
            i
            for i, branch_type in enumerate(avro_type)
            if (branch_type == "null") == (value is None)
        )
        return encode_varint(branch) + write_value(avro_type[branch], value)
    if avro_type in ("string", "bytes"):
        data = value.encode() if isinstance(value, str) else value
        return encode_varint(len(data)) + data
    if avro_type in ("int", "long"):
        return encode_varint(value)
    if avro_type == "null":
        return b""
    return struct.pack(
        {"boolean": "?", "float": "<f", "double": "<d"}[avro_type], value
    )


def frame_message(schema_id: int, body: bytes) -> bytes:
    return struct.pack(">bi", 0, schema_id) + body


def write_message(
    reading: dict, schema_id: int = 1, fields: dict = READING_FIELD_TYPES
) -> bytes:
    body = b"".join(
        write_value(avro_type, reading.get(name)) for name, avro_type in fields.items()
    )
    return frame_message(schema_id, body)


def _read_bytes(body: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(body.getvalue()) - body.tell():
        raise ValueError("cut off")
    return body.read(size)


def _read_value(avro_type, body: io.BytesIO):
    if isinstance(avro_type, dict):
        return _read_value(avro_type["type"], body)
    if isinstance(avro_type, list):
        branch = _read_value("long", body)
        if not 0 <= branch < len(avro_type):
            raise ValueError("no such branch")
        return _read_value(avro_type[branch], body)
    if avro_type in ("int", "long"):
        octets = [_read_bytes(body, 1)[0]]
        while octets[-1] > 127:
            octets.append(_read_bytes(body, 1)[0])
        zigzag = sum((octet % 128) * 128**i for i, octet in enumerate(octets))
        max_octets, bits = (5, 32) if avro_type == "int" else (10, 64)
        if len(octets) > max_octets or zigzag >= 2**bits:
            raise ValueError("too large")
        return zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
    if avro_type in ("string", "bytes"):
        return _read_bytes(body, _read_value("long", body)).decode(errors="replace")
    if avro_type == "boolean":
        return (0, 1).index(_read_bytes(body, 1)[0])
    if avro_type == "null":
        return None
    struct_format = {"float": "<f", "double": "<d"}[avro_type]
    return struct.unpack(
        struct_format, _read_bytes(body, struct.calcsize(struct_format))
    )[0]


def read_message(payload: bytes | None, schemas: dict[int, dict]) -> dict:
    """Return `schema_id` and the failure `reason`, plus the six reading fields on success."""
    if payload is None or len(payload) < 5 or payload[0]:
        short_payload_reason = "null_payload" if payload is None else "too_short"
        return {
            "schema_id": None,
            "reason": short_payload_reason if len(payload or b"") < 5 else "bad_magic",
        }
    schema_id = int.from_bytes(payload[1:5], "big", signed=True)
    if schema_id not in schemas:
        return {"schema_id": schema_id, "reason": "unknown_schema"}
    fields = {field["name"]: field["type"] for field in schemas[schema_id]["fields"]}
    if fields.get("reading_id") != "int" or "reading_timestamp" not in fields:
        return {"schema_id": schema_id, "reason": "incompatible_schema"}
    body = io.BytesIO(payload[5:])
    try:
        record = {
            name: _read_value(avro_type, body) for name, avro_type in fields.items()
        }
    except ValueError:
        record = None
    if record is None or not YEAR_1_MS <= record["reading_timestamp"] < YEAR_10000_MS:
        return {"schema_id": schema_id, "reason": "bad_body"}
    return {
        "schema_id": schema_id,
        "reason": None,
        **{name: record.get(name) for name in READING_FIELD_TYPES},
    }
