"""Test the vectorized Avro codec against known bytes and a row-by-row reference codec."""

import json
import struct
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from emberline.formats.avro_encoder import encode_bodies
from emberline.formats.avro_schema import READING_SCHEMA, parse_reading_layout
from emberline.operators.messages import (
    decode_messages,
    encode_messages,
    inspect_messages,
    migrate_messages,
)
from emberline.schemas import MESSAGE_SCHEMA, READING, READING_FIELDS
from tests.support import avro
from tests.support.odd_fleet import WRITER_SCHEMAS
from tests.support.rows import to_dataframe, assert_same_rows

EXAMPLE_READING = (1, None, 1000, 1.5, None, "7")
EXAMPLE_BODY = bytes.fromhex("02 00 d00f 02 000000000000f83f 00 02 02 37")
LAYOUTS = {
    schema_id: parse_reading_layout(json.dumps(avro.record_schema(fields)))
    for schema_id, fields in WRITER_SCHEMAS.items()
}

optional_text = st.none() | st.binary(max_size=200)
readings = st.fixed_dictionaries(
    {
        "reading_id": st.integers(-(2**31), 2**31 - 1),
        "reading_guid": optional_text,
        "reading_timestamp": st.integers(avro.YEAR_1_MS, avro.YEAR_10000_MS - 1),
        "reading_value": st.none() | st.floats(allow_nan=False, width=32),
        "reading_description": optional_text,
        "sensor_id": optional_text,
    }
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)
STUB_REGISTRY = SimpleNamespace(layouts=lambda ids: LAYOUTS)


def encode_rows(rows: list[dict]) -> list[bytes]:
    dtypes = pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.binary(), pa.binary()
    columns = (
        pa.array([r[name] for r in rows], dtype)
        for name, dtype in zip(READING_FIELDS, dtypes)
    )
    return encode_bodies(*columns).to_pylist()


def test_encodes_and_decodes_known_bytes(spark):
    message = avro.frame_message(1, EXAMPLE_BODY)
    messages_df = encode_messages(
        to_dataframe(spark, [EXAMPLE_READING], READING), schema_id=1
    )
    assert_same_rows(messages_df, [(1, message)])
    registry = SimpleNamespace(
        layouts=lambda ids: {1: parse_reading_layout(json.dumps(READING_SCHEMA))}
    )
    assert_same_rows(
        decode_messages(messages_df, registry).select(*READING_FIELDS),
        [EXAMPLE_READING],
    )


@deterministic_settings
@given(st.lists(readings, max_size=20))
def test_encoding_matches_reference_codec(rows):
    assert encode_rows(rows) == [avro.write_message(row)[5:] for row in rows]


def test_encoding_canonicalizes_nan():
    (noncanonical_nan,) = struct.unpack(">d", bytes.fromhex("fff8000000000123"))
    (body,) = encode_rows(
        [dict(zip(READING_FIELDS, (0, None, 0, noncanonical_nan, None, None)))]
    )
    assert body[4:12][::-1].hex() == "7ff8000000000000"


@st.composite
def damaged_messages(draw):
    """Generate synthetic messages, most with a corrupted byte range in the body."""
    schema_id = draw(st.sampled_from(list(WRITER_SCHEMAS)))
    record = {"calibrated": True, "sample": b"\x01", **draw(readings)}
    message = avro.write_message(record, schema_id, WRITER_SCHEMAS[schema_id])
    start = draw(st.integers(5, len(message)))
    end = draw(st.sampled_from([start, start + 1, len(message)]))
    noise = draw(st.binary(max_size=2) | st.just(b"\xff" * 11))
    return message[:start] + noise + message[end:]


@pytest.mark.parametrize(
    "changes, resolves",
    [
        (
            {"reading_value": "int", "reading_timestamp": "int", "sensor_id": "bytes"},
            True,
        ),
        ({"reading_id": ["null", "int"]}, True),
        ({"reading_guid": None, "reading_value": None}, True),
        ({"reading_id": "long"}, False),
        ({"reading_id": None}, False),
        ({"reading_timestamp": "double"}, False),
        ({"sensor_id": "int"}, False),
        ({"extra": "NoSuchType"}, False),
    ],
)
def test_writer_schema_resolution(changes, resolves):
    fields = {
        name: dtype
        for name, dtype in (avro.READING_FIELD_TYPES | changes).items()
        if dtype
    }
    assert (
        parse_reading_layout(json.dumps(avro.record_schema(fields))) is not None
    ) == resolves


@pytest.mark.parametrize(
    "text", ["", "not json", '"string"', "[]", '{"type": "record"}']
)
def test_invalid_record_schema_does_not_resolve(text):
    assert parse_reading_layout(text) is None


def test_schema_migration_is_idempotent(spark):
    payload = avro.write_message(
        dict(zip(READING_FIELDS, EXAMPLE_READING)), -3, WRITER_SCHEMAS[-3]
    )
    messages_df = to_dataframe(spark, [(0, 0, 0, payload)], MESSAGE_SCHEMA)
    migrated_df = migrate_messages(inspect_messages(messages_df, STUB_REGISTRY), 1)
    remigrated_df = migrate_messages(inspect_messages(migrated_df, STUB_REGISTRY), 1)
    assert_same_rows(
        migrated_df, [(0, 0, 0, -3, avro.frame_message(1, EXAMPLE_BODY), True)]
    )
    assert_same_rows(
        remigrated_df, [(0, 0, 0, 1, avro.frame_message(1, EXAMPLE_BODY), False)]
    )
