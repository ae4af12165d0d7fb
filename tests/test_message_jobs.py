"""Test the message jobs against a record-at-a-time Avro codec and Python's JSON parser."""

import json
import math
from datetime import datetime, timedelta

import pytest

from emberline.plans.messages import jobs
from emberline.schemas import POSITION_COLUMNS, READING_FIELDS
from tests.support import avro
from tests.support.fleet import position
from tests.support.rows import NAN, to_rows, assert_same_rows, picked


def encode_canonical_message(reading: dict) -> bytes:
    value = reading["reading_value"]
    return avro.write_message(
        {**reading, "reading_value": value if value == value else NAN}
    )


def test_decode_readings(spark, fleet):
    expected = picked(fleet.decoded, *POSITION_COLUMNS, "schema_id", *READING_FIELDS)
    assert_same_rows(jobs.decode_readings(spark, fleet.path), expected, tolerance=0)


def test_strict_decoding_fails_on_the_first_bad_message(spark, fleet):
    with pytest.raises(Exception, match=r"undecodable message \d+:\d+"):
        jobs.decode_readings(spark, fleet.path, strict=True).count()


def test_read_readings(spark, fleet):
    expected = picked(fleet.decoded, *POSITION_COLUMNS, "broker_time", *READING_FIELDS)
    assert_same_rows(jobs.read_readings(spark, fleet.path), expected)


def test_quarantine_bad_messages(spark, fleet):
    expected = [
        (
            *position(m),
            m["reason"],
            m["schema_id"],
            None if payload is None else payload.hex(),
        )
        for m, payload in ((m, m["payload"]) for m in fleet.messages if m["reason"])
    ]
    assert_same_rows(jobs.quarantine_bad_messages(spark, fleet.path), expected)


def test_encode_readings(spark, fleet):
    expected = [
        (reading["reading_id"], encode_canonical_message(reading).hex())
        for reading in fleet.archive
        if -(2**31) <= reading["reading_id"] < 2**31
    ]
    assert_same_rows(jobs.encode_readings(spark, fleet.path), expected)


def test_migrate_message_schema(spark, fleet):
    expected = [
        (
            *position(m),
            m["broker_time"],
            m["schema_id"],
            migrated.hex(),
            migrated != m["payload"],
        )
        for m, migrated in ((m, encode_canonical_message(m)) for m in fleet.decoded)
    ]
    assert_same_rows(jobs.migrate_message_schema(spark, fleet.path), expected)


def test_text_export_round_trips_readings(spark, fleet):
    def to_json_items(reading: dict) -> list:
        timestamp = datetime(1970, 1, 1) + timedelta(
            milliseconds=reading["reading_timestamp"]
        )
        value = reading["reading_value"]
        if value is not None and not math.isfinite(value):
            value = json.dumps(value)
        iso_time = timestamp.isoformat(timespec="milliseconds") + "Z"
        return list(
            (reading | {"reading_timestamp": iso_time, "reading_value": value}).items()
        )

    expected = {
        reading["reading_id"]: to_json_items(reading) for reading in fleet.archive
    }
    lines = to_rows(jobs.readings_to_text(spark, fleet.path))
    assert sorted(r["reading_id"] for r in lines) == sorted(
        r["reading_id"] for r in fleet.archive
    )
    for line in lines:
        assert len(line["reading_text"].splitlines()) == 1
        assert (
            list(json.loads(line["reading_text"]).items())
            == expected[line["reading_id"]]
        )
