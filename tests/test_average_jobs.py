"""Test windowed averages of the readings topic against a row-by-row reference implementation."""

import math
from collections import defaultdict

from emberline.plans.averages import jobs
from emberline.schemas import POSITION_COLUMNS, READING_FIELDS
from tests.support import avro
from tests.support.fleet import position
from tests.support.rows import (
    HOUR,
    MINUTE,
    SECOND,
    to_rows,
    assert_same_rows,
    group_rows,
    picked,
)


def window_end(reading: dict, window_ms: int) -> int:
    return (reading["reading_timestamp"] // window_ms + 1) * window_ms


def expected_streaming_means(readings: list[dict], window_ms: int) -> list[tuple]:
    non_null_readings = [
        reading for reading in readings if reading["reading_value"] is not None
    ]
    windows, watermark = defaultdict(list), -math.inf
    for batch in group_rows(
        non_null_readings, lambda r: r["broker_time"] // (6 * HOUR)
    ).values():
        for reading in batch:
            if (end := window_end(reading, window_ms)) > watermark:
                windows[reading["sensor_id"], end].append(reading["reading_value"])
        watermark = max(
            watermark, *(r["reading_timestamp"] - 5 * SECOND for r in batch)
        )
    assert sum(map(len, windows.values())) < len(non_null_readings)
    return [
        (*key, sum(values) / len(values), len(values))
        for key, values in windows.items()
    ]


def test_stream_tumbling_average_drops_only_readings_in_closed_windows(spark, fleet):
    expected = expected_streaming_means(fleet.decoded, 10 * SECOND)
    assert_same_rows(jobs.stream_tumbling_average(spark, fleet.path), expected)


def test_clock_guard_quarantines_future_and_undecodable_readings(spark, fleet):
    def lead_ms(reading: dict) -> int:
        return reading["reading_timestamp"] - reading["broker_time"]

    readings = fleet.decoded_with_relays
    means_df = jobs.stream_average_with_clock_guard(spark, fleet.path)
    assert_same_rows(
        means_df,
        expected_streaming_means(
            [r for r in readings if lead_ms(r) <= 5 * SECOND], MINUTE
        ),
    )

    output_dir = means_df.inputFiles()[0].rpartition("/table/")[0]
    future_rows = [
        (*position(r), lead_ms(r)) for r in readings if lead_ms(r) > 5 * SECOND
    ]
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/ahead").select(*POSITION_COLUMNS, "lead_ms"),
        future_rows,
    )
    undecodable = (
        m for m in fleet.inspected("reading_messages", "relay_messages") if m["reason"]
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").select(
        *POSITION_COLUMNS, "reason"
    )
    assert_same_rows(quarantine_df, picked(undecodable, *POSITION_COLUMNS, "reason"))


def test_average_republish(spark, fleet):
    non_null_readings = (
        reading for reading in fleet.decoded if reading["reading_value"] is not None
    )
    windows = group_rows(
        non_null_readings, lambda r: (r["sensor_id"], window_end(r, MINUTE))
    )
    expected = [
        (
            0,
            None,
            end,
            sum(r["reading_value"] for r in readings) / len(readings),
            None,
            sensor,
        )
        for (sensor, end), readings in windows.items()
    ]
    published_df = jobs.average_republish(spark, fleet.path)
    assert_same_rows(published_df.drop("payload_hex"), expected)

    schemas = {1: avro.record_schema(avro.READING_FIELD_TYPES)}
    payloads = (bytes.fromhex(row["payload_hex"]) for row in to_rows(published_df))
    decoded = (avro.read_message(payload, schemas) for payload in payloads)
    assert_same_rows(
        published_df.drop("payload_hex"), picked(decoded, *READING_FIELDS), tolerance=0
    )
