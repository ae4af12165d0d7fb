"""Test the readings topic audit jobs against Python reference implementations."""

import math
import statistics
from itertools import pairwise, product

from emberline.plans.audits import jobs
from tests.support.fleet import position
from tests.support.rows import DAY, SECOND, assert_same_rows, group_rows


def get_readings_with_high_watermarks(fleet) -> list[tuple[dict, int]]:
    """Pair readings with their partition's max prior event time, skipping each partition's first."""
    pairs, high_watermarks = [], {}
    for reading in sorted(fleet.decoded, key=position):
        partition = reading["topic_partition"]
        event_time = reading["reading_timestamp"]
        if partition in high_watermarks:
            pairs.append((reading, high_watermarks[partition]))
        high_watermarks[partition] = max(
            event_time, high_watermarks.get(partition, event_time)
        )
    return pairs


def window_end(reading: dict, seconds: int) -> int:
    return (reading["reading_timestamp"] // (seconds * SECOND) + 1) * seconds * SECOND


def test_late_reading_audit(spark, fleet):
    expected = []
    for reading, high_watermark in get_readings_with_high_watermarks(fleet):
        event_time = reading["reading_timestamp"]
        watermark = high_watermark - 5 * SECOND
        if event_time < watermark:
            lateness = watermark - event_time, window_end(reading, 10) <= watermark
            expected.append(
                (*position(reading), reading["sensor_id"], event_time, *lateness)
            )
    assert_same_rows(jobs.late_reading_audit(spark, fleet.path), expected)


def test_watermark_delay_tradeoff(spark, fleet):
    pairs = get_readings_with_high_watermarks(fleet)
    total = len(fleet.decoded)
    expected = []
    for window, delay in product((10, 60, 3600), (0, 1, 5, 30, 120, 3600)):
        dropped = sum(
            window_end(r, window) <= max_time - delay * SECOND for r, max_time in pairs
        )
        expected.append((window, delay, total, dropped, dropped / total))
    assert_same_rows(jobs.watermark_delay_tradeoff(spark, fleet.path), expected)


def test_wrong_clock_sensors(spark, fleet):
    archived = []
    deduplicated = {
        reading["reading_id"]: reading for reading in fleet.archive
    }.values()
    for bucket in group_rows(
        deduplicated, lambda reading: reading["reading_id"] >> 10
    ).values():
        median_time = math.floor(
            statistics.median(r["reading_timestamp"] for r in bucket)
        )
        archived += [reading | {"broker_time": median_time} for reading in bucket]
    expected = []
    sources = ("topic", fleet.decoded_with_relays, 5 * SECOND), (
        "archive",
        archived,
        2 * DAY,
    )
    for origin, source, max_lead in sources:
        for sensor, readings in group_rows(source, "sensor_id").items():
            skews = [
                reading["reading_timestamp"] - reading["broker_time"]
                for reading in readings
            ]
            violations = sum(skew > max_lead for skew in skews), sum(
                skew < -2 * DAY for skew in skews
            )
            if any(violations):
                expected.append(
                    (origin, sensor, len(skews), *violations, min(skews), max(skews))
                )
    assert_same_rows(jobs.wrong_clock_sensors(spark, fleet.path), expected)


def test_wrong_clock_sensors_flags_only_archived_sensors_years_ahead(spark, data_root):
    archive_df = spark.read.parquet(
        str(data_root / "sf0.1" / "archived_readings.parquet")
    )
    expected_df = (
        archive_df.filter("year(reading_timestamp) > 2030")
        .select("sensor_id")
        .distinct()
    )
    actual_df = jobs.wrong_clock_sensors(spark, str(data_root / "sf0.1"))
    actual_df = actual_df.filter("origin = 'archive' AND ahead > 0").select("sensor_id")
    assert set(actual_df.collect()) == set(expected_df.collect()) != set()


def test_schema_usage_report(spark, fleet):
    subjects = {
        row["schema_id"]: row["subject_name"] for row in fleet.table("writer_schemas")
    }
    by_schema = group_rows(
        (m for m in fleet.messages if m["schema_id"] is not None), "schema_id"
    )
    expected = []
    for schema_id in subjects.keys() | by_schema.keys():
        messages = by_schema.get(schema_id, [])
        sensors = [
            message["sensor_id"] for message in messages if not message["reason"]
        ]
        times = [message["broker_time"] for message in messages]
        counts = len(messages), len(sensors), len(set(sensors) - {None})
        time_range = min(times, default=None), max(times, default=None)
        expected.append((schema_id, subjects.get(schema_id), *counts, *time_range))
    assert_same_rows(jobs.schema_usage_report(spark, fleet.path), expected)


def test_reading_id_gaps(spark, fleet):
    ids = sorted({reading["reading_id"] for reading in fleet.archive + fleet.decoded})
    expected = [(a + 1, b - 1, b - a - 1) for a, b in pairwise(ids) if b - a > 1]
    assert_same_rows(jobs.reading_id_gaps(spark, fleet.path), expected)
