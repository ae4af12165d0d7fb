"""Test store jobs that cannot be expressed in SQL against Python reference implementations."""

from statistics import fmean

from emberline.plans.store import jobs
from tests.support import lines
from tests.support.fleet import arrival, is_usable
from tests.support.rows import HOUR, assert_same_rows, group_rows, is_finite


def test_pressure_points(spark, fleet):
    expected = [
        (
            "sensor_pressure",
            r["sensor_id"],
            r["broker_time"],
            "pressure",
            value,
            None,
            *arrival(r),
        )
        for r in fleet.decoded
        if is_finite(value := fleet.pressure(r["sensor_id"]))
    ]
    assert_same_rows(jobs.pressure_points(spark, fleet.path), expected)


def test_write_points(spark, fleet):
    latest_fields = {
        (sensor, reading["reading_timestamp"]): {
            "temperature": reading["reading_value"]
        }
        for sensor, readings in fleet.series.items()
        for reading in readings
    }
    expected = [
        (
            lines.write_line(
                "temperature_readings", {"sensor": sensor}, fields, timestamp
            ),
        )
        for (sensor, timestamp), fields in latest_fields.items()
        if sensor
    ]
    assert_same_rows(jobs.write_points(spark, fleet.path), expected)


def test_points_to_lines(spark, fleet):
    expected = []
    for write in fleet.table("point_writes"):
        fields = {
            field["field_key"]: field["field_value"]
            for field in (write["int_fields"] or []) + (write["float_fields"] or [])
            if field and field["field_key"] and is_finite(field["field_value"])
        }
        if fields:
            tags = lines.storable_tags(write)
            line = lines.write_line(
                write["measurement"], tags, fields, write["point_time"]
            )
            expected.append((write["write_id"], line))
    assert_same_rows(jobs.points_to_lines(spark, fleet.path), expected)


def test_import_spooled_lines(spark, fleet):
    expected = []
    for row in fleet.table("spooled_lines"):
        if not row["line_text"] or row["line_text"].startswith("#"):
            continue
        try:
            measurement, tags, fields, timestamp = lines.read_line(row["line_text"])
        except ValueError:
            continue
        for key, value in fields.items():
            typed_values = (value, None) if isinstance(value, float) else (None, value)
            expected.append(
                (
                    row["line_id"],
                    measurement,
                    lines.format_tags(tags),
                    timestamp,
                    key,
                    *typed_values,
                )
            )
    assert_same_rows(
        jobs.import_spooled_lines(spark, fleet.path), expected, tolerance=0
    )


def test_refreshed_rollup_matches_full_recomputation(spark, fleet):
    deduplicated = {}
    for is_streamed, readings in enumerate((fleet.archive, fleet.decoded)):
        for reading in readings:
            deduplicated.setdefault(
                reading["reading_id"], reading | {"streamed": is_streamed}
            )
    by_sensor_hour = group_rows(
        filter(is_usable, deduplicated.values()),
        lambda r: (r["sensor_id"], r["reading_timestamp"] // HOUR * HOUR),
    )
    expected = []
    for key, readings in by_sensor_hour.items():
        values = [reading["reading_value"] for reading in readings]
        streamed_count = sum(reading["streamed"] for reading in readings)
        expected.append(
            (*key, len(values), streamed_count, fmean(values), min(values), max(values))
        )
    assert_same_rows(jobs.refresh_hourly_rollup(spark, fleet.path), expected)
