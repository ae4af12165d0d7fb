"""Test the ingestion jobs against dict-based reference models of the store and archive."""

from collections import Counter

from emberline.plans.ingestion import jobs
from emberline.schemas import POSITION_COLUMNS, READING_FIELDS
from tests.support.deliveries import parametrize_deliveries, with_a_lagging_partition
from tests.support.fleet import position
from tests.support.lines import write_line
from tests.support.rows import (
    SECOND,
    to_rows,
    assert_same_rows,
    millis_to_date,
    group_rows,
    is_finite,
    march_epoch_millis,
    picked,
)


def expected_store(fleet) -> list[tuple]:
    store = {}
    for reading in fleet.decoded:
        sensor = reading["sensor_id"] or None
        pressure = fleet.pressure(reading["sensor_id"])
        if is_finite(value := reading["reading_value"]):
            key = "temperature_readings", sensor, reading["reading_timestamp"]
            store[key] = "temperature", value, None
        if is_finite(pressure):
            store["sensor_pressure", sensor, reading["broker_time"]] = (
                "pressure",
                pressure,
                None,
            )
    for alert in fleet.alerts:
        store["smoke_alerts", alert["sensor_id"] or None, alert["broker_time"]] = (
            "count",
            None,
            1,
        )
    return [(*key, *field) for key, field in store.items()]


def expected_floats(fleet, measurement: str) -> list[tuple]:
    return [
        (*point[:3], point[4])
        for point in expected_store(fleet)
        if point[0] == measurement
    ]


def test_telemetry_ingest(spark, fleet):
    assert_same_rows(
        jobs.telemetry_ingest(spark, fleet.path), expected_store(fleet), tolerance=0
    )


def test_recovery_matches_uninterrupted_run(spark, fleet, caplog):
    assert_same_rows(
        jobs.telemetry_ingest_recovery(spark, fleet.path), expected_store(fleet)
    )
    assert "restart 1 of 3" in caplog.text


@parametrize_deliveries(with_a_lagging_partition)
def test_temperature_ingest(spark, fleet, deliveries):
    expected = expected_floats(fleet, "temperature_readings")
    assert_same_rows(jobs.temperature_ingest(spark, fleet.path), expected)


@parametrize_deliveries(with_a_lagging_partition)
def test_pressure_ingest(spark, fleet, deliveries):
    expected = expected_floats(fleet, "sensor_pressure")
    assert_same_rows(jobs.pressure_ingest(spark, fleet.path), expected)


def test_progress_monitor_counts_all_messages(spark, fleet):
    progress = group_rows(
        to_rows(jobs.ingest_progress_monitor(spark, fleet.path)), "topic"
    )
    message_counts = {
        "readings": len(fleet.messages),
        "smoke": len(fleet.table("smoke_messages")),
    }
    for topic, count in message_counts.items():
        latest = max(progress[topic], key=lambda row: row["batch_id"])
        assert sum(row["messages"] for row in progress[topic]) == count
        assert (latest["consumed"], latest["backlog"], latest["restarts"]) == (
            count,
            0,
            0,
        )
        assert latest["duration_ms"] > 0


def test_deliver_point_batches(spark, fleet):
    def build_row(
        message: dict, measurement: str, fields: dict, time_col: str
    ) -> tuple:
        tags = {"sensor": message["sensor_id"]} if message["sensor_id"] else {}
        return (
            measurement,
            *position(message),
            write_line(measurement, tags, fields, message[time_col]),
        )

    expected = [
        build_row(alert, "smoke_alerts", {"count": 1}, "broker_time")
        for alert in fleet.alerts
    ]
    expected += [
        build_row(
            r,
            "temperature_readings",
            {"temperature": r["reading_value"]},
            "reading_timestamp",
        )
        for r in fleet.decoded
        if is_finite(r["reading_value"])
    ]
    delivered_df = jobs.deliver_point_batches(spark, fleet.path)
    assert_same_rows(delivered_df.drop("batch_id"), expected)
    assert (
        max(Counter(row["batch_id"] for row in to_rows(delivered_df)).values()) <= 1000
    )


def test_readings_from_latest(spark, fleet):
    consumed = [
        reading
        for reading in fleet.decoded
        if reading["broker_time"] >= march_epoch_millis(8, 12)
    ]
    expected = picked(consumed, *POSITION_COLUMNS, *READING_FIELDS)
    assert_same_rows(jobs.readings_from_latest(spark, fleet.path), expected)


def test_archive_topic_readings(spark, fleet):
    archive = {}
    for origin, readings in (("archive", fleet.archive), ("topic", fleet.decoded)):
        for reading in picked(readings, *READING_FIELDS):
            extra = {
                "reading_date": millis_to_date(reading["reading_timestamp"]),
                "origin": origin,
            }
            archive.setdefault(reading["reading_id"], reading | extra)
    assert_same_rows(jobs.archive_topic_readings(spark, fleet.path), archive.values())


def test_redrive_quarantine(spark, fleet):
    registration_times = {
        r["schema_id"]: r["registered_at"] for r in fleet.table("schema_registrations")
    }
    store = {}
    for reading in fleet.decoded:
        registered_at = registration_times.get(reading["schema_id"], 0)
        points = {
            ("temperature_readings", reading["reading_timestamp"]): reading[
                "reading_value"
            ],
            ("sensor_pressure", reading["broker_time"]): fleet.pressure(
                reading["sensor_id"]
            ),
        }
        for (measurement, time), value in points.items():
            if is_finite(value) and registered_at <= fleet.messages[-1]["broker_time"]:
                key = measurement, reading["sensor_id"] or None, time
                store[key] = value, reading["broker_time"] < registered_at
    assert {redriven for _, redriven in store.values()} == {True, False}
    expected = [(*key, *point) for key, point in store.items()]
    assert_same_rows(jobs.redrive_quarantine(spark, fleet.path), expected, tolerance=0)


def test_consumer_takeover(spark, fleet):
    readings = [
        m | {"at": None if m["reason"] else m["reading_timestamp"]}
        for m in fleet.messages
    ]
    alerts = fleet.table("smoke_messages")
    alerts = [
        m | {"at": None if m["payload"] is None else m["broker_time"]} for m in alerts
    ]
    expected = []
    topics = ("readings", readings, march_epoch_millis(8, 12)), (
        "smoke",
        alerts,
        march_epoch_millis(7),
    )
    for topic, messages, start in topics:
        for partition, records in group_rows(messages, "topic_partition").items():
            committed_offset = max(
                (m["topic_offset"] for m in records if m["broker_time"] < start),
                default=-1,
            )
            consumed = [m for m in records if m["topic_offset"] > committed_offset]
            offsets = [m["topic_offset"] for m in consumed]
            event_times = [m["at"] for m in consumed if m["at"] is not None]
            watermark = max(event_times) - 5 * SECOND if event_times else None
            lag = (
                max(m["broker_time"] for m in consumed) - watermark
                if event_times
                else None
            )
            counts = (
                len(records) - len(consumed),
                len(consumed),
                len(consumed) - len(event_times),
            )
            offset_range = min(offsets, default=None), max(offsets, default=None)
            expected.append((topic, partition, *counts, *offset_range, watermark, lag))
    assert_same_rows(jobs.consumer_takeover(spark, fleet.path), expected)
