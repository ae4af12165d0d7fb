"""Test stateful streaming jobs and smoke clustering against Python reference implementations."""

from collections import Counter
from itertools import pairwise

from emberline.plans.alarms import jobs
from emberline.plans.alerts.jobs import smoke_spread_clusters
from tests.support.deliveries import (
    parametrize_deliveries,
    unevenly,
    with_a_lagging_partition,
)
from tests.support.fleet import arrival, is_usable, position, sensor_number
from tests.support.rows import HOUR, MINUTE, assert_same_rows, group_rows


@parametrize_deliveries(unevenly)
def test_stream_smoothed_temperature(spark, fleet, deliveries):
    expected = []
    for sensor, readings in fleet.series.items():
        ewma = None
        for reading in readings:
            value = reading["reading_value"]
            ewma = value if ewma is None else 0.2 * value + 0.8 * ewma
            expected.append(
                (reading["reading_id"], sensor, reading["reading_timestamp"], ewma)
            )
    assert_same_rows(jobs.stream_smoothed_temperature(spark, fleet.path), expected)


@parametrize_deliveries(unevenly)
def test_stream_silent_sensors(spark, fleet, deliveries):
    sensor_readings = [
        reading for reading in fleet.decoded if reading["sensor_id"] is not None
    ]
    now = sensor_readings[-1]["broker_time"]
    expected = []
    for sensor, readings in group_rows(sensor_readings, "sensor_id").items():
        times = [reading["broker_time"] for reading in readings]
        expected += [
            (sensor, last_seen, next_seen)
            for last_seen, next_seen in pairwise([*times, None])
            if (now if next_seen is None else next_seen) - last_seen > 3 * HOUR
        ]
    assert_same_rows(jobs.stream_silent_sensors(spark, fleet.path), expected)


@parametrize_deliveries(unevenly)
def test_stream_confirmed_alerts(spark, fleet, deliveries):
    hot_readings = (
        r for r in fleet.decoded if is_usable(r) and r["reading_value"] >= 50
    )
    hot_by_sensor = group_rows(hot_readings, "sensor_id")
    expected = []
    for alert in fleet.alerts:
        sensor, time = alert["sensor_id"], alert["broker_time"]
        readings = hot_by_sensor.get(sensor, [])
        if matches := [
            r for r in readings if abs(r["reading_timestamp"] - time) <= 10 * MINUTE
        ]:
            ids = {r["reading_id"] for r in matches}
            peak = max(r["reading_value"] for r in matches)
            expected.append((*position(alert), sensor, time, len(ids), peak))
    assert_same_rows(jobs.stream_confirmed_alerts(spark, fleet.path), expected)


@parametrize_deliveries(with_a_lagging_partition)
def test_stream_sensor_status(spark, fleet, deliveries):
    readings = group_rows(filter(is_usable, fleet.decoded), "sensor_id")
    alerts = group_rows(fleet.alerts, "sensor_id")
    expected = []
    for sensor in readings.keys() | alerts.keys():
        latest = max(
            readings.get(sensor, []),
            key=lambda r: (r["reading_timestamp"], arrival(r)),
            default={},
        )
        alert_times = [alert["broker_time"] for alert in alerts.get(sensor, [])]
        latest_fields = latest.get("reading_value"), latest.get("reading_timestamp")
        expected.append(
            (sensor, *latest_fields, len(alert_times), max(alert_times, default=None))
        )
    assert_same_rows(jobs.stream_sensor_status(spark, fleet.path), expected)


def test_smoke_spread_clusters(spark, fleet):
    slot_ms = 5 * MINUTE
    coords = {
        number: (sensor["east_m"], sensor["north_m"])
        for number, sensor in fleet.sensors.items()
        if None not in (sensor["east_m"], sensor["north_m"])
    }
    counts = Counter(
        (alert["broker_time"] // slot_ms * slot_ms, number)
        for alert in fleet.alerts
        if (number := sensor_number(alert["sensor_id"])) in coords
    )
    neighbors = {
        src: [
            dst
            for dst, (x, y) in coords.items()
            if (x - e) ** 2 + (y - n) ** 2 <= 15**2
        ]
        for src, (e, n) in coords.items()
    }
    unvisited, expected = set(counts), []
    while unvisited:
        cluster = [unvisited.pop()]
        for slot, sensor in cluster:
            adjacent = {
                (slot + d, dst)
                for d in (-slot_ms, 0, slot_ms)
                for dst in neighbors[sensor]
            }
            cluster += adjacent & unvisited
            unvisited -= adjacent
        origin, size = min(cluster), len({sensor for _, sensor in cluster})
        expected += [
            (sensor, slot, counts[slot, sensor], *origin, size)
            for slot, sensor in cluster
        ]
    assert_same_rows(smoke_spread_clusters(spark, fleet.path), expected)
