"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from emberline.plans.estimates import jobs
from tests.support.fleet import is_usable, sensor_number
from tests.support.lines import storable_tags
from tests.support.rows import HOUR, to_rows, millis_to_date, group_rows


def assert_estimate_close(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_quantiles(row: dict, probabilities: dict, values: list) -> None:
    values, count = sorted(values), len(values)
    for column, probability in probabilities.items():
        min_rank = bisect_left(values, row[column]) + 1
        max_rank = bisect_right(values, row[column])
        tolerance = 0.005 * count + 1
        assert min_rank <= max_rank, "a quantile must be one of the values"
        assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_series_cardinality(spark, fleet):
    daily_writes = group_rows(
        fleet.table("point_writes"),
        lambda w: (w["measurement"], millis_to_date(w["point_time"])),
    )
    for row in to_rows(jobs.approx_series_cardinality(spark, fleet.path)):
        writes = daily_writes.pop((row["measurement"], row["point_date"]))
        series = {frozenset(storable_tags(write).items()) for write in writes}
        assert row["writes"] == len(writes)
        assert_estimate_close(row["series_estimate"], len(series))
    assert not daily_writes


def test_temperature_quantiles(spark, fleet):
    daily_values = {}
    for reading in filter(is_usable, fleet.archive):
        if sensor := fleet.sensors.get(sensor_number(reading["sensor_id"])):
            key = sensor["sensor_model"], millis_to_date(reading["reading_timestamp"])
            daily_values.setdefault(key, []).append(reading["reading_value"])
    for row in to_rows(jobs.approx_temperature_quantiles(spark, fleet.path)):
        values = daily_values.pop((row["sensor_model"], row["reading_date"]))
        assert row["readings"] == len(values)
        assert_quantiles(
            row, {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}, values
        )
    assert not daily_values


def test_delivery_delay(spark, fleet):
    by_hour = group_rows(
        fleet.decoded, lambda reading: reading["broker_time"] // HOUR * HOUR
    )
    for row in to_rows(jobs.approx_delivery_delay(spark, fleet.path)):
        delays = [
            r["broker_time"] - r["reading_timestamp"]
            for r in by_hour.pop(row["hour_start"])
        ]
        assert (row["messages"], row["over_5s"]) == (
            len(delays),
            sum(d > 5000 for d in delays),
        )
        assert_quantiles(row, {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}, delays)
    assert not by_hour


def test_active_sensors(spark, fleet):
    sensor_readings = (
        reading for reading in fleet.archive if reading["sensor_id"] is not None
    )
    by_hour = group_rows(
        sensor_readings, lambda reading: reading["reading_timestamp"] // HOUR * HOUR
    )
    sensors = {
        hour: {r["sensor_id"] for r in readings} for hour, readings in by_hour.items()
    }
    rows = to_rows(jobs.approx_active_sensors(spark, fleet.path))
    assert sorted(row["hour_start"] for row in rows) == sorted(by_hour)
    for row in rows:
        hour = row["hour_start"]
        active_24h = set().union(
            *(sensors.get(hour - lag * HOUR, ()) for lag in range(24))
        )
        assert row["received"] == len(by_hour[hour])
        assert_estimate_close(row["active_hour"], len(sensors[hour]))
        assert_estimate_close(row["active_day"], len(active_24h))
