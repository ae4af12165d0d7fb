"""Test the streaming lookups against row-by-row reference implementations."""

from emberline.plans.pressure import jobs
from tests.support.fleet import position, sensor_number
from tests.support.rows import assert_same_rows, group_rows


def test_lookup_pressure_stream(spark, fleet):
    expected = [
        (*position(r), r["sensor_id"], fleet.pressure(r["sensor_id"]))
        for r in fleet.decoded
    ]
    assert_same_rows(jobs.lookup_pressure_stream(spark, fleet.path), expected)


def test_lookup_pressure_live(spark, fleet):
    changelog = sorted(
        fleet.table("pressure_changes"), key=lambda c: (c["changed_at"], c["change_id"])
    )
    changes_by_sensor = group_rows(
        (c for c in reversed(changelog) if c["sensor_id"] is not None), "sensor_id"
    )

    def get_pressure_as_of(reading: dict) -> float | None:
        for change in changes_by_sensor.get(sensor_number(reading["sensor_id"]), []):
            if change["changed_at"] <= reading["broker_time"]:
                return 0.0 if change["is_deleted"] else change["pressure"] or 0.0
        return fleet.pressure(reading["sensor_id"])

    expected = [
        (*position(r), r["sensor_id"], get_pressure_as_of(r)) for r in fleet.decoded
    ]
    assert_same_rows(jobs.lookup_pressure_live(spark, fleet.path), expected)


def test_stream_enrich_readings(spark, fleet):
    zone_names = {
        zone["zone_id"]: zone["zone_name"] for zone in fleet.table("site_zones")
    }

    def enrich_reading(reading: dict) -> tuple:
        sensor = fleet.sensors.get(sensor_number(reading["sensor_id"]), {})
        return (
            *position(reading),
            reading["sensor_id"],
            reading["reading_timestamp"],
            reading["reading_value"],
            fleet.pressure(reading["sensor_id"]),
            sensor.get("sensor_model"),
            sensor.get("managed_by"),
            zone_names.get(sensor.get("zone_id")),
        )

    assert_same_rows(
        jobs.stream_enrich_readings(spark, fleet.path),
        map(enrich_reading, fleet.decoded),
    )
