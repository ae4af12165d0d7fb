"""Dashboards and rankings built from the archive, alerts and sensor metadata."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import fleet
from emberline.operators.readings import filter_valid_readings
from emberline.operators.zones import roll_up_zones
from emberline.plans.inputs import Recording
from emberline.sinks.tables import save_table
from emberline.workspace import new_job_folder

FIRST_REPORTED_DAY = date(2025, 3, 3)
LAST_REPORTED_DAY = date(2025, 3, 7)


def telemetry_hourly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save temperature, smoke alerts and pressure per sensor and hour as one dashboard table.

    Only hours with a reading or an alert are included. Pressure is the current lookup value.
    """
    recording = Recording(spark, data_dir)
    hourly_overview = fleet.build_hourly_overview(
        recording.usable_archive(),
        recording.alerts(),
        recording.table("sensor_pressure"),
    )
    return save_table(hourly_overview, new_job_folder(spark, "telemetry_hourly_wide"))


def fleet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sensor counts, readings, temperature and alerts by model and team, with subtotals.

    Only registered sensors are included. `rollup_level` distinguishes a subtotal from a null model
    or team.
    """
    recording = Recording(spark, data_dir)
    return fleet.aggregate_by_model_and_team(
        recording.table("sensor_info"), recording.usable_archive(), recording.alerts()
    )


def sensor_availability(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_REPORTED_DAY,
    last_day: date = LAST_REPORTED_DAY,
) -> DataFrame:
    """Report each registered sensor's daily coverage and longest gap, even if it has no readings.

    Readings count regardless of their value, and gaps are clipped to day boundaries.
    """
    recording = Recording(spark, data_dir)
    return fleet.compute_daily_availability(
        recording.table("sensor_info"), recording.archive(), first_day, last_day
    )


def hottest_sensors_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each team's ten hottest sensors per day.

    Sensors are ranked by peak temperature, with ties broken by sensor number. `peak_time` is when
    the peak was first reached.
    """
    recording = Recording(spark, data_dir)
    readings = filter_valid_readings(recording.archive())
    return fleet.rank_hottest_sensors_per_team(
        recording.table("sensor_info"), readings, places=10
    )


def zone_peer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that deviate by more than five degrees from their peers in the same room.

    Each sensor's hourly median is compared with the median across the room's sensors, provided at
    least three reported. Outliers are candidates for recalibration.
    """
    recording = Recording(spark, data_dir)
    readings = recording.usable_archive()
    return fleet.find_peer_outliers(
        recording.table("sensor_info"), readings, min_peers=3, tolerance=5.0
    )


def zone_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sensor counts and temperatures through the site hierarchy, from rooms to sites.

    The hierarchy may be of any depth. Zones whose parent links form a cycle share the same totals.
    """
    recording = Recording(spark, data_dir)
    return roll_up_zones(
        recording.table("site_zones"),
        recording.table("sensor_info"),
        recording.usable_archive(),
    )
