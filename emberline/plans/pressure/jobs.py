"""Jobs for pressure table snapshots, lookups, replication and history."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.fleet import with_sensor_details
from emberline.operators.pressure import (
    compute_pressure_correlation,
    build_pressure_intervals,
    pressure_snapshot,
    with_pressure,
)
from emberline.plans.inputs import Playback, Recording
from emberline.schemas import MESSAGE_POSITION_SCHEMA
from emberline.sinks.tables import Table, save_table
from emberline.sources.pressure import PressureSource, fetch_pressure_rows
from emberline.streaming.followers import stream_pressure_as_of_arrival
from emberline.streaming.live_tables import PressureReplica
from emberline.workspace import new_job_folder

PRESSURE_LOOKUP_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, sensor_id string, pressure double"
ENRICHED_SCHEMA = (
    f"{MESSAGE_POSITION_SCHEMA}, sensor_id string, reading_timestamp timestamp, reading_value double, "
    "pressure double, sensor_model string, managed_by string, zone_name string"
)


def pressure_table_snapshot(
    spark: SparkSession,
    data_dir: str,
    source: PressureSource | None = None,
    path: str | None = None,
) -> DataFrame:
    """Save a snapshot of the pressure that a lookup would return for each sensor.

    `source` may be a database instead of the recorded table. If the read fails, the job fails and
    the existing snapshot at `path` is preserved.
    """
    table = (source or Recording(spark, data_dir).pressure).read(spark)
    return save_table(
        pressure_snapshot(table), path or new_job_folder(spark, "pressure_snapshot")
    )


def lookup_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived reading with its sensor's pressure, preserving the row count.

    Non-numeric IDs get null. Numeric IDs get the last matching row's pressure, or 0.0 if unmatched.
    """
    recording = Recording(spark, data_dir)
    readings = recording.archive().select("reading_id", "sensor_id")
    return with_pressure(readings, recording.table("sensor_pressure"))


def lookup_pressure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each streamed reading with the pressure as of its micro-batch's processing time."""
    playback = Playback(spark, data_dir, "lookup_pressure_stream")

    def add_pressure(readings: DataFrame) -> DataFrame:
        return with_pressure(readings, fetch_pressure_rows(playback.pressure, readings))

    return playback.play_readings_through(
        add_pressure, ["sensor_id"], PRESSURE_LOOKUP_SCHEMA
    )


def lookup_pressure_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each streamed reading to the changing pressure table as of its arrival time.

    The change log is replayed alongside the topic. A change takes effect at its own timestamp
    (inclusive), so the result does not depend on micro-batch timing.
    """
    playback = Playback(spark, data_dir, "lookup_pressure_live")
    table = Table(spark, playback.path("table"), PRESSURE_LOOKUP_SCHEMA)
    job = stream_pressure_as_of_arrival(
        playback.topic("reading_messages"),
        playback.registry,
        playback.pressure,
        playback.topic("pressure_changes"),
        table,
        playback.path("state"),
    )
    playback.play(job)
    return table.read()


def stream_enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streamed readings with pressure, sensor model, managing team and room for analysts.

    Each decodable message produces exactly one row; missing details are null.
    """
    playback = Playback(spark, data_dir, "stream_enrich_readings")

    def enrich(readings: DataFrame) -> DataFrame:
        return with_sensor_details(
            with_pressure(readings, fetch_pressure_rows(playback.pressure, readings)),
            playback.table("sensor_info"),
            playback.table("site_zones"),
        )

    fields = ["sensor_id", "reading_timestamp", "reading_value"]
    return playback.play_readings_through(enrich, fields, ENRICHED_SCHEMA)


def merge_pressure_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a replica of the pressure table from its change log, including deletes.

    Changes may be duplicated or out of order; the latest change per sensor wins. Returns one row
    per sensor in the final state.
    """
    playback = Playback(
        spark, data_dir, "merge_pressure_changes", halving="pressure_changes"
    )
    replica = PressureReplica(spark, playback.path("table"))
    replica.start_from(playback.table("sensor_pressure"))
    playback.play(
        replica.job(
            playback.topic("pressure_changes").stream(spark), playback.checkpoint
        )
    )
    return replica.present()


def pressure_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save pressure validity intervals (SCD Type 2) for point-in-time lookups.

    Intervals are [start, end), and a null bound means unbounded. An unchanged value does not start
    a new interval, and a sensor has no interval while deleted.
    """
    recording = Recording(spark, data_dir)
    intervals = build_pressure_intervals(
        recording.table("sensor_pressure"), recording.table("pressure_changes")
    )
    return save_table(intervals, new_job_folder(spark, "pressure_history"))


def temperature_pressure_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-sensor correlation between temperature and the pressure as of each reading.

    Readings with missing or non-finite pressure are excluded, as the lookup default would distort
    the result. The correlation is null for fewer than three pairs or if either series is constant.
    """
    recording = Recording(spark, data_dir)
    return compute_pressure_correlation(
        recording.usable_archive(),
        recording.table("sensor_pressure"),
        recording.table("pressure_changes"),
    )
