"""Approximate cardinalities, percentiles and heavy hitters that scale cheaply with data volume."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators import sketches
from emberline.operators.alerts import find_heavy_hitter_sensors
from emberline.operators.readings import filter_valid_readings
from emberline.plans.inputs import Playback, Recording
from emberline.sinks.tables import save_table
from emberline.streaming.windows import delivery_delays
from emberline.workspace import new_job_folder

TEMPERATURE_FRACTIONS = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
DELAY_FRACTIONS = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def approx_series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily series cardinality per measurement to detect tag explosions early.

    A series is a distinct tag set. The write count is exact.
    """
    return sketches.estimate_series_cardinality(
        Recording(spark, data_dir).table("point_writes")
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily temperature percentiles for each sensor model.

    Each percentile is an observed value with a relative rank error of at most 0.1%.
    """
    recording = Recording(spark, data_dir)
    readings = filter_valid_readings(recording.archive())
    return sketches.estimate_model_quantiles(
        recording.table("sensor_info"), readings, TEMPERATURE_FRACTIONS
    )


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly percentiles of the latency from event time to arrival time.

    The total message count and the count of messages delayed by over five seconds are exact.
    """
    playback = Playback(spark, data_dir, "approx_delivery_delay")
    readings = playback.reading_stream(["reading_timestamp"])
    return playback.play_into_table(
        delivery_delays(readings, DELAY_FRACTIONS, playback.ticks())
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save hourly sensor sketches and estimate hourly and daily active sensors from them alone.

    `active_day` is the distinct sensor count over the current hour and the preceding 23.
    """
    hourly_sketches = sketches.build_hourly_sensor_sketches(
        Recording(spark, data_dir).archive()
    )
    return sketches.estimate_active_sensors(
        save_table(hourly_sketches, new_job_folder(spark, "sensor_summaries"))
    )


def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter sensors that send at least 0.1% of all smoke alerts."""
    return find_heavy_hitter_sensors(Recording(spark, data_dir).alerts(), one_in=1000)
