"""Stateful alarms and live views that persist per-sensor state across batches and restarts."""

from pyspark.sql import DataFrame, SparkSession

from emberline.operators.readings import MEASUREMENT_COLUMNS
from emberline.plans.inputs import Playback
from emberline.streaming.alarms import (
    AlertConfirmer,
    OverheatAlarm,
    ReadingProcessor,
    RiseAlarm,
    SilenceAlarm,
    Smoother,
)
from emberline.streaming.live_tables import SensorStatus


def stream_overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alarm at 50 degrees and clear it below 45, using hysteresis to prevent flapping.

    Returns one row per episode. `closed_at` is null if the episode is still open at the end.
    """
    return _run_processor_on_archive(
        spark, data_dir, OverheatAlarm, "stream_overheat_episodes"
    )


def stream_rate_of_rise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn on an eight-degree rise between a sensor's consecutive readings within an hour.

    This detects a fire while the absolute temperature is still in the normal range.
    """
    return _run_processor_on_archive(spark, data_dir, RiseAlarm, "stream_rate_of_rise")


def stream_smoothed_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an exponential moving average of each sensor's temperature.

    The smoothing factor is 0.2 per reading, regardless of the time between readings.
    """
    return _run_processor_on_archive(
        spark, data_dir, Smoother, "stream_smoothed_temperature"
    )


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sensors that sent no readings for over three hours, and when they resumed.

    Uses arrival time so that clock skew cannot mask an outage. `resumed_at` is null for an
    ongoing outage.
    """
    playback = Playback(spark, data_dir, "stream_silent_sensors")
    alarm = SilenceAlarm(spark, playback.path("table"), playback.path("state"))
    playback.play(alarm.job(playback.reading_stream(["sensor_id"]), playback.ticks()))
    return alarm.table.read()


def stream_confirmed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escalate smoke alerts whose sensor read at least 50 degrees within ten minutes of the alert.

    Each alert is written once, with the distinct count and peak value of the matching readings.
    """
    playback = Playback(spark, data_dir, "stream_confirmed_alerts")
    confirmer = AlertConfirmer(spark, playback.path("table"), playback.path("state"))
    readings = playback.punctual_reading_stream(MEASUREMENT_COLUMNS)
    playback.play(confirmer.job(playback.alert_stream(), readings, playback.ticks()))
    return confirmer.table.read()


def stream_sensor_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each sensor's latest temperature and cumulative smoke alerts.

    Readings are ordered by event time, so a late reading never overwrites a newer one.
    """
    playback = Playback(spark, data_dir, "stream_sensor_status")
    status = SensorStatus(spark, playback.path("table"))
    readings = playback.reading_stream(MEASUREMENT_COLUMNS)
    playback.play(status.job(readings, playback.alert_stream(), playback.checkpoint))
    return status.read()


def _run_processor_on_archive(
    spark: SparkSession,
    data_dir: str,
    processor_cls: type[ReadingProcessor],
    job_name: str,
) -> DataFrame:
    playback = Playback(spark, data_dir, job_name, halving="archived_readings")
    processor = processor_cls(spark, playback.path("table"), playback.path("state"))
    playback.play(processor.job(playback.archive_stream(), playback.ticks()))
    return processor.table.read()
