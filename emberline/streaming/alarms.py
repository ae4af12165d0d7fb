"""Stateful streaming jobs that process each sensor's readings in event-time order.

Each takes input streams, an output table path and a directory for its checkpoint and state.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import MAX_TIMESTAMP_MS, HOUR, MINUTE
from emberline.functions.values import is_finite
from emberline.operators.alarms import (
    detect_overheat_episodes,
    detect_sharp_rises,
    detect_inactivity_gaps,
)
from emberline.operators.alerts import ALERT_COLUMNS, confirm_alerts
from emberline.operators.keys import get_latest_per_key, filter_by_keys
from emberline.operators.readings import MEASUREMENT_COLUMNS, filter_valid_readings
from emberline.operators.smoothing import with_smoothed
from emberline.schemas import MESSAGE_POSITION_SCHEMA
from emberline.sinks.tables import KeyedTable, Table
from emberline.streaming.event_time import ALLOWED_DISORDER_MS
from emberline.streaming.job import StreamJob
from emberline.streaming.ordered import FinalizedBatch, process_in_event_time_order

_READING_KEY_SCHEMA = "reading_id bigint, sensor_id string, reading_timestamp timestamp"
_READING_SCHEMA = f"{_READING_KEY_SCHEMA}, reading_value double"
_ALERT_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, sensor_id string, alert_time timestamp"


class ReadingProcessor(ABC):
    """Base class for jobs that process finite readings with a sensor ID and write to `table`."""

    table: Table
    state_dir: str

    def job(self, readings: DataFrame, ticks: DataFrame | None = None) -> StreamJob:
        """Build the job for a stream of readings. `ticks` advance event time while it is idle."""
        valid_readings = filter_valid_readings(readings).select(*MEASUREMENT_COLUMNS)
        return process_in_event_time_order(
            valid_readings, "reading_timestamp", self.advance, self.state_dir, ticks
        )

    @abstractmethod
    def advance(self, batch: FinalizedBatch) -> None:
        """Write the results and updated state for one finalized event-time interval."""


def _get_latest_per_sensor(readings: DataFrame) -> DataFrame:
    return get_latest_per_key(
        readings, ["sensor_id"], ["reading_timestamp", "reading_id"]
    )


class OverheatAlarm(ReadingProcessor):
    """Upserts overheat episodes as they open and close. Keeps the open episodes as state."""

    SCHEMA = (
        "sensor_id string, first_reading_id bigint, opened_at timestamp, closed_at timestamp, "
        "readings bigint, peak_value double"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        open_at: float = 50,
        close_below: float = 45,
    ):
        keys = ["sensor_id", "first_reading_id", "opened_at"]
        self.table = KeyedTable(spark, path, self.SCHEMA, keys)
        self.state_dir = state_dir
        self.open_at = open_at
        self.close_below = close_below
        self._open = Table(spark, f"{state_dir}/open_episodes", self.SCHEMA)

    def advance(self, batch: FinalizedBatch) -> None:
        open_episodes = self._open.read(before=batch.name)
        continued_episodes = filter_by_keys(open_episodes, batch.rows, ["sensor_id"])
        # Most sensors are neither hot nor in an open episode, so avoid sorting their readings.
        hot_readings = batch.rows.filter(F.col("reading_value") >= self.open_at)
        candidate_sensors = hot_readings.select("sensor_id").union(
            open_episodes.select("sensor_id")
        )
        readings = filter_by_keys(batch.rows, candidate_sensors, ["sensor_id"])
        episodes = detect_overheat_episodes(
            readings, self.open_at, self.close_below, continued_episodes
        )
        self.table.upsert(episodes, batch.name)
        still_open = self.table.read_load(batch.name).filter(
            F.col("closed_at").isNull()
        )
        unchanged_episodes = open_episodes.join(
            continued_episodes.select("sensor_id"), "sensor_id", "left_anti"
        )
        self._open.replace(unchanged_episodes.unionByName(still_open), batch.name)


class RiseAlarm(ReadingProcessor):
    """Appends a warning for each sharp rise. Keeps each sensor's latest reading as state."""

    SCHEMA = f"{_READING_KEY_SCHEMA}, rise double, elapsed_ms bigint"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        min_rise: float = 8,
        within_ms: int = HOUR,
    ):
        self.table = Table(spark, path, self.SCHEMA)
        self.state_dir = state_dir
        self.min_rise = min_rise
        self.within_ms = within_ms
        self._last = KeyedTable(
            spark, f"{state_dir}/last_readings", _READING_SCHEMA, ["sensor_id"]
        )

    def advance(self, batch: FinalizedBatch) -> None:
        readings = batch.rows.select(*MEASUREMENT_COLUMNS)
        seeded_readings = readings.unionByName(
            self._last.read(before=batch.name, matching=readings)
        )
        self.table.append(
            detect_sharp_rises(seeded_readings, self.min_rise, self.within_ms),
            batch.name,
        )
        self._last.upsert(_get_latest_per_sensor(readings), batch.name)


class Smoother(ReadingProcessor):
    """Appends each reading's smoothed temperature. Keeps the latest one per sensor as state."""

    SCHEMA = f"{_READING_KEY_SCHEMA}, smoothed double"

    def __init__(
        self, spark: SparkSession, path: str, state_dir: str, weight: float = 0.2
    ):
        self.table = Table(spark, path, self.SCHEMA)
        self.state_dir = state_dir
        self.weight = weight
        self._levels = KeyedTable(
            spark, f"{state_dir}/levels", self.SCHEMA, ["sensor_id"]
        )

    def advance(self, batch: FinalizedBatch) -> None:
        # Smoothing starts from the first value, so seed each series with its last smoothed value.
        last_smoothed = self._levels.read(before=batch.name, matching=batch.rows)
        seeded_readings = batch.rows.unionByName(
            last_smoothed.withColumnRenamed("smoothed", "reading_value")
        )
        is_new = F.unix_millis("reading_timestamp") >= batch.from_ms
        self.table.append(
            with_smoothed(seeded_readings, self.weight).filter(is_new), batch.name
        )
        self._levels.upsert(
            _get_latest_per_sensor(self.table.read_load(batch.name)), batch.name
        )


class SilenceAlarm:
    """Upserts an inactivity gap once other sensors' messages advance time past the threshold,
    and again when the sensor resumes. Keeps each sensor's last-seen time as state."""

    SCHEMA = "sensor_id string, last_seen timestamp, resumed_at timestamp"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        longer_than_ms: int = 3 * HOUR,
    ):
        self.table = KeyedTable(spark, path, self.SCHEMA, ["sensor_id", "last_seen"])
        self.state_dir = state_dir
        self.longer_than_ms = longer_than_ms
        self._seen = KeyedTable(
            spark,
            f"{state_dir}/last_seen",
            "sensor_id string, seen_at timestamp",
            ["sensor_id"],
        )

    def job(self, readings: DataFrame, ticks: DataFrame | None = None) -> StreamJob:
        """Build the job, treating each decoded message as a heartbeat at its broker time."""
        heartbeats = readings.select(
            "sensor_id", F.col("broker_time").alias("seen_at")
        ).dropna()
        return process_in_event_time_order(
            heartbeats, "seen_at", self.advance, self.state_dir, ticks
        )

    def advance(self, batch: FinalizedBatch) -> None:
        heartbeats = batch.rows
        seen_at_ms = F.unix_millis("seen_at")
        history = self._seen.stored(before=batch.name)
        now_ms = batch.until_ms
        if now_ms >= MAX_TIMESTAMP_MS - ALLOWED_DISORDER_MS:
            # End of input must not count as inactivity, so cap the time at the last heartbeat.
            now_ms = (
                heartbeats.unionByName(history).agg(F.max(seen_at_ms)).first()[0] or 0
            )
        now, min_seen_at, max_seen_at = (
            F.timestamp_millis(F.lit(ms))
            for ms in (
                now_ms,
                batch.from_ms - self.longer_than_ms,
                now_ms - self.longer_than_ms,
            )
        )
        # Only sensors that sent a heartbeat or timed out in this interval can have updates.
        timeout_candidates = history.filter(
            F.col("seen_at").between(min_seen_at, max_seen_at)
        )
        last_seen = self._seen.read(
            before=batch.name, matching=heartbeats.unionByName(timeout_candidates)
        )
        self.table.upsert(
            detect_inactivity_gaps(
                heartbeats.unionByName(last_seen), self.longer_than_ms, now
            ),
            batch.name,
        )
        latest_heartbeats = heartbeats.groupBy("sensor_id").agg(
            F.max("seen_at").alias("seen_at")
        )
        self._seen.upsert(latest_heartbeats, batch.name)


class AlertConfirmer:
    """Appends the smoke alerts that coincide with a hot reading from the same sensor.

    An alert is buffered only until the reading watermark passes the end of its join window.
    A hot reading is kept in state until the alert watermark passes the end of its join window.
    """

    SCHEMA = f"{_ALERT_SCHEMA}, hot_readings bigint, peak_value double"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        state_dir: str,
        hot_from: float = 50,
        within_ms: int = 10 * MINUTE,
    ):
        self.table = Table(spark, path, self.SCHEMA)
        self.state_dir = state_dir
        self.hot_from = hot_from
        self.within_ms = within_ms
        self._recent = Table(spark, f"{state_dir}/hot_readings", _READING_SCHEMA)
        self._waiting = Table(spark, f"{state_dir}/waiting_alerts", _ALERT_SCHEMA)
        self._newest = Table(spark, f"{state_dir}/newest_alert", "alert_time timestamp")

    def job(
        self, alerts: DataFrame, readings: DataFrame, ticks: DataFrame | None = None
    ) -> StreamJob:
        """Build the job that joins the two streams, either of which may run ahead of the other."""
        is_hot = is_finite("reading_value") & (F.col("reading_value") >= self.hot_from)
        return process_in_event_time_order(
            readings.select(*MEASUREMENT_COLUMNS),
            "reading_timestamp",
            self.advance,
            self.state_dir,
            ticks,
            wanted=is_hot,
            alongside=[alerts.select(*ALERT_COLUMNS)],
        )

    def advance(self, batch: FinalizedBatch, new_alerts: DataFrame) -> None:
        name = batch.name
        alert_time_ms = F.unix_millis("alert_time")
        hot_readings = batch.rows.unionByName(self._recent.read(before=name))
        alerts = new_alerts.unionByName(self._waiting.read(before=name))
        is_window_closed = alert_time_ms + self.within_ms < batch.until_ms
        if not alerts.filter(is_window_closed).isEmpty():
            self.table.append(
                confirm_alerts(
                    alerts.filter(is_window_closed), hot_readings, self.within_ms
                ),
                name,
            )
        self._waiting.replace(alerts.filter(~is_window_closed), name)

        alert_times = new_alerts.select("alert_time").union(
            self._newest.read(before=name)
        )
        self._newest.replace(
            alert_times.agg(F.max("alert_time").alias("alert_time")), name
        )
        alert_watermark_ms = (
            self._newest.read().select(alert_time_ms - ALLOWED_DISORDER_MS).scalar()
        )
        window_end_ms = F.unix_millis("reading_timestamp") + self.within_ms
        is_expired = (window_end_ms < alert_watermark_ms) & (
            window_end_ms < batch.until_ms - self.within_ms
        )
        self._recent.replace(hot_readings.filter(~is_expired.eqNullSafe(True)), name)
