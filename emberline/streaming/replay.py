"""Replay recorded tables to a streaming job as if they were live input."""

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.files import HadoopFileSystem
from emberline.functions.time import (
    MAX_TIMESTAMP_MS,
    MIN_TIMESTAMP_MS,
    floor_to,
    to_millis,
)
from emberline.session import SMALL_SPLIT_SETTINGS, session_settings
from emberline.sources.topics import FolderTopic
from emberline.streaming.event_time import TICK_SCHEMA
from emberline.workspace import write_parquet

# Maps a row's timestamp to the start time of its delivery, both in epoch milliseconds.
DeliverySchedule = Callable[[Column], Column]

# Cap the file size: a file is often a single row group, which cannot be split across tasks.
ROWS_PER_FILE = 250_000


def split_at_times(*boundaries: datetime) -> DeliverySchedule:
    """Return a schedule that starts a new delivery at each of `boundaries`."""
    return split_at_millis([to_millis(boundary) for boundary in boundaries])


def in_halves(rows: DataFrame, time: str) -> DeliverySchedule:
    """Return a schedule of two deliveries, split at the approximate median `time` of `rows`."""
    median_ms = rows.agg(F.percentile_approx(F.unix_millis(time), 0.5, 100)).first()[0]
    return split_at_millis([median_ms or 0])


def split_by_interval(interval_ms: int) -> DeliverySchedule:
    """Return a schedule with one delivery per epoch-aligned interval."""
    return lambda millis: floor_to(millis, interval_ms)


def split_at_millis(boundaries_ms: list[int]) -> DeliverySchedule:
    """Return a schedule split at `boundaries_ms`; null timestamps go in the first delivery."""

    def get_delivery_start(millis: Column) -> Column:
        candidate_starts = [
            F.when(millis >= start, F.lit(start))
            for start in (MIN_TIMESTAMP_MS, *boundaries_ms)
        ]
        return F.greatest(F.lit(MIN_TIMESTAMP_MS), *candidate_starts)

    return get_delivery_start


class Replay:
    """Partition tables by time into deliveries and publish them to topic folders in sequence.

    Every row is delivered unchanged, exactly once. Deliveries are published in time order, so no
    row is late with respect to the time column used to partition its table.
    """

    def __init__(self, spark: SparkSession, folder: str, schedule: DeliverySchedule):
        self._spark = spark
        self._folder = folder
        self._files = HadoopFileSystem(spark, folder)
        self._deliveries = schedule
        self._waiting: dict[int, list[str]] = {}

    def topic(self, name: str, rows: DataFrame, time: str) -> FolderTopic:
        """Stage `rows` for delivery by their `time` column and return the initially empty topic."""
        staging_path, topic_path = self._paths(name)
        scheduled_df = rows.withColumn(
            "delivery", self._deliveries(F.unix_millis(time))
        )
        file_size_settings = {"spark.sql.files.maxRecordsPerFile": str(ROWS_PER_FILE)}
        with session_settings(self._spark, SMALL_SPLIT_SETTINGS | file_size_settings):
            write_parquet(scheduled_df, staging_path, divided_by="delivery")
        for delivery in self._files.partition_values(staging_path, "delivery"):
            self._waiting.setdefault(int(delivery), []).append(name)
        self._files.make_folder(topic_path)
        return FolderTopic(topic_path, rows.schema.toDDL())

    def ticks(self) -> DataFrame:
        """Return a tick stream that emits the maximum timestamp with the last delivery."""
        self._files.make_folder(f"{self._folder}/ticks")
        return self._spark.readStream.schema(TICK_SCHEMA).json(f"{self._folder}/ticks")

    def deliver(self, before: datetime | None = None) -> None:
        """Publish all pending deliveries, or only those that start earlier than `before`."""
        for delivery in sorted(self._waiting):
            if before is None or delivery < to_millis(before):
                self._publish(delivery)

    def play(self, run_job: Callable[[], None]) -> None:
        """Call `run_job` once per pending delivery; the job stops between calls and must resume."""
        for delivery in sorted(self._waiting)[:-1]:
            self._publish(delivery)
            run_job()
        self.deliver()
        final_tick = json.dumps({"tick_ms": MAX_TIMESTAMP_MS})
        self._files.write_text(f"{self._folder}/ticks/end.json", final_tick)
        run_job()

    def _publish(self, delivery: int) -> None:
        for name in self._waiting.pop(delivery):
            staging_path, topic_path = self._paths(name)
            self._files.publish(
                f"{staging_path}/delivery={delivery}",
                f"{topic_path}/delivery={delivery}",
            )

    def _paths(self, name: str) -> tuple[str, str]:
        return f"{self._folder}/staged/{name}", f"{self._folder}/topics/{name}"
