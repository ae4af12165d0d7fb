"""Telemetry ingestion pipeline from the topics to the time-series store.

readings -> decode -+-> temperature points ----------+
                    +-> pressure lookup -> points ---+-> store
                    +-> quarantine -> redrive -------+
alerts ---------------> smoke points ----------------+
"""

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.files import HadoopFileSystem
from emberline.functions.time import interval_text
from emberline.operators.alerts import parse_alerts
from emberline.operators.messages import (
    select_decoded_readings,
    inspect_messages,
    rejected,
)
from emberline.operators.points import (
    to_pressure_points,
    to_smoke_points,
    to_temperature_points,
)
from emberline.operators.pressure import with_pressure
from emberline.schemas import ARRIVAL_COLUMNS
from emberline.sinks.point_store import PointSink, Quarantine
from emberline.sources.pressure import PressureSource, fetch_pressure_rows
from emberline.sources.registry import SchemaRegistry
from emberline.sources.topics import Topic
from emberline.streaming.account import PartitionMetrics
from emberline.streaming.event_time import ALLOWED_DISORDER_MS
from emberline.streaming.job import StreamJob, cached

READINGS_TOPIC = "readings"
ALERTS_TOPIC = "smoke"

# Approximate batch size per core when processing a backlog, so that each batch fits in the cache.
BATCH_BYTES_PER_CORE = 16 << 20
BATCH_MESSAGES_PER_CORE = 500_000

_POINT_FIELDS = ("sensor_id", "reading_timestamp", "reading_value")


@dataclass(frozen=True)
class ReadingFeed:
    """The readings topic and its processing options. Omit `pressure` to skip pressure lookups."""

    topic: Topic
    registry: SchemaRegistry
    quarantine: Quarantine
    pressure: PressureSource | None = None
    temperature: bool = True

    def inspect(self, messages_df: DataFrame) -> DataFrame:
        """Decode messages, keeping the raw payload only for those that fail."""
        inspected_df = inspect_messages(messages_df, self.registry, _POINT_FIELDS)
        has_failed = F.col("reason").isNotNull()
        return inspected_df.withColumn("payload", F.when(has_failed, F.col("payload")))

    def points(self, inspected_df: DataFrame) -> DataFrame:
        """Convert decoded messages to points, querying the pressure table for their sensors."""
        readings_df = select_decoded_readings(inspected_df)
        point_dfs = [to_temperature_points(readings_df)] if self.temperature else []
        if self.pressure:
            lookup_keys_df = readings_df.select("sensor_id", *ARRIVAL_COLUMNS)
            point_dfs.append(
                to_pressure_points(
                    with_pressure(
                        lookup_keys_df,
                        fetch_pressure_rows(self.pressure, lookup_keys_df),
                    )
                )
            )
        return reduce(DataFrame.unionByName, point_dfs)

    def redrive(self, store: PointSink) -> None:
        """Retry messages quarantined for an unknown schema, and write those that now decode.

        Points keep their original arrival metadata, so they never overwrite newer ones. Messages
        leave the quarantine only after the write, so an interrupted redrive is safe to rerun.
        """
        is_unknown_schema = F.col("reason").eqNullSafe("unknown_schema")
        pending_df = (
            self.quarantine.read()
            .filter(is_unknown_schema)
            .select(*ARRIVAL_COLUMNS, "payload")
        )
        with cached(self.inspect(pending_df).filter(~is_unknown_schema)) as resolved_df:
            if not resolved_df.isEmpty():
                store.write(
                    self.points(resolved_df).withColumn("redriven", F.lit(True))
                )
                self.quarantine.upsert(resolved_df)


@dataclass(frozen=True)
class IngestPipeline:
    """Writes points from one or both topics to `store`, recording metrics in `account` if set.

    Both topics share one query and one checkpoint. A point depends only on its message, never on
    processing time, so a replayed batch writes the same points. Schemas and pressures are fetched
    on demand, so changes are picked up without a restart.
    """

    store: PointSink
    readings: ReadingFeed | None = None
    alerts: Topic | None = None
    account: PartitionMetrics | None = None

    @property
    def topics(self) -> dict[str, Topic]:
        """The configured topics by name, in the order the job reads them."""
        topics = {
            READINGS_TOPIC: self.readings and self.readings.topic,
            ALERTS_TOPIC: self.alerts,
        }
        return {name: topic for name, topic in topics.items() if topic}

    def job(self, spark: SparkSession, checkpoint: str) -> StreamJob:
        """Build the ingestion job, which saves its progress in the `checkpoint` directory.

        The first job built for a checkpoint pins each topic's starting offsets.
        """
        first_df, *other_dfs = (
            self._stream(spark, topic_name, checkpoint) for topic_name in self.topics
        )
        stream_df = (
            first_df.unionByName(*other_dfs, allowMissingColumns=True)
            if other_dfs
            else first_df
        )
        return StreamJob.per_batch(stream_df, self._land, checkpoint)

    def _stream(
        self, spark: SparkSession, topic_name: str, checkpoint: str
    ) -> DataFrame:
        topic = self.topics[topic_name]
        messages_df = topic.stream(spark)
        event_time = F.col("broker_time")
        is_valid = F.col("payload").isNotNull()
        if topic_name == READINGS_TOPIC:
            messages_df = self.readings.inspect(messages_df)
            event_time = F.col("reading_timestamp")
            is_valid = F.col("reason").isNull()
        is_skipped = _is_before_start(
            spark, topic, f"{checkpoint}/start-{topic_name}.json"
        )
        extra_columns = {
            "is_skipped": is_skipped,
            "event_time": F.when(is_valid & ~is_skipped, event_time),
        }
        # There are no stateful operators here, so the watermark only tracks progress and drops no rows.
        annotated_df = messages_df.withColumns(
            {**extra_columns, "topic": F.lit(topic_name)}
        )
        return annotated_df.withWatermark(
            "event_time", interval_text(ALLOWED_DISORDER_MS)
        )

    def _land(self, messages_df: DataFrame, batch_name: str) -> None:
        # All branches share the cached batch, so the topics are fetched and decoded only once.
        with cached(messages_df) as batch_df:
            included_df = batch_df.filter(~F.col("is_skipped"))
            point_dfs = []
            if self.readings:
                readings_df = included_df.filter(F.col("topic") == READINGS_TOPIC)
                self.readings.quarantine.upsert(rejected(readings_df), batch_name)
                point_dfs.append(self.readings.points(readings_df))
            if self.alerts:
                point_dfs.append(
                    to_smoke_points(
                        parse_alerts(included_df.filter(F.col("topic") == ALERTS_TOPIC))
                    )
                )
            self.store.write(reduce(DataFrame.unionByName, point_dfs), batch_name)
            if self.account:
                self.account.enter(batch_df, batch_name)


def _is_before_start(spark: SparkSession, topic: Topic, offsets_path: str) -> Column:
    """Flag messages before the starting offsets, which are saved to `offsets_path` on first use."""
    fs = HadoopFileSystem(spark, offsets_path)
    if not fs.exists(offsets_path):
        fs.write_text(offsets_path, json.dumps(topic.offsets_to_skip(spark)))
    skipped_offsets = F.from_json(
        F.lit(fs.read_text(offsets_path)), "map<string, bigint>"
    )
    last_skipped_offset = skipped_offsets.cast("map<bigint, bigint>")[
        F.col("topic_partition")
    ]
    return (F.col("topic_offset") <= last_skipped_offset).eqNullSafe(True)
