"""The telemetry ingestion pipeline and its components, run on a replay of the recorded topics."""

import math
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.credentials import Credentials
from emberline.functions.time import HOUR, timestamp_literal
from emberline.operators.keys import get_earliest_per_key
from emberline.plans.inputs import Playback, Recording
from emberline.schemas import MESSAGE_POSITION_SCHEMA, READING
from emberline.sinks.destinations import (
    DEFAULT_DATABASE,
    FolderDestination,
    MirroredDestination,
    open_destination,
)
from emberline.sinks.line_batches import LineBatchSink, read_line_batches
from emberline.sinks.point_store import PointSink, PointStore
from emberline.sinks.tables import Table
from emberline.sources.pressure import PressureSource
from emberline.sources.registry import RegistryTable, SchemaRegistry
from emberline.sources.topics import (
    FolderTopic,
    StartingOffsets,
    Topic,
    get_last_offsets,
)
from emberline.streaming.account import PartitionMetrics
from emberline.streaming.archive import Archive
from emberline.streaming.followers import stream_readings_to_table, skip_backlog
from emberline.streaming.ingest import BATCH_BYTES_PER_CORE, IngestPipeline, ReadingFeed
from emberline.streaming.job import StreamJob
from emberline.streaming.monitor import ProgressMonitor
from emberline.streaming.replay import (
    split_at_times,
    split_by_interval,
    split_at_millis,
)

PLANNED_STOP = datetime(2025, 3, 9, tzinfo=UTC)
FIRST_START = datetime(2025, 3, 8, 12, tzinfo=UTC)
RESTART = datetime(2025, 3, 9, 6, tzinfo=UTC)
EARLIER_CONSUMER_STOP = datetime(2025, 3, 7, tzinfo=UTC)


def telemetry_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    readings: Topic | None = None,
    alerts: Topic | None = None,
    registry: SchemaRegistry | None = None,
    pressure: PressureSource | None = None,
    store_path: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Stream both topics into one store of temperature, pressure and smoke points.

    Each recorded source can be overridden by one with its own address and credentials. A
    micro-batch is triggered and checkpointed every five seconds until the topics are idle. Returns
    one row per measurement, sensor and timestamp, from the last message to arrive. Undecodable
    messages go to a quarantine table.
    """
    playback = Playback(spark, data_dir, "telemetry_ingest")
    store = PointStore(spark, store_path or playback.path("store"))
    feed = ReadingFeed(
        readings or _build_rate_limited_topic(playback, "reading_messages"),
        registry or playback.registry,
        playback.quarantine,
        pressure or playback.pressure,
    )
    pipeline = IngestPipeline(
        store, feed, alerts or _build_rate_limited_topic(playback, "smoke_messages")
    )
    job = pipeline.job(spark, checkpoint or playback.checkpoint)
    playback.play(job, StreamJob.run_until_idle)
    return store.points()


def consumer_takeover(
    spark: SparkSession,
    data_dir: str,
    readings_start: StartingOffsets = "latest",
    alerts_start: StartingOffsets | None = None,
    takeover_time: datetime = FIRST_START,
) -> DataFrame:
    """Take over both live topics at separate starting offsets and report per-partition metrics.

    By default, the readings backlog is skipped and alerts resume where the previous consumer
    stopped. On restart, checkpointed offsets take precedence. Returns each partition's counts,
    offsets, watermark and watermark lag relative to arrival time.
    """
    playback = Playback(
        spark,
        data_dir,
        "consumer_takeover",
        split_at_times(takeover_time, PLANNED_STOP),
    )
    if alerts_start is None:
        is_consumed = F.col("broker_time") < timestamp_literal(EARLIER_CONSUMER_STOP)
        alerts_start = get_last_offsets(
            playback.table("smoke_messages").filter(is_consumed)
        )
    readings_topic = replace(
        _build_rate_limited_topic(playback, "reading_messages"), start=readings_start
    )
    pipeline = IngestPipeline(
        PointStore(spark, playback.path("store")),
        ReadingFeed(
            readings_topic, playback.registry, playback.quarantine, playback.pressure
        ),
        replace(
            _build_rate_limited_topic(playback, "smoke_messages"), start=alerts_start
        ),
        PartitionMetrics(spark, playback.path("account")),
    )
    playback.replay.deliver(before=takeover_time)
    playback.play(pipeline.job(spark, playback.checkpoint))
    return pipeline.account.report()


def redrive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages into the store once their writer schema is registered.

    Schemas are replayed alongside the topic at their registration times, and quarantined messages
    are retried after each registration. Recovered points are flagged as `redriven` and never
    overwrite newer points.
    """
    recording = Recording(spark, data_dir)
    max_broker_time = (
        recording.table("reading_messages").select(F.max("broker_time")).scalar()
    )
    registrations = recording.table("schema_registrations")
    schemas = recording.table("writer_schemas").join(registrations, "schema_id", "left")
    schemas = schemas.filter(
        ~(F.col("registered_at") > max_broker_time).eqNullSafe(True)
    )
    registration_times_ms = schemas.agg(
        F.collect_set(F.unix_millis("registered_at"))
    ).first()[0]

    playback = Playback(
        spark, data_dir, "redrive_quarantine", split_at_millis(registration_times_ms)
    )
    registry_topic = playback.replay.topic("registry", schemas, "registered_at")
    registry = RegistryTable(spark, registry_topic.path)
    feed = replace(
        _build_reading_feed(playback), registry=registry, pressure=playback.pressure
    )
    store = PointStore(spark, playback.path("store"))

    def drain_and_redrive(job: StreamJob) -> None:
        job.drain()
        feed.redrive(store)

    playback.play(
        IngestPipeline(store, feed).job(spark, playback.checkpoint), drain_and_redrive
    )
    is_redriven = F.col("redriven").eqNullSafe(True).alias("redriven")
    return store.read().select(
        "measurement", "sensor", "point_time", "float_value", is_redriven
    )


def temperature_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings into the store as temperature points timestamped with their event time.

    Late readings are accepted. A reading without a finite value never overwrites a point. For
    readings with the same sensor and timestamp, the latest arrival is kept.
    """
    playback = Playback(spark, data_dir, "temperature_ingest")
    store = PointStore(spark, playback.path("store"))
    playback.play(
        IngestPipeline(store, _build_reading_feed(playback)).job(
            spark, playback.checkpoint
        )
    )
    return _select_point_field(store, "float_value", "temperature")


def pressure_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the sensor's pressure for each streamed reading, timestamped with its arrival time.

    Every reading with a numeric sensor id produces a point, regardless of its value. The id is
    stored without normalization.
    """
    playback = Playback(spark, data_dir, "pressure_ingest")
    store = PointStore(spark, playback.path("store"))
    feed = replace(
        _build_reading_feed(playback), pressure=playback.pressure, temperature=False
    )
    playback.play(IngestPipeline(store, feed).job(spark, playback.checkpoint))
    return _select_point_field(store, "float_value", "pressure")


def smoke_alert_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream smoke alerts into the store as points timestamped with their arrival time.

    A point's count is always one: alerts with the same sensor and millisecond overwrite each other.
    """
    playback = Playback(spark, data_dir, "smoke_alert_ingest", halving="smoke_messages")
    store = PointStore(spark, playback.path("store"))
    pipeline = IngestPipeline(
        store, alerts=_build_rate_limited_topic(playback, "smoke_messages")
    )
    playback.play(pipeline.job(spark, playback.checkpoint))
    return _select_point_field(store, "int_value", "alert_count")


@dataclass
class FailingSink:
    """For recovery drills: fails so many times, each time just after the points were written."""

    sink: PointSink
    failures: int = 0

    def write(self, points: DataFrame, name: str | None = None) -> None:
        self.sink.write(points, name)
        if self.failures:
            self.failures -= 1
            raise RuntimeError(
                "recovery drill: failing on purpose before progress is saved"
            )


def telemetry_ingest_recovery(
    spark: SparkSession, data_dir: str, stop: datetime = PLANNED_STOP
) -> DataFrame:
    """Run the pipeline through a planned stop and a crash to test recovery without data loss.

    The first run stores everything that arrived before `stop`. The second fails between writing
    its points and committing its checkpoint, then restarts automatically.
    """
    playback = Playback(
        spark, data_dir, "telemetry_ingest_recovery", split_at_times(stop)
    )
    store = PointStore(spark, playback.path("store"))
    sink = FailingSink(store)
    job = _build_ingest_pipeline(playback, sink).job(spark, playback.checkpoint)

    playback.replay.deliver(before=stop)
    job.run_until_idle()
    playback.replay.deliver()
    sink.failures = 1
    job.run_until_idle()
    playback.discard_deliveries()
    return store.points()


def ingest_progress_monitor(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Log throughput, backlog, watermark and failures while the pipeline processes a backlog.

    The entire recording is available at startup and is consumed in about `num_batches`
    micro-batches. Returns the log, with one row per batch and topic. Also warns if the job falls
    behind.
    """
    playback = Playback(
        spark, data_dir, "ingest_progress_monitor", split_by_interval(8 * HOUR)
    )
    feed = _build_reading_feed(playback)
    alerts_topic = playback.topic("smoke_messages")
    playback.replay.deliver()

    def apply_rate_limit(topic: FolderTopic) -> FolderTopic:
        num_files = len(topic.contents(spark).inputFiles())
        return FolderTopic(
            topic.path, max_files_per_batch=math.ceil(num_files / num_batches)
        )

    feed = replace(feed, topic=apply_rate_limit(feed.topic), pressure=playback.pressure)
    pipeline = IngestPipeline(
        PointStore(spark, playback.path("store")), feed, apply_rate_limit(alerts_topic)
    )
    monitor = ProgressMonitor(spark, playback.path("progress"), pipeline.topics)
    replace(pipeline.job(spark, playback.checkpoint), observer=monitor).drain()
    playback.discard_deliveries()
    return monitor.table.read()


def deliver_point_batches(
    spark: SparkSession,
    data_dir: str,
    url: str | None = None,
    database: str = DEFAULT_DATABASE,
    credentials: Credentials | None = None,
) -> DataFrame:
    """Send streamed temperature and smoke points as gzipped line protocol batches.

    `url` points to a server or a folder and defaults to a new folder. The result is read back from
    the batches, so batches sent to a server are also mirrored to a folder.
    """
    playback = Playback(spark, data_dir, "deliver_point_batches")
    batches_path = playback.path("batches")
    rejected_path = playback.path("refused")
    folder_destination = destination = open_destination(
        spark, url or batches_path, database, credentials, rejected_path
    )
    if not isinstance(destination, FolderDestination):
        folder_destination = open_destination(spark, batches_path, database)
        destination = MirroredDestination(destination, folder_destination)
    alerts_topic = _build_rate_limited_topic(playback, "smoke_messages")
    pipeline = IngestPipeline(
        LineBatchSink(destination), _build_reading_feed(playback), alerts_topic
    )
    playback.play(pipeline.job(spark, playback.checkpoint))
    # A task retry may deliver a line twice, so deduplicate as a store would.
    lines = read_line_batches(spark, folder_destination.folder)
    return get_earliest_per_key(
        lines, ["topic_offset", "topic_partition", "measurement"], ["batch_id"]
    )


def readings_from_latest(
    spark: SparkSession,
    data_dir: str,
    first_start: datetime = FIRST_START,
    downtime: tuple[datetime, datetime] = (PLANNED_STOP, RESTART),
) -> DataFrame:
    """Consume readings from the latest offsets, skipping the backlog on the first start only.

    Messages that arrived before `first_start` are never read. Messages that arrive during
    `downtime` are read, because restarts resume from the checkpoint.
    """
    playback = Playback(
        spark, data_dir, "readings_from_latest", split_at_times(first_start, *downtime)
    )
    topic = playback.topic("reading_messages")
    table = Table(
        spark, playback.path("readings"), f"{MESSAGE_POSITION_SCHEMA}, {READING}"
    )
    job = stream_readings_to_table(topic, playback.registry, table, playback.checkpoint)

    playback.replay.deliver(before=first_start)
    skip_backlog(topic, job)
    playback.play(job)
    return table.read()


def archive_topic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive streamed readings, deduplicating by id across resends, replays and restarts.

    The earliest arrival is kept for each id, even if a lagging partition delivers it last.
    Returns the full archive; `origin` distinguishes pre-existing rows from those of the topic.
    """
    playback = Playback(spark, data_dir, "archive_topic_readings")
    archive = Archive(spark, playback.path("archive"))
    archive.start_from(playback.archive())
    feed = _build_reading_feed(playback)
    playback.play(
        archive.job(feed.topic, feed.registry, feed.quarantine, playback.checkpoint)
    )
    return archive.read()


def _build_reading_feed(playback: Playback) -> ReadingFeed:
    return ReadingFeed(
        _build_rate_limited_topic(playback, "reading_messages"),
        playback.registry,
        playback.quarantine,
    )


def _build_rate_limited_topic(playback: Playback, table: str) -> FolderTopic:
    num_cores = playback.spark.sparkContext.defaultParallelism
    return replace(
        playback.topic(table), max_bytes_per_batch=num_cores * BATCH_BYTES_PER_CORE
    )


def _build_ingest_pipeline(playback: Playback, sink: PointSink) -> IngestPipeline:
    feed = replace(_build_reading_feed(playback), pressure=playback.pressure)
    return IngestPipeline(
        sink, feed, _build_rate_limited_topic(playback, "smoke_messages")
    )


def _select_point_field(store: PointStore, column: str, name: str) -> DataFrame:
    return store.points().select(
        "measurement", "sensor", "point_time", F.col(column).alias(name)
    )
