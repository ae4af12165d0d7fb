"""Tumbling, sliding and session window aggregations over the archive and streams."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.time import HOUR, MINUTE, SECOND
from emberline.functions.values import lower_hex
from emberline.operators import averages
from emberline.operators.messages import decode_messages, encode_messages
from emberline.plans.inputs import Playback, Recording
from emberline.schemas import READING_FIELDS
from emberline.sinks.tables import Table
from emberline.sources.registry import RegistryTable
from emberline.sources.topics import FolderTopic
from emberline.streaming import windows
from emberline.streaming.event_time import ALLOWED_DISORDER_MS
from emberline.streaming.job import StreamJob
from emberline.streaming.replay import split_by_interval

_AVERAGED_FIELDS = ("sensor_id", "reading_timestamp", "reading_value")


def tumbling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly average temperature per sensor from the archive.

    Each average is timestamped with its window end. Nulls are ignored; NaN propagates to the
    average.
    """
    return averages.compute_window_averages(Recording(spark, data_dir).archive(), HOUR)


def sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per sensor over one-hour windows sliding every 15 minutes.

    Each reading falls in four windows, and each average is timestamped with its window end.
    """
    return averages.compute_window_averages(
        Recording(spark, data_dir).archive(), HOUR, 15 * MINUTE
    )


def session_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average temperature per session; a gap of over 30 seconds ends a session.

    Each session is timestamped with its last reading's event time plus the 30-second gap.
    """
    return averages.session_averages(Recording(spark, data_dir).archive(), 30 * SECOND)


def window_average(
    spark: SparkSession, data_dir: str, size_ms: int = MINUTE
) -> DataFrame:
    """Average the archive per sensor and window, and return the result in the reading schema.

    This lets the averages be encoded, exported or converted to points like any other readings.
    """
    archive = Recording(spark, data_dir).archive()
    return averages.averages_as_readings(
        averages.compute_window_averages(archive, size_ms)
    )


def stream_tumbling_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ten-second averages from six-hour batches, dropping readings for closed windows.

    A window closes once an earlier replay batch contained a reading at least five seconds past
    the window end. Its result is then emitted and never updated.
    """
    playback = Playback(
        spark, data_dir, "stream_tumbling_average", split_by_interval(6 * HOUR)
    )
    readings = playback.reading_stream(_AVERAGED_FIELDS)
    means = windows.window_averages(readings, 10 * SECOND, ticks=playback.ticks())
    return playback.play_into_table(means)


def stream_average_with_clock_guard(
    spark: SparkSession,
    data_dir: str,
    size_ms: int = MINUTE,
    max_lead_ms: int = ALLOWED_DISORDER_MS,
) -> DataFrame:
    """Stream one-minute averages, routing future-dated readings to a side output.

    A single reading timestamped ahead of its arrival could advance the watermark enough to close
    every window. Such readings are written to the `ahead` table with their clock skew instead.
    The input includes the relay partitions, which have skewed clocks.
    """
    playback = Playback(
        spark, data_dir, "stream_average_with_clock_guard", split_by_interval(6 * HOUR)
    )
    messages = playback.table("reading_messages").union(
        playback.table("relay_messages")
    )
    topic = playback.replay.topic("readings", messages, "broker_time")
    valid_readings, future_readings = windows.split_by_clock_skew(
        playback.decoded(topic, READING_FIELDS), max_lead_ms
    )
    playback.set_aside(
        future_readings, Table(spark, playback.path("ahead"), future_readings.schema)
    )
    means = windows.window_averages(valid_readings, size_ms, ticks=playback.ticks())
    return playback.play_into_table(means)


def stream_sliding_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each sensor's average over ten-minute windows sliding every five minutes.

    The archive is replayed in event-time order, so there is no late data.
    """
    playback = Playback(
        spark, data_dir, "stream_sliding_average", halving="archived_readings"
    )
    readings = playback.archive_stream()
    means = windows.window_averages(readings, 10 * MINUTE, 5 * MINUTE, playback.ticks())
    return playback.play_into_table(means)


def stream_session_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream session window averages with a 30-minute inactivity gap.

    The archive is replayed in event-time order. A session may span batches and restarts.
    """
    playback = Playback(
        spark, data_dir, "stream_session_average", halving="archived_readings"
    )
    means = windows.session_averages(
        playback.archive_stream(), 30 * MINUTE, playback.ticks()
    )
    return playback.play_into_table(means)


def stream_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed smoke alerts per sensor and minute.

    Unlike the store, this does not deduplicate alerts that share a timestamp.
    """
    playback = Playback(
        spark, data_dir, "stream_alert_counts", halving="smoke_messages"
    )
    counts = windows.alert_counts(playback.alert_stream(), MINUTE, playback.ticks())
    return playback.play_into_table(counts)


def average_republish(
    spark: SparkSession, data_dir: str, topic: str = "reading_averages"
) -> DataFrame:
    """Publish streamed one-minute averages as framed Avro readings, then consume and decode them.

    Each published reading has id 0, the window end as its timestamp and the average as its value.
    The input is replayed in event-time order, so there is no late data.
    """
    playback = Playback(spark, data_dir, "average_republish")
    registry = RegistryTable(spark, playback.path("registry"))
    output_topic = FolderTopic(playback.path(topic))

    readings = playback.punctual_reading_stream(_AVERAGED_FIELDS)
    means = windows.window_averages(readings, MINUTE, ticks=playback.ticks())
    messages = encode_messages(
        averages.averages_as_readings(means), registry.register(topic)
    )
    playback.play(
        StreamJob.per_batch(messages, output_topic.publish, playback.checkpoint)
    )

    consumed_readings = decode_messages(
        output_topic.contents(spark), registry, strict=True
    )
    return consumed_readings.select(
        *READING_FIELDS, lower_hex("payload").alias("payload_hex")
    )
