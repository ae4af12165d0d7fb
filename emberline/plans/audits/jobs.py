"""Reports on late data, schema usage, gaps, lookup coverage, data quality and store consistency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import DAY, SECOND
from emberline.operators import quality, topic_audits
from emberline.operators.messages import decode_messages
from emberline.operators.point_writes import get_stored_temperatures
from emberline.plans.inputs import Recording
from emberline.schemas import POSITION_COLUMNS
from emberline.streaming.event_time import ALLOWED_DISORDER_MS
from emberline.workspace import materialize

CANDIDATE_WINDOW_SECONDS = (10, 60, 3600)
CANDIDATE_DELAY_SECONDS = (0, 1, 5, 30, 120, 3600)


def late_reading_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readings that arrived behind their partition's watermark, with their lateness.

    The watermark is the maximum event time at earlier offsets minus five seconds. `window_closed`
    indicates whether a ten-second window average would have dropped the reading.
    """
    readings = _materialize_decoded_readings(
        Recording(spark, data_dir), "sensor_id", "reading_timestamp"
    )
    return topic_audits.find_late_readings(
        readings, ALLOWED_DISORDER_MS, window_ms=10 * SECOND
    )


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings that each candidate window size and watermark delay would drop.

    A longer delay drops fewer readings but increases output latency. Returns one row per
    combination.
    """
    readings = _materialize_decoded_readings(
        Recording(spark, data_dir), "reading_timestamp"
    )
    return topic_audits.count_late_drops(
        readings, CANDIDATE_WINDOW_SECONDS, CANDIDATE_DELAY_SECONDS
    )


def wrong_clock_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensors with clock skew: timestamps in the future or over two days in the past.

    Returns one row per `origin` and sensor. For the topic, including relays, event time may be up
    to five seconds ahead of arrival time. For the archive, skew is measured against readings with
    neighbouring ids, with a tolerance of two days in either direction.
    """
    recording = Recording(spark, data_dir)
    messages = recording.table("reading_messages").union(
        recording.table("relay_messages")
    )
    topic_readings = decode_messages(
        messages, recording.registry, ["sensor_id", "reading_timestamp"]
    )
    archived_readings = topic_audits.with_neighbours_time(recording.archive())
    topic_skew = topic_audits.detect_clock_skew(
        topic_readings, "broker_time", ALLOWED_DISORDER_MS, 2 * DAY
    )
    archive_skew = topic_audits.detect_clock_skew(
        archived_readings, "neighbours_time", 2 * DAY, 2 * DAY
    )
    return topic_skew.select(F.lit("topic").alias("origin"), "*").union(
        archive_skew.select(F.lit("archive"), "*")
    )


def schema_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which writer schemas are in use, how many sensors use each, and which are unknown.

    Registered schemas with no messages are included because they can be retired.
    """
    recording = Recording(spark, data_dir)
    inspected_messages = recording.inspected_messages(["sensor_id"])
    return topic_audits.summarize_schema_usage(
        inspected_messages, recording.table("writer_schemas")
    )


def topic_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and offset gaps per partition to detect skew and message loss.

    An offset gap is attributed to the hour of the message that follows it.
    """
    recording = Recording(spark, data_dir)
    readings = recording.table("reading_messages").withColumn(
        "topic", F.lit("readings")
    )
    alerts = recording.table("smoke_messages").withColumn("topic", F.lit("smoke"))
    return topic_audits.compute_partition_health(readings.union(alerts))


def reading_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of reading ids missing from both the archive and the topic.

    Ids are assigned sequentially, so each range represents lost readings.
    """
    recording = Recording(spark, data_dir)
    topic_reading_ids = recording.topic_readings(["reading_id"]).select("reading_id")
    return topic_audits.find_missing_id_ranges(
        recording.archive().select("reading_id").union(topic_reading_ids)
    )


def lookup_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each sensor id's pressure lookup matches, is ambiguous or silently defaults.

    The `outcome` is not_numeric, no_row, null_pressure, ambiguous (multiple rows) or found.
    """
    recording = Recording(spark, data_dir)
    return quality.compute_lookup_coverage(
        recording.archive(), recording.table("sensor_pressure")
    )


def stray_id_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List non-canonical ids, such as 007, that split a sensor's readings across stored series."""
    return quality.find_noncanonical_ids(Recording(spark, data_dir).archive())


def sensor_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, invalid values and timestamp collisions per sensor and day.

    `overwritten` counts the finite readings the store would lose because they share a timestamp.
    """
    return quality.compute_daily_quality(Recording(spark, data_dir).archive())


def store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store's temperature points with the expected points derived from the archive.

    Reports matching, differing, missing and unexpected points per sensor and day.
    """
    recording = Recording(spark, data_dir)
    expected = quality.compute_expected_temperatures(recording.archive())
    return quality.reconcile(
        expected, get_stored_temperatures(recording.table("point_writes"))
    )


def _materialize_decoded_readings(recording: Recording, *fields: str) -> DataFrame:
    """Materialize the selected decoded columns, since the lateness reports scan them twice."""
    return materialize(
        recording.topic_readings(fields).select(*POSITION_COLUMNS, *fields)
    )
