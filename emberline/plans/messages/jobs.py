"""Jobs that convert readings and alerts between topic wire formats, tables and text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import decode_utf8_lenient, lower_hex
from emberline.operators.alerts import ALERT_COLUMNS
from emberline.operators.messages import (
    decode_messages,
    encode_messages,
    fits_reading_schema,
    migrate_messages,
    rejected,
)
from emberline.operators.readings import readings_as_json
from emberline.plans.inputs import Playback, Recording
from emberline.schemas import POSITION_COLUMNS, READING_FIELDS
from emberline.sinks.point_store import Quarantine
from emberline.sinks.tables import save_table
from emberline.sources.registry import RegistryTable
from emberline.streaming.job import cached
from emberline.workspace import new_job_folder


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings topic from the earliest offset into a table of decoded readings.

    Returns one row per decodable message, with its partition, offset and arrival time.
    """
    playback = Playback(spark, data_dir, "read_readings")
    readings = playback.reading_stream().select(
        *POSITION_COLUMNS, "broker_time", *READING_FIELDS
    )
    return playback.play_into_table(readings)


def read_smoke_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the alert topic into a table of UTF-8 decoded messages, preserving null payloads."""
    playback = Playback(
        spark, data_dir, "read_smoke_messages", halving="smoke_messages"
    )
    messages = playback.topic("smoke_messages").stream(spark)
    decoded = messages.select(
        *POSITION_COLUMNS,
        "broker_time",
        decode_utf8_lenient("payload").alias("message_text"),
    )
    return playback.play_into_table(decoded)


def parse_smoke_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse recorded smoke messages into alerts, each with its arrival time and a count of one.

    The entire text is used as the sensor ID, including line endings and byte order marks.
    """
    return (
        Recording(spark, data_dir)
        .alerts()
        .select(*ALERT_COLUMNS, F.lit(1).alias("alert_count"))
    )


def decode_readings(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Decode the readings topic using each message's writer schema.

    Returns one row per decodable message, including duplicates. Fields missing from the writer
    schema are null. With `strict`, an undecodable message fails the job instead of being skipped.
    """
    recording = Recording(spark, data_dir)
    readings = decode_messages(
        recording.table("reading_messages"), recording.registry, strict=strict
    )
    return readings.select(*POSITION_COLUMNS, "schema_id", *READING_FIELDS)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each undecodable message with its rejection reason and original payload.

    The reasons, in the order checked, are null_payload, too_short, bad_magic, unknown_schema,
    incompatible_schema and bad_body.
    """
    quarantine = Quarantine(spark, new_job_folder(spark, "quarantine_bad_messages"))
    quarantine.upsert(
        rejected(Recording(spark, data_dir).inspected_messages(fields=[]))
    )
    return quarantine.read().select(
        *POSITION_COLUMNS,
        "reason",
        "schema_id",
        lower_hex("payload").alias("payload_hex"),
    )


def encode_readings(
    spark: SparkSession, data_dir: str, topic: str = "readings"
) -> DataFrame:
    """Publish the archive as framed Avro messages, quarantining rows that violate the schema.

    Registers the reading schema for `topic` in a new registry and returns each written payload as
    hex. Encoding is deterministic: identical rows produce identical bytes.
    """
    readings = Recording(spark, data_dir).archive()
    folder = new_job_folder(spark, "encode_readings")
    schema_id = RegistryTable(spark, f"{folder}/registry").register(topic)
    save_table(readings.filter(~fits_reading_schema()), f"{folder}/unfit")
    messages = save_table(
        encode_messages(readings, schema_id), f"{folder}/topics/{topic}"
    )
    return messages.select("reading_id", lower_hex("payload").alias("payload_hex"))


def migrate_message_schema(
    spark: SparkSession, data_dir: str, topic: str = "readings"
) -> DataFrame:
    """Migrate a topic with mixed writer schemas to the reading schema.

    Consumers then need only one schema. Partition, offset and arrival time are preserved, and
    `changed` flags modified payloads. Undecodable messages go to a quarantine table.
    """
    folder = new_job_folder(spark, "migrate_message_schema")
    schema_id = RegistryTable(spark, f"{folder}/registry").register(topic)
    with cached(Recording(spark, data_dir).inspected_messages()) as inspected:
        Quarantine(spark, f"{folder}/quarantine").upsert(rejected(inspected))
        migrated = save_table(
            migrate_messages(inspected, schema_id), f"{folder}/topics/{topic}"
        )
    payload_hex = lower_hex("payload").alias("payload_hex")
    return migrated.select(
        *POSITION_COLUMNS, "broker_time", "old_schema_id", payload_hex, "changed"
    )


def readings_to_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as JSON Lines files, one line per reading.

    Null fields are included, timestamps are UTC, and NaN and infinities are serialized as strings.
    """
    folder = new_job_folder(spark, "readings_to_text")
    readings_as_json(Recording(spark, data_dir).archive()).write.text(folder)
    reading_id = F.substring_index(F.substring_index("value", ",", 1), ":", -1).cast(
        "bigint"
    )
    return spark.read.text(folder).select(
        reading_id.alias("reading_id"), F.col("value").alias("reading_text")
    )
