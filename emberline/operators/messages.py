"""Encode and decode readings in the schema registry Avro wire format, in batch or streaming."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.formats.avro_decoder import body_decoder
from emberline.formats.avro_encoder import encode_reading_body
from emberline.formats.avro_schema import ACCEPTED_TYPES, HEADER_BYTES, MAGIC_BYTE
from emberline.functions.time import to_millis
from emberline.functions.values import decode_utf8_lenient
from emberline.schemas import ARRIVAL_COLUMNS, POSITION_COLUMNS, READING_FIELDS
from emberline.sources.registry import SchemaRegistry

# Valid range for reading timestamps: years 1 to 9999.
MIN_TIMESTAMP_MS = to_millis(datetime.min.replace(tzinfo=UTC))
MAX_TIMESTAMP_MS = to_millis(datetime.max.replace(tzinfo=UTC))


def inspect_messages(
    messages: DataFrame,
    registry: SchemaRegistry,
    fields: Sequence[str] = READING_FIELDS,
) -> DataFrame:
    """Add `schema_id`, the decoded `fields`, and a rejection `reason` for undecodable messages.

    Field values are undefined when `reason` is set. Request only the fields you need: the others
    are validated but not copied.
    """
    payload = F.col("payload")
    schema_id = F.col("schema_id")
    body = F.col("_body")
    decode = body_decoder(
        registry.layouts, list(dict.fromkeys(["reading_timestamp", *fields]))
    )

    framing_error = (
        F.when(payload.isNull(), "null_payload")
        .when(F.length(payload) < HEADER_BYTES, "too_short")
        .when(F.substring(payload, 1, 1) != F.lit(MAGIC_BYTE), "bad_magic")
    )
    unsigned_id = F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    signed_id = F.shiftright(F.shiftleft(unsigned_id, 32), 32)
    is_valid = body["intact"] & body["reading_timestamp"].between(
        MIN_TIMESTAMP_MS, MAX_TIMESTAMP_MS
    )
    reason = (
        F.when(is_valid, None)
        .when(schema_id.isNull(), framing_error)
        .when(body["readable"], "bad_body")
        .when(body["registered"], "incompatible_schema")
        .otherwise("unknown_schema")
    )

    def convert_field(name: str) -> Column:
        if name == "reading_timestamp":
            return F.when(is_valid, F.timestamp_millis(body[name]))
        return (
            decode_utf8_lenient(body[name])
            if "string" in ACCEPTED_TYPES[name]
            else body[name]
        )

    return (
        messages.withColumn("schema_id", F.when(framing_error.isNull(), signed_id))
        .withColumn("_body", decode(schema_id, payload))
        .withColumns(
            {**{name: convert_field(name) for name in fields}, "reason": reason}
        )
        .drop("_body")
    )


def select_decoded_readings(inspected: DataFrame) -> DataFrame:
    """Return the successfully decoded readings from inspected messages."""
    return inspected.filter(F.col("reason").isNull()).drop("reason")


def rejected(inspected: DataFrame) -> DataFrame:
    """Return inspected messages that failed to decode, with their original payloads."""
    invalid = inspected.filter(F.col("reason").isNotNull())
    return invalid.select(*ARRIVAL_COLUMNS, "payload", "reason", "schema_id")


def decode_messages(
    messages: DataFrame,
    registry: SchemaRegistry,
    fields: Sequence[str] = READING_FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Decode messages into readings. Invalid messages are dropped, or fail the job if `strict`."""
    inspected = inspect_messages(messages, registry, fields)
    if strict:
        position = F.concat_ws(
            ":", *(name for name in POSITION_COLUMNS if name in messages.columns)
        )
        error_message = F.format_string(
            "undecodable message %s: %s", position, "reason"
        )
        raise_if_invalid = F.when(
            F.col("reason").isNotNull(), F.raise_error(error_message).cast("string")
        )
        inspected = inspected.withColumn("reason", raise_if_invalid)
    return select_decoded_readings(inspected)


def fits_reading_schema() -> Column:
    """Check that a row has the 32-bit id and non-null timestamp the reading schema requires."""
    return (
        F.col("reading_id").try_cast("int").isNotNull()
        & F.col("reading_timestamp").isNotNull()
    )


def encode_reading_payload(schema_id: int) -> Column:
    """Encode a row that conforms to the reading schema, with `schema_id` in the message header."""
    return F.concat(
        F.lit(MAGIC_BYTE + schema_id.to_bytes(4, "big", signed=True)),
        encode_reading_body(),
    )


def encode_messages(readings: DataFrame, schema_id: int) -> DataFrame:
    """Return `reading_id` and the encoded `payload` for rows that conform to the reading schema."""
    valid_readings = readings.filter(fits_reading_schema())
    return valid_readings.select(
        "reading_id", encode_reading_payload(schema_id).alias("payload")
    )


def migrate_messages(inspected: DataFrame, schema_id: int) -> DataFrame:
    """Re-encode successfully decoded messages with the reading schema registered as `schema_id`."""
    return (
        inspected.filter(F.col("reason").isNull())
        .withColumn("migrated", encode_reading_payload(schema_id))
        .select(
            *POSITION_COLUMNS,
            "broker_time",
            F.col("schema_id").alias("old_schema_id"),
            F.col("migrated").alias("payload"),
            (F.col("migrated") != F.col("payload")).alias("changed"),
        )
    )
