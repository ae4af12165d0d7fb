"""Common filtering, deduplication, aggregation and JSON serialization of readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, bucket_start
from emberline.functions.values import is_finite, sensor_number
from emberline.schemas import READING_FIELDS

MEASUREMENT_COLUMNS = ("reading_id", "sensor_id", "reading_timestamp", "reading_value")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}
# JSON allows these characters unescaped, but many line readers treat them as line breaks.
_UNICODE_LINE_BREAKS = "\u0085\u2028\u2029"


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct combinations of reading id, sensor id, timestamp and value."""
    return readings.select(*MEASUREMENT_COLUMNS).distinct()


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null sensor id and a finite value."""
    return readings.filter(F.col("sensor_id").isNotNull() & is_finite("reading_value"))


def get_usable_readings(readings: DataFrame) -> DataFrame:
    """Return deduplicated readings with a non-null sensor id and a finite value."""
    return deduplicate_readings(filter_valid_readings(readings))


def normalize_sensor_ids(df: DataFrame) -> DataFrame:
    """Convert `sensor_id` to a number so equivalent ids match; drop rows with non-numeric ids."""
    return df.withColumn("sensor_id", sensor_number()).filter(
        F.col("sensor_id").isNotNull()
    )


def deduplicate_by_timestamp(readings: DataFrame) -> DataFrame:
    """Deduplicate on sensor and timestamp, keeping one row with the highest reading id."""
    return readings.groupBy("sensor_id", "reading_timestamp").agg(
        F.max("reading_id").alias("reading_id"),
        F.max_by("reading_value", "reading_id").alias("reading_value"),
    )


def compute_hourly_means(readings: DataFrame) -> DataFrame:
    """Compute the `readings` count and `mean_value` per sensor and `hour_start`."""
    hour = bucket_start("reading_timestamp", HOUR).alias("hour_start")
    return readings.groupBy("sensor_id", hour).agg(
        F.count("*").alias("readings"), F.avg("reading_value").alias("mean_value")
    )


def readings_as_json(readings: DataFrame) -> DataFrame:
    """Serialize each reading as one line of JSON in a single `reading_text` column."""
    json_text = escaped = F.to_json(F.struct(*READING_FIELDS), _JSON_OPTIONS)
    for character in _UNICODE_LINE_BREAKS:
        escaped = F.replace(
            escaped, F.lit(character), F.lit(f"\\u{ord(character):04x}")
        )
    free_text = F.concat_ws("", "reading_guid", "reading_description", "sensor_id")
    is_ascii = F.length(free_text) == F.octet_length(free_text)
    return readings.select(
        F.when(is_ascii, json_text).otherwise(escaped).alias("reading_text")
    )
