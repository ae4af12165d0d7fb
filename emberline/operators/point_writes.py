"""Serialize, deduplicate and downsample time-series point writes with arbitrary tags and fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.formats import line_protocol
from emberline.functions.entries import (
    entry,
    deduplicate_by_key,
    filter_valid_float_fields,
    filter_valid_int_fields,
    normalize_tags,
    serialize_tags,
)
from emberline.functions.time import bucket_start
from emberline.operators.points import FIELD_KEYS, SENSOR_TAG, TEMPERATURE_MEASUREMENT

SERIES_KEY_COLUMNS = ("measurement", "tags", "field_type", "field_key")
FIELD_KEY_COLUMNS = ("point_time", *SERIES_KEY_COLUMNS)


def render_lines(writes: DataFrame) -> DataFrame:
    """Render writes as line protocol, returning `write_id` and `line_text`.

    Writes with no valid fields are dropped. If a key has both a float and an integer value, the
    float takes precedence.
    """
    valid_writes = writes.select(
        "write_id",
        "measurement",
        "point_time",
        normalize_tags().alias("tags"),
        filter_valid_float_fields().alias("floats"),
        filter_valid_int_fields().alias("ints"),
    ).filter(F.size("floats") + F.size("ints") > 0)
    int_fields = F.transform(
        "ints", lambda e: entry(e["key"], line_protocol.format_integer(e["value"]))
    )
    fields = deduplicate_by_key(
        F.concat(int_fields, F.zip_with("floats.key", "decimals", entry))
    )

    def format_pair(key: Column, value: Column) -> Column:
        return F.concat_ws("=", line_protocol.escape_name(key), value)

    tag_pairs = F.transform(
        "tags", lambda e: format_pair(e["key"], line_protocol.escape_name(e["value"]))
    )
    line = F.concat_ws(
        " ",
        F.concat_ws(
            ",", line_protocol.escape_measurement(F.col("measurement")), tag_pairs
        ),
        F.concat_ws(
            ",", F.transform(fields, lambda e: format_pair(e["key"], e["value"]))
        ),
        F.unix_millis("point_time").cast("string"),
    )
    formatted = valid_writes.withColumn(
        "decimals", line_protocol.format_floats(F.col("floats.value"))
    )
    return formatted.select("write_id", line.alias("line_text"))


def explode_fields(writes: DataFrame) -> DataFrame:
    """Explode each write into one row per field, with its tags serialized as a canonical string."""

    def to_typed_fields(fields: Column, field_type: str) -> Column:
        def to_struct(field: Column) -> Column:
            value_by_type = {"float": None, "int": None, field_type: field["value"]}
            return F.struct(
                F.lit(field_type).alias("field_type"),
                field["key"].alias("field_key"),
                F.lit(value_by_type["float"]).cast("double").alias("float_value"),
                F.lit(value_by_type["int"]).cast("bigint").alias("int_value"),
            )

        return F.transform(deduplicate_by_key(fields), to_struct)

    fields = F.concat(
        to_typed_fields(filter_valid_float_fields(), "float"),
        to_typed_fields(filter_valid_int_fields(), "int"),
    )
    with_tags = writes.withColumn("tags", serialize_tags(normalize_tags()))
    return with_tags.select(
        "measurement", "tags", "point_time", F.inline(fields), "write_id"
    )


def get_stored_temperatures(writes: DataFrame) -> DataFrame:
    """Return the last written temperature per sensor and timestamp, using reading column names."""
    tags = F.col("tags")
    temperatures = F.filter(
        filter_valid_float_fields(),
        lambda e: e["key"] == FIELD_KEYS[TEMPERATURE_MEASUREMENT],
    )
    return (
        writes.filter(F.col("measurement") == TEMPERATURE_MEASUREMENT)
        .withColumn("tags", normalize_tags())
        .filter(tags["key"] == F.array(F.lit(SENSOR_TAG)))
        .withColumn("value", F.try_element_at(temperatures, F.lit(-1))["value"])
        .filter(F.col("value").isNotNull())
        .withColumnRenamed("point_time", "reading_timestamp")
        .groupBy(tags[0]["value"].alias("sensor_id"), "reading_timestamp")
        .agg(F.max_by("value", "write_id").alias("reading_value"))
    )


def downsample(writes: DataFrame, bucket_ms: int) -> DataFrame:
    """Compute the count, mean, min, max and latest value per series and time bucket.

    Points with the same series and timestamp are deduplicated using last-write-wins.
    """
    numeric_value = F.coalesce("float_value", F.col("int_value").cast("double"))
    return (
        explode_fields(writes)
        .groupBy(*FIELD_KEY_COLUMNS)
        .agg(F.max_by(numeric_value, "write_id").alias("value"))
        .groupBy(
            *SERIES_KEY_COLUMNS,
            bucket_start("point_time", bucket_ms).alias("bucket_start")
        )
        .agg(
            F.count("*").alias("points"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "point_time").alias("latest_value"),
        )
    )


def roll_up_tier(tier: DataFrame, bucket_ms: int) -> DataFrame:
    """Roll up a downsampled tier into coarser buckets without rereading the raw points."""
    return tier.groupBy(
        *SERIES_KEY_COLUMNS,
        bucket_start("bucket_start", bucket_ms).alias("bucket_start")
    ).agg(
        F.sum("points").alias("points"),
        (F.sum(F.col("mean_value") * F.col("points")) / F.sum("points")).alias(
            "mean_value"
        ),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max_by("latest_value", "bucket_start").alias("latest_value"),
    )
