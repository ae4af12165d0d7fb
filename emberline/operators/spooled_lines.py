"""Parsing of line protocol text into points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.formats.line_protocol import (
    EPOCH_MILLIS,
    FIELD_SET,
    SERIES,
    mask_escapes,
    parse_number,
    parse_key_value,
    unmask,
)
from emberline.functions.entries import deduplicate_by_key, serialize_tags


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into `measurement`, `tags`, `point_time` and `fields`; set `reason` if invalid.

    Null, empty and comment lines are skipped.
    """
    text, masked, parts, series = map(F.col, ("line_text", "masked", "parts", "series"))
    syntax_error = (
        F.when(masked.rlike(rf"\A{SERIES} {FIELD_SET} {EPOCH_MILLIS}\z"), None)
        .when(~masked.rlike(rf"\A{SERIES}(?: |\z)"), "bad_measurement_or_tags")
        .when(~masked.rlike(rf"\A{SERIES} {FIELD_SET}(?: |\z)"), "bad_fields")
        .when(masked.rlike(rf"\A{SERIES} {FIELD_SET} ?\z"), "missing_time")
        .otherwise("bad_time")
    )

    def is_out_of_range(field: Column) -> Column:
        return (
            field["value"]["float_value"].isNull()
            & field["value"]["int_value"].isNull()
        )

    fields = F.transform(
        F.split(parts[1], ","), lambda pair: parse_key_value(pair, parse_number)
    )
    tags = F.transform(
        F.slice(series, 2, F.size(series)), lambda pair: parse_key_value(pair, unmask)
    )
    range_error = F.when(F.exists("fields", is_out_of_range), "number_out_of_range")
    return (
        lines.filter((text != "") & ~text.startswith("#"))
        .withColumn("masked", mask_escapes(text))
        .withColumn("malformed", syntax_error)
        .withColumn("parts", F.when(F.col("malformed").isNull(), F.split(masked, " ")))
        .withColumns({"series": F.split(parts[0], ","), "fields": fields})
        .select(
            *lines.columns,
            F.coalesce("malformed", range_error).alias("reason"),
            unmask(series[0]).alias("measurement"),
            serialize_tags(deduplicate_by_key(tags)).alias("tags"),
            F.timestamp_millis(parts[2].cast("bigint")).alias("point_time"),
            "fields",
        )
    )


def explode_parsed_fields(parsed: DataFrame) -> DataFrame:
    """Return one row per valid line and field, keeping the last value for duplicate keys."""
    return (
        parsed.filter(F.col("reason").isNull())
        .withColumn("field", F.explode(deduplicate_by_key(F.col("fields"))))
        .select(
            "line_id",
            "measurement",
            "tags",
            "point_time",
            F.col("field.key").alias("field_key"),
            "field.value.*",
        )
    )


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their text and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "line_id", "line_text", "reason"
    )
