"""Mean temperature per sensor and event-time window, timestamped with the window end.

Nulls are excluded, duplicate rows are all counted, and NaN and infinities propagate as in a sum.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import interval_text, add_millis
from emberline.operators.sequences import sessions


def filter_readings_with_values(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null value."""
    return readings.filter(F.col("reading_value").isNotNull())


def mean_and_count() -> list[Column]:
    """Return the mean and count expressions shared by batch and streaming window aggregations."""
    return [
        F.avg("reading_value").alias("reading_value"),
        F.count("*").alias("readings"),
    ]


def compute_window_averages(
    readings: DataFrame, size_ms: int, slide_ms: int | None = None
) -> DataFrame:
    """Average readings over epoch-aligned windows, which overlap if `slide_ms` < `size_ms`."""
    window = F.window(
        "reading_timestamp", interval_text(size_ms), interval_text(slide_ms or size_ms)
    )
    return (
        filter_readings_with_values(readings)
        .groupBy("sensor_id", window["end"].alias("reading_timestamp"))
        .agg(*mean_and_count())
    )


def session_averages(readings: DataFrame, gap_ms: int) -> DataFrame:
    """Compute the mean of each session of consecutive readings at most `gap_ms` apart.

    A session ends `gap_ms` after its last reading.
    """
    sums = {"total": F.col("reading_value"), "readings": F.lit(1)}
    return sessions(
        filter_readings_with_values(readings),
        ["sensor_id"],
        "reading_timestamp",
        gap_ms,
        sums,
    ).select(
        "sensor_id",
        F.col("first_time").alias("session_start"),
        add_millis("last_time", gap_ms).alias("reading_timestamp"),
        (F.col("total") / F.col("readings")).alias("reading_value"),
        "readings",
    )


def averages_as_readings(averages: DataFrame) -> DataFrame:
    """Convert averages to the reading schema, with id 0, so they can be processed as readings."""
    null_string = F.lit(None).cast("string")
    return averages.select(
        F.lit(0).cast("bigint").alias("reading_id"),
        null_string.alias("reading_guid"),
        "reading_timestamp",
        "reading_value",
        null_string.alias("reading_description"),
        "sensor_id",
    )
