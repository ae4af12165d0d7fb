"""Alarm detection on sensor readings. Streaming jobs apply these operators per micro-batch."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import millis_between
from emberline.operators.sequences import sessions, time_block, with_running_aggregates


def detect_sharp_rises(
    readings: DataFrame, min_rise: float, within_ms: int
) -> DataFrame:
    """Return readings at least `min_rise` above the sensor's previous one, within `within_ms`.

    Readings are deduplicated per sensor and timestamp, keeping the highest id. They are compared
    within time blocks, so only each block's first and last rows need a cross-block window.
    """
    time = F.col("reading_timestamp")
    value = F.col("reading_value")
    rise = value - F.col("previous.reading_value")
    elapsed = millis_between("previous.reading_timestamp", time)
    is_sharp_rise = (rise >= min_rise) & (elapsed <= within_ms)

    block_window = Window.partitionBy("sensor_id", "block").orderBy(time, "reading_id")
    is_boundary = F.col("previous").isNull() | F.col("next_time").isNull()
    boundary_window = Window.partitionBy(
        "sensor_id", F.when(~is_boundary, F.col("block"))
    ).orderBy(time)
    previous = F.lag(F.struct(time, value))
    next_time = F.lead(time).over(block_window)
    return (
        readings.withColumn("block", time_block(time))
        .withColumn("next_time", next_time)
        .filter(~time.eqNullSafe(F.col("next_time")))
        .withColumns({"previous": previous.over(block_window), "next_time": next_time})
        .filter(is_boundary | is_sharp_rise)
        .withColumn("previous", F.coalesce("previous", previous.over(boundary_window)))
        .filter(is_sharp_rise)
        .select(
            "reading_id",
            "sensor_id",
            time,
            rise.alias("rise"),
            elapsed.alias("elapsed_ms"),
        )
    )


def detect_overheat_episodes(
    readings: DataFrame,
    open_threshold: float,
    close_threshold: float,
    open_episodes: DataFrame | None = None,
) -> DataFrame:
    """Detect overheat episodes per sensor using hysteresis.

    An episode opens at or above `open_threshold` and closes at the next value below
    `close_threshold`. Pass `open_episodes` to continue episodes that began before `readings`.
    """
    time = F.col("reading_timestamp")
    value = F.col("reading_value")
    weighted = readings.select(
        "sensor_id", "reading_id", time, value, F.lit(1).alias("readings")
    )
    if open_episodes is not None:
        # Represent an open episode as its first reading, with the episode's peak value and count.
        columns = (
            "sensor_id",
            "first_reading_id",
            "opened_at",
            "peak_value",
            "readings",
        )
        weighted = weighted.union(open_episodes.select(*columns))

    sort_key = F.struct(time, "reading_id")
    is_hot = value >= open_threshold
    is_cool = value < close_threshold
    running_aggs = {
        "last_hot": (F.max, F.when(is_hot, sort_key)),
        "last_cool": (F.max, F.when(is_cool, sort_key)),
    }
    last_hot, last_cool = map(F.col, running_aggs)
    was_open = last_hot.isNotNull() & (last_cool.isNull() | (last_hot > last_cool))
    return (
        with_running_aggregates(
            weighted,
            ["sensor_id"],
            time_block(time),
            [time, "reading_id"],
            running_aggs,
        )
        .filter(is_hot | was_open)
        .groupBy("sensor_id", last_cool)
        .agg(
            F.min(sort_key)["reading_id"].alias("first_reading_id"),
            F.min(time).alias("opened_at"),
            F.max(F.when(is_cool, time)).alias("closed_at"),
            F.sum(F.when(~is_cool, F.col("readings"))).alias("readings"),
            F.max(value).alias("peak_value"),
        )
        .drop("last_cool")
    )


def detect_inactivity_gaps(
    events: DataFrame, threshold_ms: int, now: Column
) -> DataFrame:
    """Return gaps longer than `threshold_ms` between each sensor's `seen_at` timestamps.

    A gap that is still open at `now` has a null `resumed_at`.
    """
    sensor_sessions = sessions(events, ["sensor_id"], "seen_at", threshold_ms)
    resumed_at = F.lead("first_time").over(
        Window.partitionBy("sensor_id").orderBy("first_time")
    )
    return sensor_sessions.select(
        "sensor_id",
        F.col("last_time").alias("last_seen"),
        resumed_at.alias("resumed_at"),
    ).filter(millis_between("last_seen", F.coalesce("resumed_at", now)) > threshold_ms)
