"""Transformations of irregular sensor time series. Inputs are usable readings unless noted."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, bucket_start, floor_to, millis_between
from emberline.operators.keys import spread
from emberline.operators.readings import deduplicate_by_timestamp
from emberline.operators.sequences import BLOCK_MS, time_block, with_interval_aggregates


def resample(readings: DataFrame, slot_ms: int, longest_gap_ms: int) -> DataFrame:
    """Resample to one mean per fixed-width slot. Empty slots between means at most
    `longest_gap_ms` apart are linearly interpolated and have a `readings` count of 0.
    """
    slot, mean = F.col("slot"), F.col("mean")
    slot_means = readings.groupBy(
        "sensor_id", floor_to(F.unix_millis("reading_timestamp"), slot_ms).alias("slot")
    ).agg(F.avg("reading_value").alias("mean"), F.count("*").alias("readings"))

    sensor_window = Window.partitionBy("sensor_id").orderBy(slot)
    gap_ms, offset_ms = F.col("gap"), F.col("step")
    last_offset_ms = F.when(gap_ms <= longest_gap_ms, gap_ms - slot_ms).otherwise(0)
    interpolated = mean + (F.col("next_mean") - mean) * (offset_ms / gap_ms)
    return (
        slot_means.withColumns(
            {
                "gap": F.lead(slot).over(sensor_window) - slot,
                "next_mean": F.lead(mean).over(sensor_window),
            }
        )
        .withColumn(
            "step", F.explode(F.sequence(F.lit(0), last_offset_ms, F.lit(slot_ms)))
        )
        .select(
            "sensor_id",
            F.timestamp_millis(slot + offset_ms).alias("slot_start"),
            F.when(offset_ms == 0, mean).otherwise(interpolated).alias("temperature"),
            F.when(offset_ms == 0, F.col("readings")).otherwise(0).alias("readings"),
        )
    )


def compute_time_weighted_means(readings: DataFrame, longest_hold_ms: int) -> DataFrame:
    """Compute hourly means weighted by each value's duration. The input may contain duplicates."""
    time_ms = F.col("at")
    value = F.col("reading_value")
    hour = F.col("hour")
    deduplicated = (
        deduplicate_by_timestamp(readings)
        .withColumn("at", F.unix_millis("reading_timestamp"))
        .withColumn("hour", floor_to(time_ms, HOUR))
    )
    next_ms = F.lead(time_ms).over(
        Window.partitionBy("sensor_id", hour).orderBy(time_ms)
    )
    hourly_totals = (
        deduplicated.withColumn(
            "held",
            F.least(F.coalesce(next_ms, time_ms) - time_ms, F.lit(longest_hold_ms)),
        )
        .groupBy("sensor_id", hour)
        .agg(
            F.sum("held").alias("inner_ms"),
            F.sum(F.col("held") * value).alias("inner_total"),
            F.min(time_ms).alias("first_at"),
            F.max(time_ms).alias("last_at"),
            F.max_by(value, time_ms).alias("last_value"),
        )
    )

    # Only the last value in an hour can carry forward into later hours.
    next_first_ms = F.lead("first_at").over(
        Window.partitionBy("sensor_id").orderBy(hour)
    )
    hold_end_ms = F.col("until")
    target_hour = F.col("reached")
    tail_ms = F.least(hold_end_ms, target_hour + HOUR) - F.greatest(
        "last_at", target_hour
    )

    def zero_outside_source_hour(name: str) -> Column:
        return F.when(target_hour == hour, F.col(name)).otherwise(0)

    covered_ms = F.sum(zero_outside_source_hour("inner_ms") + tail_ms)
    weighted_sum = F.sum(
        zero_outside_source_hour("inner_total") + tail_ms * F.col("last_value")
    )
    return (
        hourly_totals.withColumn(
            "until", F.least(next_first_ms, F.col("last_at") + longest_hold_ms)
        )
        .withColumn(
            "reached", F.explode(F.sequence(hour, hold_end_ms - 1, F.lit(HOUR)))
        )
        .groupBy("sensor_id", F.timestamp_millis(target_hour).alias("hour_start"))
        .agg(
            covered_ms.alias("covered_ms"),
            (weighted_sum / covered_ms).alias("weighted_mean"),
        )
    )


def compute_trailing_statistics(readings: DataFrame, window_ms: int) -> DataFrame:
    """Compute the sensor's count, mean, min and max over the `window_ms` ending at each reading.

    Each window is split into the tail of one time block, any number of full blocks, and the head of
    the block containing the reading.
    """
    block_ms = math.gcd(window_ms, BLOCK_MS)
    aggregations = {
        "readings": F.sum,
        "total": F.sum,
        "min_value": F.min,
        "max_value": F.max,
    }
    time_ms = F.unix_millis("reading_timestamp")
    block = F.col("block")
    block_keys = ["sensor_id", "block"]
    heads = readings.select(
        "sensor_id",
        "reading_id",
        floor_to(time_ms, block_ms).alias("block"),
        F.pmod(time_ms, block_ms).alias("edge"),
        F.lit(1).alias("readings"),
        *(
            F.col("reading_value").alias(name)
            for name in ("total", "min_value", "max_value")
        ),
    )
    tails = heads.drop("reading_id").withColumn("block", block + window_ms)
    preceding_window = (
        Window.partitionBy("sensor_id").orderBy(block).rangeBetween(1 - window_ms, -1)
    )
    full_blocks = (
        heads.groupBy(*block_keys)
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
        .withColumns(
            {
                name: agg_fn(name).over(preceding_window)
                for name, agg_fn in aggregations.items()
            }
        )
        .filter(F.col("readings").isNotNull())
        .withColumn("edge", F.lit(0))
    )
    segments = (
        heads.unionByName(full_blocks, allowMissingColumns=True)
        .withColumn("starts", F.lit(True))
        .unionByName(tails.withColumn("starts", F.lit(False)), allowMissingColumns=True)
    )
    return (
        with_interval_aggregates(segments, block_keys, aggregations)
        .filter(F.col("reading_id").isNotNull())
        .select(
            "reading_id",
            "sensor_id",
            F.timestamp_millis(block + F.col("edge")).alias("reading_timestamp"),
            "readings",
            (F.col("total") / F.col("readings")).alias("mean_value"),
            "min_value",
            "max_value",
        )
    )


def downsample_m4(readings: DataFrame, bucket_ms: int) -> DataFrame:
    """Keep the first, last, lowest and highest reading per sensor and bucket (M4 aggregation, Jugel
    et al. 2014). Each appears once, with flags for its roles. The input may contain duplicates.
    """
    value = F.col("reading_value")
    reading = F.struct("reading_timestamp", "reading_id", value).alias("reading")
    agg_exprs = {
        "first": F.min(reading),
        "last": F.max(reading),
        "lowest": F.min(F.struct(value, reading))["reading"],
        "highest": F.min(F.struct(-value, reading))["reading"],
    }
    return (
        readings.groupBy("sensor_id", bucket_start("reading_timestamp", bucket_ms))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn("picked", F.explode(F.array_distinct(F.array(*agg_exprs))))
        .select(
            "picked.reading_id",
            "sensor_id",
            "picked.reading_timestamp",
            "picked.reading_value",
            *(
                (F.col("picked") == F.col(name)).alias(f"is_{name}")
                for name in agg_exprs
            ),
        )
    )


def find_stuck_runs(
    readings: DataFrame, min_readings: int, min_duration_ms: int
) -> DataFrame:
    """Find runs of consecutive equal values that meet both `min_readings` and `min_duration_ms`.

    Runs are detected within time blocks; only those touching a block boundary need to be merged.
    """
    value = F.col("reading_value")
    segment_id = F.col("piece")
    meets_thresholds = (F.col("readings") >= min_readings) & (
        millis_between("run_start", "run_end") >= min_duration_ms
    )
    block_window = Window.partitionBy("sensor_id", "block")
    ordered_block_window = block_window.orderBy("reading_timestamp", "reading_id")
    readings_with_block = readings.withColumn("block", time_block("reading_timestamp"))
    segments = (
        spread(readings_with_block, ["sensor_id", "block"])
        .withColumn("opens", ~value.eqNullSafe(F.lag(value).over(ordered_block_window)))
        .withColumn("piece", F.count_if("opens").over(ordered_block_window))
        .groupBy("sensor_id", "block", segment_id)
        .agg(
            F.min(F.when(F.col("opens"), F.col("reading_id"))).alias(
                "first_reading_id"
            ),
            F.min("reading_timestamp").alias("run_start"),
            F.max("reading_timestamp").alias("run_end"),
            F.min(value).alias("stuck_value"),
            F.count("*").alias("readings"),
        )
        .withColumn("last_piece", F.max(segment_id).over(block_window))
        .filter(
            (segment_id == 1) | (segment_id == F.col("last_piece")) | meets_thresholds
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("block", segment_id)
    continues_run = (segment_id == 1) & F.col("stuck_value").eqNullSafe(
        F.lag("stuck_value").over(sensor_window)
    )
    return (
        spread(segments, ["sensor_id"])
        .withColumn("opens", ~continues_run)
        .withColumn("run", F.count_if("opens").over(sensor_window))
        .groupBy("sensor_id", "run")
        .agg(
            F.min_by("first_reading_id", "block").alias("first_reading_id"),
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("stuck_value").alias("stuck_value"),
            F.sum("readings").alias("readings"),
        )
        .filter(meets_thresholds)
        .drop("run")
    )
