"""Approximate aggregations using mergeable sketches of bounded size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.entries import normalize_tags, serialize_tags
from emberline.functions.time import DAY, HOUR, bucket_start, utc_date
from emberline.operators.keys import join_dimension
from emberline.operators.readings import normalize_sensor_ids

# 2**14 HyperLogLog buckets: at most 16 kB per sketch, with a standard error below 1%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def build_hll_sketch(value: Column | str) -> Column:
    """Aggregate values into a HyperLogLog sketch, hashing them so empty strings are counted."""
    return F.hll_sketch_agg(F.xxhash64(value), HLL_BITS)


def approx_quantiles(
    value: Column | str, probabilities: Mapping[str, float]
) -> list[Column]:
    """Return one named quantile aggregate per probability, all computed from the same sketch."""
    quantiles = F.percentile_approx(
        value, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]


def estimate_series_cardinality(writes: DataFrame) -> DataFrame:
    """Count writes and estimate distinct tag sets per measurement and day."""
    series_sketch = build_hll_sketch(serialize_tags(normalize_tags()))
    return writes.groupBy(
        "measurement", utc_date("point_time").alias("point_date")
    ).agg(
        F.count("*").alias("writes"),
        F.hll_sketch_estimate(series_sketch).alias("series_estimate"),
    )


def estimate_model_quantiles(
    sensors: DataFrame, readings: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Estimate quantiles per sensor model and day. Values in `readings` must be finite."""
    normalized = normalize_sensor_ids(
        readings.select("sensor_id", "reading_timestamp", "reading_value")
    )
    return (
        join_dimension(
            normalized,
            sensors.select("sensor_id", "sensor_model"),
            "sensor_id",
            "inner",
        )
        .groupBy("sensor_model", utc_date("reading_timestamp").alias("reading_date"))
        .agg(
            F.count("*").alias("readings"),
            *approx_quantiles("reading_value", probabilities)
        )
    )


def build_hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the row count (`received`) and an HLL sketch of sensor ids (`summary`) per hour."""
    return (
        readings.filter(F.col("sensor_id").isNotNull())
        .groupBy(bucket_start("reading_timestamp", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("received"),
            build_hll_sketch("sensor_id").alias("summary"),
        )
    )


def estimate_active_sensors(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors for each input hour and for the 24 hours ending with it."""
    hour = F.unix_millis("hour_start")
    target_hour = F.explode(F.sequence(hour, hour + (DAY - HOUR), F.lit(HOUR)))
    is_source_hour = F.col("counts_for") == hour
    return (
        hourly_sketches.withColumn("counts_for", target_hour)
        .groupBy(F.timestamp_millis("counts_for").alias("hour_start"))
        .agg(
            F.max(F.when(is_source_hour, F.col("received"))).alias("received"),
            F.max(F.when(is_source_hour, F.hll_sketch_estimate("summary"))).alias(
                "active_hour"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("summary")).alias("active_day"),
        )
        .filter(F.col("received").isNotNull())
    )
