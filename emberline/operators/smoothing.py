"""Exponential smoothing of series of any length."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.sequences import time_block


def with_smoothed(readings: DataFrame, weight: float) -> DataFrame:
    """Add `smoothed = weight * value + (1 - weight) * previous smoothed value` per sensor.

    Each block of readings maps its initial level to `decay * level + term`. These two coefficients
    per block determine every block's initial level, so all blocks can be smoothed in parallel.
    """
    decay, value = 1 - weight, F.col("reading_value")
    block_keys = ["sensor_id", "block"]
    order_cols = ["reading_timestamp", "reading_id"]
    weighted = readings.withColumns(
        {
            "block": time_block("reading_timestamp"),
            "decay": F.lit(decay),
            "term": weight * value,
        }
    )
    latest_first_window = Window.partitionBy(*block_keys).orderBy(
        *map(F.desc, order_cols)
    )
    block_coefficients = (
        weighted.withColumn("age", F.row_number().over(latest_first_window) - 1)
        .groupBy(*block_keys)
        .agg(
            F.pow(decay, F.count("*")).alias("decay"),
            F.sum(F.pow(decay, "age") * weight * value).alias("term"),
            F.max_by(value, "age").alias("first_value"),
        )
    )

    # Seed a sensor's first block with its first value, and later blocks with the previous level.
    sensor_window = Window.partitionBy("sensor_id").orderBy("block")
    lagged_coefficients = block_coefficients.select(
        *block_keys,
        F.lag("decay", default=0.0).over(sensor_window).alias("decay"),
        F.coalesce(F.lag("term").over(sensor_window), "first_value").alias("term"),
    )
    seeds = _solve_linear_recurrence(
        lagged_coefficients, ["sensor_id"], ["block"]
    ).select(*block_keys, F.lit(0.0).alias("decay"), F.col("level").alias("term"))
    return (
        _solve_linear_recurrence(
            weighted.unionByName(seeds, allowMissingColumns=True),
            block_keys,
            order_cols,
        )
        .filter(F.col("reading_timestamp").isNotNull())
        .select(*readings.columns, F.col("level").alias("smoothed"))
    )


def _solve_linear_recurrence(
    df: DataFrame, series_keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add `level = decay * previous level + term`. Each series must start with a decay of 0."""
    schema = df.withColumn("level", F.col("term")).schema
    return (
        df.repartition(*series_keys)
        .sortWithinPartitions(*series_keys, *order_cols)
        .mapInArrow(_scan, schema)
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    previous_level = 0.0
    for batch in batches:
        decay, level = (batch[name].to_numpy().copy() for name in ("decay", "term"))
        stride = 1
        while stride < len(level):
            level[stride:] += decay[stride:] * level[:-stride]
            decay[stride:] *= decay[:-stride].copy()
            stride *= 2
        level += decay * previous_level
        previous_level = level[-1]
        yield batch.append_column("level", pa.array(level))
