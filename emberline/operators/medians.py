"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.operators.keys import join_null_safe
from emberline.workspace import materialize

# Histogram bins per factor of e: width is about 0.001 at 20, and about 23 million cover all doubles.
_BINS_PER_LOG_UNIT = 16_384


def compute_lower_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the lower `median` and `count` of `value_col` per group. Values must be finite.

    Each group is aggregated into a histogram before the shuffle, so only its bins are sorted. The
    median bin usually has one distinct value; otherwise a second pass searches only that bin.
    """
    value = F.col(value_col)
    binned = df.select(
        *keys,
        value.alias("_value"),
        (F.col(weight) if weight else F.lit(1)).alias("_weight"),
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT).alias(
            "_bin"
        ),
    )
    histogram = binned.groupBy(*keys, "_bin").agg(
        F.sum("_weight").alias("_size"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    with_count = histogram.withColumn(
        "count", F.sum("_size").over(Window.partitionBy(*keys))
    )
    median_bins = materialize(
        _find_bin_for_rank(with_count, keys, "_bin", F.expr("(count + 1) div 2"))
    )

    has_single_value = F.col("_low") == F.col("_high")
    resolved = median_bins.filter(has_single_value).select(
        *keys, F.col("_low").alias("median"), "count"
    )
    unresolved = median_bins.filter(~has_single_value).select(
        *keys, "_bin", "_rank", "count"
    )
    if unresolved.isEmpty():
        return resolved
    value_counts = (
        join_null_safe(binned, unresolved, [*keys, "_bin"])
        .groupBy(*keys, "_value", "_rank", "count")
        .agg(F.sum("_weight").alias("_size"))
    )
    median_values = _find_bin_for_rank(value_counts, keys, "_value", F.col("_rank"))
    return resolved.unionByName(
        median_values.select(*keys, F.col("_value").alias("median"), "count")
    )


def _find_bin_for_rank(
    bins: DataFrame, keys: Sequence[str], order_by: str, rank: Column
) -> DataFrame:
    """Return the bin containing each group's `rank`-th value, with `_rank` relative to that bin."""
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*keys).orderBy(order_by)
    ) - F.col("_size")
    return bins.withColumn("_rank", rank - preceding_count).filter(
        "_rank BETWEEN 1 AND _size"
    )
