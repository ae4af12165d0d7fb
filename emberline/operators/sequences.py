"""Skew-resistant operations on ordered series that never process a whole series in one task.

A window partitioned by sensor would sort a third of the data on one core if one sensor had a third
of the rows. Instead, each series is split into blocks that are processed independently, and one
summary row per block carries state forward to later blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import MINUTE, bucket_start, millis_between
from emberline.operators.keys import join_null_safe

BLOCK_MS = 5 * MINUTE

# An aggregate that can also merge its own partial results: F.sum, F.min or F.max.
AggregateFunction = Callable[[Column | str], Column]


def time_block(time: Column | str) -> Column:
    """Return the start of the time block containing `time`."""
    return bucket_start(time, BLOCK_MS)


def with_running_aggregates(
    df: DataFrame,
    series_keys: Sequence[str],
    block: Column,
    order_cols: Sequence[Column | str],
    aggregations: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add a column for each of `aggregations`, computed over all preceding rows in the series.

    `block` must be non-decreasing when sorted by `order_cols`. The input is read twice.
    """
    values = {name: value for name, (_, value) in aggregations.items()}
    df = df.withColumns({"_block": block, "_is_row": F.lit(True), **values})

    def aggregate_preceding(
        keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(window)
            for name, (agg_fn, _) in aggregations.items()
        }

    block_prefixes = (
        df.groupBy(*series_keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregations.items()))
        .withColumns(
            {"_is_row": F.lit(False), **aggregate_preceding(series_keys, ["_block"])}
        )
    )
    return (
        df.unionByName(block_prefixes, allowMissingColumns=True)
        .withColumns(
            aggregate_preceding([*series_keys, "_block"], ["_is_row", *order_cols])
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def join_as_of(
    probes: DataFrame, timeline: DataFrame, key: str, probe_time: str, time: str
) -> DataFrame:
    """Add a `match` struct to each probe: its key's latest timeline row at or before `probe_time`.

    `timeline` must have one row per key and timestamp, and no null keys.
    """
    value_cols = [name for name in timeline.columns if name not in (key, time)]
    events = timeline.select(
        key, F.col(time).alias("_at"), F.struct(time, *value_cols).alias("match")
    )
    tagged_probes = probes.withColumns(
        {"_at": F.col(probe_time), "_is_probe": F.lit(True)}
    )
    combined = tagged_probes.unionByName(events, allowMissingColumns=True)
    order_cols = ["_at", F.asc_nulls_first("_is_probe")]
    aggregations = {"match": (F.max, F.col("match"))}
    matched = with_running_aggregates(
        combined, [key], time_block("_at"), order_cols, aggregations
    )
    return matched.filter("_is_probe").drop("_at", "_is_probe")


def apply_per_distinct_timestamp(
    df: DataFrame, key: str, time: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` to the distinct (`key`, `time`) pairs and join the result back to `df`.

    A burst of rows with the same timestamp would skew a single block. This moves the skew to a
    join, where adaptive query execution can split it.
    """
    return join_null_safe(df, transform(df.select(key, time).distinct()), [key, time])


def sessions(
    df: DataFrame,
    series_keys: Sequence[str],
    time: str,
    gap_ms: int,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group rows at most `gap_ms` apart into sessions with `first_time`, `last_time` and `sums`.

    Rows in the same gap-sized bucket always share a session, so they are pre-aggregated before the
    shuffle. Each series then sorts only one row per bucket, regardless of its volume.
    """
    sums = sums or {}
    buckets = df.groupBy(*series_keys, bucket_start(time, gap_ms)).agg(
        F.min(time).alias("first_time"),
        F.max(time).alias("last_time"),
        *(F.sum(value).alias(name) for name, value in sums.items()),
    )
    series_window = Window.partitionBy(*series_keys).orderBy("first_time")
    idle_ms = millis_between(F.lag("last_time").over(series_window), "first_time")
    return (
        buckets.withColumn("_opens", F.when(idle_ms <= gap_ms, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(series_window))
        .groupBy(*series_keys, "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            *(F.sum(name).alias(name) for name in sums),
        )
        .drop("_session")
    )


def with_interval_aggregates(
    segments: DataFrame,
    block_keys: Sequence[str],
    aggregations: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Return each `starts` segment with `aggregations` over all segments covering its `edge`.

    A segment with `starts` set spans from its edge to the end of its block; any other spans from
    the block start to its edge. One forward and one backward pass compute all aggregates, whereas
    a range join would generate every pair and a sliding window would re-aggregate every frame.
    """
    is_start = F.col("starts")
    block_window = Window.partitionBy(*block_keys)
    merge_fns = {F.sum: _add, F.min: F.least, F.max: F.greatest}
    agg_exprs = {
        name: merge_fns[agg_fn](
            agg_fn(F.when(is_start, F.col(name))).over(block_window.orderBy("edge")),
            agg_fn(F.when(~is_start, F.col(name))).over(
                block_window.orderBy(F.desc("edge"))
            ),
        )
        for name, agg_fn in aggregations.items()
    }
    return segments.withColumns(agg_exprs).filter(is_start)


def _add(left: Column, right: Column) -> Column:
    return F.zeroifnull(left) + F.zeroifnull(right)
