"""Key-based repartitioning, plus deduplication and joins that tolerate data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SALTS = 256
# Target on-disk bytes per task. Rows take roughly ten times as much space during a sort.
TASK_BYTES = 8 << 20
# Without statistics, Spark estimates a table's size at close to Long.MaxValue.
_UNKNOWN_BYTES = 1 << 55


def tasks_needed(df: DataFrame) -> int | None:
    """Return a task count that uses all cores and caps source data per task at `TASK_BYTES`.

    Return None if a source size is unknown or the input fits in one task. Having enough cores is
    not sufficient: a scan of many small files packs the few large ones into a single task.
    """
    if df.isStreaming:
        return None
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        max(cores, -(-size // TASK_BYTES))
        if TASK_BYTES < size < _UNKNOWN_BYTES
        else None
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size.

    A downstream aggregation or window whose keys include `keys` then needs no extra shuffle, and
    does not buffer rows in the scan tasks, whose partitions can be much larger.
    """
    num_partitions = tasks_needed(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by `order_by`.

    Each task shuffles at most one row per key. Spark uses a sort-based aggregation on `keys`, which
    is about twice as fast if the first key has high cardinality.
    """
    return _select_row_per_key(df, keys, order_by, F.max)


def get_earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by `order_by`."""
    return _select_row_per_key(df, keys, order_by, F.min)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_row")
    )
    return aggregated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` with null-safe equality. Supports inner and left outer/semi/anti joins."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_by_keys(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows whose `keys` occur in `wanted`, using a null-safe semi join."""
    return join_null_safe(df, wanted.select(*keys).distinct(), keys, "left_semi")


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension table with one row per `key`; `how` is "left" or "inner".

    The dimension is broadcast only if it is within the session's broadcast threshold. Otherwise the
    join key is salted and the dimension is replicated per salt. The salt count aims to keep the
    replicated dimension smaller than the facts, and falls back to the core count if a size is
    unknown. Null keys never match, so their salts are unbounded. Adaptive query execution splits
    any remaining skewed partitions.
    """
    dimension_bytes = _estimate_size_bytes(dimension)
    if dimension_bytes <= _get_broadcast_threshold(facts):
        return facts.join(F.broadcast(dimension), key, how)
    fact_bytes = _UNKNOWN_BYTES if facts.isStreaming else _estimate_size_bytes(facts)
    if max(fact_bytes, dimension_bytes) >= _UNKNOWN_BYTES:
        wanted = facts.sparkSession.sparkContext.defaultParallelism
    else:
        wanted = fact_bytes // max(dimension_bytes, 1) // 2
    num_salts = min(MAX_SALTS, max(2, wanted))
    # Unlike a random salt, this is stable across task retries. The partition id spreads duplicates.
    row_hash = F.hash(F.spark_partition_id(), *facts.columns)
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(
        F.pmod(row_hash, F.lit(num_salts))
    )
    salted = facts.withColumn("_salt", salt)
    replicated = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1)))
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
