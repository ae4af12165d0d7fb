"""Per-sensor baseline mean and standard deviation by iterative outlier removal (sigma clipping)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.operators.keys import join_dimension
from emberline.workspace import Materializer, materialize, temporary_tables

SIGMAS = 3
# Prevents rounding error from discarding a value that lies exactly on a clipping bound.
TOLERANCE = 1e-6

_SENSOR_COLUMNS = ["sensor_id", "received", "rounds"]
_RESULT_COLUMNS = (
    "kept",
    "steps",
    "mean_value",
    "std_value",
    "low",
    "high",
    "is_final",
)
_RESULT_TYPES = ("bigint", "int", "double", "double", "double", "double", "boolean")


def compute_clipped_baselines(readings: DataFrame, bins: int = 1 << 16) -> DataFrame:
    """Compute the sigma-clipped mean and standard deviation of each sensor's valid readings.

    The retained values always form a contiguous range. Spark aggregates that range into a histogram
    of at most `bins` bins, and clipping discards whole bins. A sensor needs another pass over its
    narrowed range only if a clipping bound splits a bin. Results do not depend on `bins`.
    """
    with temporary_tables(readings.sparkSession) as save:
        return materialize(_clip_iteratively(readings, bins, save))


def _clip_iteratively(readings: DataFrame, bins: int, save: Materializer) -> DataFrame:
    value = F.col("reading_value")
    values = save(readings.select("sensor_id", value))
    state = values.groupBy("sensor_id").agg(
        F.count("*").alias("received"),
        F.lit(0).alias("rounds"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    )
    result = None
    while result is None or not state.isEmpty():
        clipped = save(_clip_once(values, state, bins))
        converged = clipped.filter("is_final")
        state = clipped.filter("NOT is_final").select(state.columns)
        result = converged if result is None else result.union(converged)
    discarded = (F.col("received") - F.col("kept")).alias("discarded")
    return result.select(
        "sensor_id", "kept", discarded, "rounds", "mean_value", "std_value"
    )


def _clip_once(values: DataFrame, state: DataFrame, bins: int) -> DataFrame:
    value, low, high = map(F.col, ("reading_value", "low", "high"))
    # Halve the operands before subtracting to avoid overflow.
    bin_idx = F.floor(
        F.try_divide(value / 2 - low / 2, high / 2 - low / 2) * (bins - 1)
    )
    bin_stats = F.struct(
        F.min(value), F.max(value), F.count("*"), F.avg(value), F.var_pop(value)
    )
    histograms = (
        join_dimension(values, state, "sensor_id", "inner")
        .filter(value.between(low, high))
        .groupBy(*_SENSOR_COLUMNS, bin_idx.alias("place"))
        .agg(bin_stats.alias("bin"))
        .repartition("sensor_id")
        .sortWithinPartitions("sensor_id", "place")
    )
    result_schema = StructType.fromDDL(
        ", ".join(map(" ".join, zip(_RESULT_COLUMNS, _RESULT_TYPES)))
    )
    schema = StructType([*state.select(_SENSOR_COLUMNS).schema, *result_schema])
    clipped = histograms.mapInArrow(
        lambda batches: map(_clip_histograms, _rebatch_by_sensor(batches)), schema
    )
    return clipped.withColumn("rounds", F.col("rounds") + F.col("steps"))


def _rebatch_by_sensor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted bins at sensor boundaries, buffering at most one batch plus one sensor."""
    pending = []
    for batch in filter(len, batches):
        (rows,) = pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
        last_sensor_start = pc.index(rows["sensor_id"], rows["sensor_id"][-1]).as_py()
        if last_sensor_start:
            yield rows.slice(0, last_sensor_start)
        pending = [rows.slice(last_sensor_start)]
    yield from pending


def _clip_histograms(histograms: pa.RecordBatch) -> pa.RecordBatch:
    sensor_idx = histograms["sensor_id"].dictionary_encode().indices.to_numpy()
    per_sensor = histograms.select(_SENSOR_COLUMNS).filter(
        np.diff(sensor_idx, prepend=-1) > 0
    )
    num_sensors = len(per_sensor)
    bins = np.stack([column.to_numpy() for column in histograms["bin"].flatten()])
    steps = np.zeros(num_sensors, np.int32)
    is_final = np.ones(num_sensors, bool)
    while True:
        bin_min, bin_max, count, bin_mean, bin_var = bins
        bin_mean = np.clip(bin_mean, bin_min, bin_max)
        bin_var = np.where(bin_min < bin_max, bin_var, 0)
        bounds = np.searchsorted(sensor_idx, np.arange(num_sensors + 1))
        sensor_min = bin_min[bounds[:-1]]
        sensor_max = bin_max[bounds[1:] - 1]
        # Subtract the minimum so that equal values have exactly zero deviation. Scale by a power
        # of two near the range so that squares cannot overflow and scaling adds no rounding error.
        scale = np.ldexp(1.0, np.frexp(sensor_max / 2 - sensor_min / 2)[1] - 1)
        offset = (bin_mean / 2 - sensor_min[sensor_idx] / 2) / scale[sensor_idx] * 2
        num_retained = np.bincount(sensor_idx, count, num_sensors)
        mean_offset = (
            np.bincount(sensor_idx, count * offset, num_sensors) / num_retained
        )
        squared_dev = (
            bin_var / scale[sensor_idx] / scale[sensor_idx]
            + (offset - mean_offset[sensor_idx]) ** 2
        )
        mean = (sensor_min / 2 + mean_offset / 2 * scale) * 2
        with np.errstate(over="ignore"):
            std = (
                np.sqrt(
                    np.bincount(sensor_idx, count * squared_dev, num_sensors)
                    / num_retained
                )
                * scale
            )
            low = np.fmax(sensor_min, mean - (SIGMAS * std + TOLERANCE))
            high = np.fmin(sensor_max, mean + (SIGMAS * std + TOLERANCE))

        has_outliers = (bin_min < low[sensor_idx]) | (bin_max > high[sensor_idx])
        is_outside = (bin_max < low[sensor_idx]) | (bin_min > high[sensor_idx])
        steps[np.unique(sensor_idx[has_outliers & is_final[sensor_idx]])] += 1
        is_final[sensor_idx[has_outliers & ~is_outside]] = False
        should_drop = is_outside & is_final[sensor_idx]
        if not should_drop.any():
            columns = num_retained.astype(int), steps, mean, std, low, high, is_final
            return pa.record_batch(
                [*per_sensor.columns, *columns], [*_SENSOR_COLUMNS, *_RESULT_COLUMNS]
            )
        sensor_idx = sensor_idx[~should_drop]
        bins = bins[:, ~should_drop]
