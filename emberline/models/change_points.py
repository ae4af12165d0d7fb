"""Change point detection: optimal piecewise-constant segmentation of each sensor's history."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.readings import compute_hourly_means


def segment_by_change_points(readings: DataFrame, penalty: float) -> DataFrame:
    """Segment each sensor's hourly means, minimizing squared error plus `penalty` per segment.

    A series has one entry per hour of history, regardless of the number of valid readings.
    """

    def assign_segments(series: pa.Array) -> pa.Array:
        return _assign_segment_ids(series, penalty)

    series = (
        compute_hourly_means(readings)
        .groupBy("sensor_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "mean_value"))).alias(
                "hour"
            )
        )
        .withColumn(
            "segment", F.arrow_udf(assign_segments, "array<bigint>")("hour.mean_value")
        )
    )
    return (
        series.select("sensor_id", F.inline_outer(F.arrays_zip("hour", "segment")))
        .groupBy("sensor_id", "segment")
        .agg(
            F.min("hour.hour_start").alias("first_hour"),
            F.max("hour.hour_start").alias("last_hour"),
            F.count("*").alias("active_hours"),
            F.avg("hour.mean_value").alias("segment_level"),
        )
        .drop("segment")
    )


def _assign_segment_ids(series: pa.Array, penalty: float) -> pa.Array:
    """Assign a segment ID to each entry using functional pruning (Maidstone et al., 2017).

    A candidate is a possible start position for the last segment of a series, with that segment's
    running mean and the total cost of ending it at the current position. It is pruned unless it is
    optimal for some interval of segment means, `low` to `high`, which leaves only a few candidates
    even for a stable series. The computation is vectorized across all series in the batch.
    """
    values = series.flatten().to_numpy()
    lengths = pc.list_value_length(series).to_numpy()
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    new_segment_cost = np.zeros(len(series))
    best_start = np.arange(len(values)) - np.repeat(offsets[:-1], lengths)
    candidates = np.zeros((6, 0))

    for pos in range(lengths.max(initial=0)):
        candidates = _fill_gaps(
            candidates, np.flatnonzero(lengths > pos), pos, new_segment_cost
        )
        _, low, high, start, mean, cost = candidates
        series_idx = candidates[0].astype(int)
        segment_length = pos + 1 - start
        value = values[offsets[series_idx] + pos]
        delta = value - mean
        mean += delta / segment_length
        cost += delta * (value - mean)

        min_cost = np.full(len(series), np.inf)
        np.fmin.at(min_cost, series_idx, cost)
        is_optimal = cost == min_cost[series_idx]
        best_start[offsets[series_idx[is_optimal]] + pos] = start[is_optimal]
        new_segment_cost = min_cost + penalty
        margin = new_segment_cost[series_idx] - cost
        radius = np.sqrt(np.maximum(margin, 0) / segment_length)
        low[:], high[:] = np.maximum(low, mean - radius), np.minimum(
            high, mean + radius
        )
        candidates = candidates[
            :, (margin > 0) & (low <= high) & (lengths[series_idx] > pos + 1)
        ]

    is_segment_start = np.zeros(len(values), int)
    series_start, end = offsets[:-1], offsets[1:]
    while (pending := end > series_start).any():
        series_start, end = (
            series_start[pending],
            series_start[pending] + best_start[end[pending] - 1],
        )
        is_segment_start[end] = 1
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.cumsum(is_segment_start)
    )


def _fill_gaps(
    candidates: np.ndarray,
    active_series: np.ndarray,
    place: int,
    new_segment_cost: np.ndarray,
) -> np.ndarray:
    """Insert a candidate starting at index `place` for each uncovered interval of segment means.

    The rows of `candidates` are series index, low, high, start, mean and cost. Its columns are
    sorted by series index, then low.
    """
    ends = np.searchsorted(candidates[0], active_series, "right")
    series_idx = np.insert(candidates[0], ends, active_series).astype(int)
    high = np.insert(candidates[1], ends, np.inf)
    low = np.insert(
        candidates[2], np.searchsorted(candidates[0], active_series), -np.inf
    )
    insert_idx = np.insert(np.arange(candidates.shape[1]), ends, ends)
    gaps = np.stack(
        np.broadcast_arrays(
            series_idx, low, high, place, 0.0, new_segment_cost[series_idx]
        )
    )
    return np.insert(candidates, insert_idx[low < high], gaps[:, low < high], axis=1)
