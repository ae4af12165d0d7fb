"""Jobs that resample, average, downsample and detect stuck values in archived readings."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.time import HOUR, MINUTE
from emberline.operators import series
from emberline.operators.readings import filter_valid_readings
from emberline.plans.inputs import Recording


def resample_and_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to 15-minute buckets and linearly interpolate gaps of up to six hours.

    Each bucket holds the mean of its readings; interpolated buckets have `readings` set to zero.
    """
    readings = Recording(spark, data_dir).usable_archive()
    return series.resample(readings, 15 * MINUTE, longest_gap_ms=6 * HOUR)


def time_weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly time-weighted means so that bursts of readings don't dominate.

    Each value is carried forward until the next one, for at most two hours. `covered_ms` is the
    duration within the hour that had a value.
    """
    readings = filter_valid_readings(Recording(spark, data_dir).archive())
    return series.compute_time_weighted_means(readings, longest_hold_ms=2 * HOUR)


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensor's mean and range over a trailing one-hour window for each reading.

    Both bounds are inclusive, so the window contains the reading and any with the same timestamp.
    """
    return series.compute_trailing_statistics(
        Recording(spark, data_dir).usable_archive(), HOUR
    )


def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series for plotting to the first, last, min and max per six-hour bucket (M4).

    Output rows are original readings, which preserves spikes that averaging would smooth out.
    """
    return series.downsample_m4(
        filter_valid_readings(Recording(spark, data_dir).archive()), 6 * HOUR
    )


def stuck_value_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck sensors: five or more consecutive equal values spanning at least an hour.

    Only a different value ends a run; gaps and invalid readings do not.
    """
    readings = Recording(spark, data_dir).usable_archive()
    return series.find_stuck_runs(readings, min_readings=5, min_duration_ms=HOUR)
