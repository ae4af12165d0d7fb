"""Anomaly scoring against each sensor's median and median absolute deviation (MAD)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.operators.keys import join_dimension
from emberline.operators.medians import compute_lower_medians
from emberline.operators.readings import filter_valid_readings
from emberline.workspace import materialize

MIN_TRAINING_READINGS = 20
# Converts a MAD to a standard deviation, assuming a normal distribution.
MAD_SCALE_FACTOR = 1.4826
MIN_SPREAD = 0.1
ANOMALY_THRESHOLD = 3.5


def fit_sensor_baselines(readings: DataFrame) -> DataFrame:
    """Compute `centre` (median) and `spread` (scaled MAD) per sensor with enough valid readings."""
    value_counts = materialize(
        readings.groupBy("sensor_id", "reading_value").agg(F.count("*").alias("copies"))
    )
    medians = (
        compute_lower_medians(
            value_counts, ["sensor_id"], "reading_value", weight="copies"
        )
        .filter(F.col("count") >= MIN_TRAINING_READINGS)
        .select("sensor_id", F.col("median").alias("centre"))
    )
    deviations = join_dimension(value_counts, medians, "sensor_id", "inner").withColumn(
        "distance", F.abs(F.col("reading_value") - F.col("centre"))
    )
    spread = F.greatest(MAD_SCALE_FACTOR * F.col("median"), F.lit(MIN_SPREAD))
    mad_df = compute_lower_medians(
        deviations, ["sensor_id", "centre"], "distance", weight="copies"
    )
    return mad_df.select("sensor_id", "centre", spread.alias("spread"))


def with_anomaly_scores(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Keep finite readings that have a sensor ID, and add `score` and `is_anomaly`.

    Both columns are null for sensors with no baseline in `ranges`.
    """
    score = F.abs(F.col("reading_value") - F.col("centre")) / F.col("spread")
    return join_dimension(filter_valid_readings(readings), ranges, "sensor_id").select(
        *readings.columns,
        score.alias("score"),
        (score > ANOMALY_THRESHOLD).alias("is_anomaly")
    )
