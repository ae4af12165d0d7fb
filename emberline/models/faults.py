"""Detect dead, stuck, noisy, shifted or spiky sensors, using technician inspections as labels."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import DAY, HOUR, MINUTE, floor_to, utc_date
from emberline.functions.values import is_error_code
from emberline.models import classifier
from emberline.operators.readings import normalize_sensor_ids

_SLOT_MS = 5 * MINUTE
_SPIKE_DEGREES = 6
_REG_PARAM = 1e-2


def with_day_features(inspections: DataFrame, readings: DataFrame) -> DataFrame:
    """Add `features` from each sensor's valid readings on its inspection date, or zeros if none.

    Readings are first aggregated into five-minute slots to bound the size of each window and median.
    """
    slot, mean = F.col("slot"), F.col("mean")
    slot_stats = (
        normalize_sensor_ids(readings.filter(~is_error_code("reading_value")))
        .groupBy(
            "sensor_id",
            floor_to(F.unix_millis("reading_timestamp"), _SLOT_MS).alias("slot"),
        )
        .agg(
            F.avg("reading_value").alias("mean"),
            F.min("reading_value").alias("lowest"),
            F.max("reading_value").alias("highest"),
        )
        .join(inspections, "sensor_id", "semi")
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy(slot)
    prev_mean = F.lag(mean).over(sensor_window)
    next_mean = F.lead(mean).over(sensor_window)
    hour_of_day_window = Window.partitionBy(
        "sensor_id", floor_to(F.pmod(slot, DAY), HOUR)
    )
    fault_indicators = {
        "bend": F.abs(mean - (prev_mean + next_mean) / 2),
        "is_flat": (F.col("lowest") == F.lag("highest").over(sensor_window)).cast(
            "double"
        ),
        "spike_up": F.col("highest") - F.greatest(prev_mean, next_mean),
        "spike_down": F.least(prev_mean, next_mean) - F.col("lowest"),
        "offset": mean - F.median(mean).over(hour_of_day_window),
    }
    daily_stats = (
        slot_stats.withColumns(fault_indicators)
        .groupBy("sensor_id", utc_date(F.timestamp_millis(slot)).alias("inspected_on"))
        .agg(
            F.count("*").alias("slots"),
            F.avg("is_flat").alias("flat_share"),
            F.median("bend").alias("noise"),
            F.abs(F.median("offset")).alias("shift"),
            F.median(F.abs("offset")).alias("scatter"),
            F.count_if(F.col("spike_up") > _SPIKE_DEGREES).alias("spikes_up"),
            F.count_if(F.col("spike_down") > _SPIKE_DEGREES).alias("spikes_down"),
        )
        .withColumn("least_noise", F.min("noise").over(Window.partitionBy("sensor_id")))
    )
    features = F.array(
        *(F.zeroifnull(feature) for feature in _feature_columns())
    ).alias("features")
    joined = inspections.join(daily_stats, ["sensor_id", "inspected_on"], "left")
    return joined.select(*inspections.columns, features)


def _feature_columns() -> list[Column]:
    return [
        F.signum("slots"),
        F.col("flat_share"),
        F.tanh(F.col("noise") / 2),
        F.tanh(F.col("noise") - F.col("least_noise")),
        F.tanh(F.col("shift") / 4),
        F.tanh(F.col("scatter") / 2),
        F.tanh(F.col("spikes_up") / 3),
        F.tanh(F.col("spikes_down")),
    ]


def train(inspections: DataFrame, path: str) -> None:
    """Train a model on the `features` of the labelled inspections and save it to `path`."""
    labelled = inspections.filter(F.col("faulty").isNotNull())
    classifier.train(labelled, "faulty", len(_feature_columns()), path, _REG_PARAM)


def with_fault_score(inspections: DataFrame, path: str) -> DataFrame:
    """Add a `fault_score` to each inspection using the model saved at `path`."""
    return classifier.with_probability(inspections, path, "fault_score")
