"""Predict which sensors will raise a smoke alert in the next hour."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    floor_to,
    timestamp_literal,
    add_millis,
)
from emberline.functions.values import is_error_code
from emberline.models import classifier

_REG_PARAM = 1e-4


def build_hourly_examples(readings: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build `features` and the `alert_follows` label for each sensor and hour with a valid reading.

    To avoid leakage, the features use only data from before the end of that hour.
    """
    value = F.col("value")
    event_ms = F.col("at")
    hour = F.col("hour")
    reading_events = readings.select(
        "sensor_id",
        F.unix_millis("reading_timestamp").alias("at"),
        F.when(~is_error_code("reading_value"), F.col("reading_value")).alias("value"),
        F.lit(False).alias("is_alert"),
    )
    alert_events = alerts.select(
        "sensor_id", F.unix_millis("alert_time"), F.lit(None), F.lit(True)
    )
    hourly_stats = (
        reading_events.union(alert_events)
        .groupBy("sensor_id", floor_to(event_ms, HOUR).alias("hour"))
        .agg(
            F.count_if(~F.col("is_alert")).alias("readings"),
            F.count_if("is_alert").alias("alerts"),
            F.max(F.when(F.col("is_alert"), event_ms)).alias("last_alert_at"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
            F.max(F.when(value.isNotNull(), F.struct(event_ms, value)))["value"].alias(
                "latest"
            ),
        )
    )
    window = Window.partitionBy("sensor_id").orderBy(hour)
    trailing_24h = window.rangeBetween(-DAY, -HOUR)
    trailing_2h = window.rangeBetween(-2 * HOUR, -1)
    return (
        hourly_stats.withColumns(
            {
                "usual": F.avg("lowest").over(trailing_24h),
                "alerting_share": F.avg(F.signum("alerts")).over(trailing_24h),
                "earlier_highest": F.max("highest").over(trailing_2h),
                "earlier_alerts": F.sum("alerts").over(trailing_2h),
                "next_alerts": F.sum("alerts").over(window.rangeBetween(HOUR, HOUR)),
            }
        )
        .filter(F.col("readings") > 0)
        .select(
            "sensor_id",
            F.timestamp_millis(hour).alias("hour_start"),
            (F.zeroifnull("next_alerts") > 0).alias("alert_follows"),
            F.array(*(F.zeroifnull(feature) for feature in _feature_columns())).alias(
                "features"
            ),
        )
    )


def _feature_columns() -> list[Column]:
    def scale_diff(
        value_col: str, baseline_col: str, min_diff: float, max_diff: float
    ) -> Column:
        """Scale a difference of `min_diff` to `max_diff` degrees to [0, 1], clamping the result."""
        scaled = (F.col(value_col) - F.col(baseline_col) - min_diff) / (
            max_diff - min_diff
        )
        return F.least(F.greatest(scaled, F.lit(0.0)), F.lit(1.0))

    heat_score = scale_diff("latest", "usual", 3, 10)
    is_alerting = F.signum("alerts")
    ms_since_alert = F.col("hour") + HOUR - F.col("last_alert_at")
    return [
        heat_score,
        scale_diff("latest", "usual", 10, 35),
        scale_diff("latest", "lowest", 1, 8),
        scale_diff("highest", "latest", 1, 8),
        scale_diff("earlier_highest", "usual", 10, 35),
        is_alerting,
        is_alerting * heat_score,
        F.exp(-ms_since_alert / (5 * MINUTE)),
        F.signum("earlier_alerts"),
        F.col("alerting_share"),
    ]


def train(examples: DataFrame, cutoff: datetime, path: str) -> None:
    """Train a model on the examples whose label was known by `cutoff` and save it to `path`."""
    labelled = examples.filter(
        add_millis("hour_start", 2 * HOUR) <= timestamp_literal(cutoff)
    )
    classifier.train(
        labelled, "alert_follows", len(_feature_columns()), path, _REG_PARAM
    )


def with_risk(examples: DataFrame, path: str) -> DataFrame:
    """Add a `risk` score to each example using the model saved at `path`."""
    return classifier.with_probability(examples, path, "risk")
