"""Day-ahead forecast of each sensor's hourly temperature.

The model has a level, a trend and two daily harmonics. It is fitted to the sensor's hourly means by
iteratively reweighted least squares (IRLS), making it robust to heat events, faults and error codes.
"""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, to_millis
from emberline.operators.readings import compute_hourly_means
from emberline.workspace import materialize

MIN_TRAINING_READINGS = 48
HORIZON_HOURS = 24

_IRLS_ITERATIONS = 8
# A residual at this multiple of the median absolute residual gets half weight (Cauchy weights).
_HALF_WEIGHT_AT = 3.5
_MIN_RESIDUAL_SCALE = 0.05
# Ridge penalties on level, trend and the cosine and sine of both harmonics; they keep the fit
# well defined for sensors with only a few hours of data.
_PENALTIES = (1e-6, 1.0, 0.1, 0.1, 2.0, 2.0)


def forecast_day(readings: DataFrame, train_from: datetime, day: datetime) -> DataFrame:
    """Return the `forecast` and `actual` for each hour of `day`, trained on prior valid readings."""
    start_ms = to_millis(train_from)
    history_hours = (to_millis(day) - start_ms) // HOUR
    hour = F.col("hour")
    hourly_means = materialize(
        compute_hourly_means(readings)
        .withColumn("hour", F.floor((F.unix_millis("hour_start") - start_ms) / HOUR))
        .filter((hour >= 0) & (hour < history_hours + HORIZON_HOURS))
    )

    def predict(histories: pa.Array) -> pa.Array:
        return _predict(histories, history_hours)

    # A history has at most one entry per training hour, regardless of the number of readings.
    histories = (
        hourly_means.filter(hour < history_hours)
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.collect_list(F.struct(hour, "mean_value")).alias("history"),
        )
        .filter(F.col("readings") >= MIN_TRAINING_READINGS)
    )
    predicted = F.posexplode(F.arrow_udf(predict, "array<double>")("history"))
    return (
        histories.select("sensor_id", predicted.alias("ahead", "forecast"))
        .withColumn("hour", F.col("ahead").cast("bigint") + history_hours)
        .join(hourly_means.filter(hour >= history_hours), ["sensor_id", "hour"], "left")
        .select(
            "sensor_id",
            F.timestamp_millis(start_ms + hour * HOUR).alias("hour_start"),
            "forecast",
            F.col("mean_value").alias("actual"),
        )
    )


def _predict(histories: pa.Array, history_hours: int) -> pa.Array:
    """Fit and forecast all sensors in a batch at once, using one matrix row per sensor."""
    hour, mean = (column.to_numpy() for column in histories.flatten().flatten())
    observed = np.full((len(histories), history_hours), np.nan)
    observed[pc.list_parent_indices(histories).to_numpy(), hour] = mean
    level = np.nanmedian(observed, axis=1, keepdims=True)
    residuals = observed = observed - level

    days = (np.arange(history_hours + HORIZON_HOURS) - history_hours / 2) / 24
    harmonics = [
        func(2 * np.pi * freq * days) for freq in (1, 2) for func in (np.cos, np.sin)
    ]
    x_train, x_forecast = np.split(
        np.column_stack([np.ones_like(days), days, *harmonics]), [history_hours]
    )
    outer_products = np.einsum("hi,hj->hij", x_train, x_train)
    for _ in range(_IRLS_ITERATIONS):
        scale = np.nanmedian(np.abs(residuals), axis=1, keepdims=True).clip(
            _MIN_RESIDUAL_SCALE
        )
        weights = np.nan_to_num(1 / (1 + (residuals / (_HALF_WEIGHT_AT * scale)) ** 2))
        normal_matrix = np.tensordot(weights, outer_products, 1) + np.diag(_PENALTIES)
        rhs = (weights * np.nan_to_num(observed)) @ x_train
        coefficients = np.linalg.solve(normal_matrix, rhs[..., None])[..., 0]
        residuals = observed - coefficients @ x_train.T

    forecasts = np.nan_to_num(level + coefficients @ x_forecast.T)
    offsets = np.arange(0, forecasts.size + 1, HORIZON_HOURS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, forecasts.ravel())
