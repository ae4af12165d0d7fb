"""Least-squares fit of each sensor's level, drift and daily cycle."""

import math
from datetime import datetime
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import DAY, HOUR, to_millis

# Separating drift from the daily cycle requires this many distinct hours of day and three dates.
MIN_HOURS_OF_DAY = 12

_TERMS = ("days", "cosine", "sine")
_VALUE = "value"


def fit_drift(readings: DataFrame, origin: datetime) -> DataFrame:
    """Fit `base_level + drift_per_day*d + a*cos(2*pi*d) + b*sin(2*pi*d)`, d in days since `origin`.

    The fit needs only means and covariances, which Spark merges across partitions, so it scales to
    any number of valid readings per sensor. The 3x3 normal equations are solved by Cramer's rule.
    """
    millis = F.unix_millis("reading_timestamp")
    days = (millis - to_millis(origin)) / DAY
    moments = (
        readings.select(
            "sensor_id",
            days.alias("days"),
            F.cos(math.tau * days).alias("cosine"),
            F.sin(math.tau * days).alias("sine"),
            F.col("reading_value").alias(_VALUE),
            (F.floor(millis / DAY) - to_millis(origin) // DAY).alias("date"),
            F.floor(F.pmod(millis, DAY) / HOUR).cast("int").alias("hour"),
        )
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            _has_three_distinct_values(F.col("date")).alias("has_three_dates"),
            F.expr("bit_count(bit_or(shiftleft(1, hour)))").alias("hours"),
            (F.min(_VALUE) == F.max(_VALUE)).alias("is_flat"),
            *(F.avg(name).alias(name) for name in (*_TERMS, _VALUE)),
            *(
                F.covar_pop(*pair).alias(_covariance_name(*pair))
                for pair in combinations_with_replacement((*_TERMS, _VALUE), 2)
            ),
        )
        .filter(F.col("has_three_dates") & (F.col("hours") >= MIN_HOURS_OF_DAY))
    )

    def solve_coefficient(term: str) -> Column:
        substituted = [_VALUE if other == term else other for other in _TERMS]
        ratio = F.try_divide(_determinant(substituted), _determinant(list(_TERMS)))
        return F.when(F.col("is_flat"), 0.0).otherwise(ratio)

    slopes = {term: F.col(f"per_{term}") for term in _TERMS}
    explained_variance = sum(
        slope * _covariance(term, _VALUE) for term, slope in slopes.items()
    )
    residual_variance = F.greatest(
        _covariance(_VALUE, _VALUE) - explained_variance, F.lit(0.0)
    )
    intercept = F.col(_VALUE) - sum(
        slope * F.col(term) for term, slope in slopes.items()
    )
    return moments.withColumns(
        {f"per_{term}": solve_coefficient(term) for term in _TERMS}
    ).select(
        "sensor_id",
        "readings",
        intercept.alias("base_level"),
        slopes["days"].alias("drift_per_day"),
        F.hypot(slopes["cosine"], slopes["sine"]).alias("amplitude"),
        F.when(F.col("is_flat"), 0.0)
        .otherwise(F.sqrt(residual_variance))
        .alias("rmse"),
    )


def _has_three_distinct_values(column: Column) -> Column:
    """Build an aggregate that checks whether an integer column has at least three distinct values.

    The sum of (x - min) * (max - x) is positive only if some value lies strictly between the
    minimum and maximum, so there is no need to collect the distinct values.
    """
    minimum, maximum = F.min(column), F.max(column)
    sum_squares = F.sum(column * column)
    return (minimum + maximum) * F.sum(column) > sum_squares + F.count(
        column
    ) * minimum * maximum


def _covariance_name(left: str, right: str) -> str:
    return "_with_".join(sorted((left, right)))


def _covariance(left: str, right: str) -> Column:
    return F.col(_covariance_name(left, right))


def _determinant(columns: list[str]) -> Column:
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance(t, name) for name in columns] for t in _TERMS
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
