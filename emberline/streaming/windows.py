"""Windowed streaming aggregations. State is one partial aggregate per key and open window."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, SECOND, millis_between
from emberline.operators.averages import mean_and_count, filter_readings_with_values
from emberline.operators.sketches import approx_quantiles
from emberline.schemas import ARRIVAL_COLUMNS, READING_FIELDS
from emberline.streaming.event_time import EventTimeWindower


def split_by_clock_skew(
    readings: DataFrame, max_lead_ms: int
) -> tuple[DataFrame, DataFrame]:
    """Return readings that may advance the watermark, and future-dated ones with `lead_ms`."""
    lead_ms = millis_between("broker_time", "reading_timestamp").alias("lead_ms")
    future_df = readings.select(*ARRIVAL_COLUMNS, *READING_FIELDS, lead_ms).filter(
        F.col("lead_ms") > max_lead_ms
    )
    return readings.filter(lead_ms <= max_lead_ms), future_df


def window_averages(
    readings: DataFrame,
    size_ms: int,
    slide_ms: int | None = None,
    ticks: DataFrame | None = None,
) -> DataFrame:
    """Compute each sensor's mean per tumbling or sliding window, timestamped at the window end."""
    windower = EventTimeWindower(
        filter_readings_with_values(readings), "reading_timestamp", ticks
    )
    return windower.windows(["sensor_id"], mean_and_count(), size_ms, slide_ms).select(
        "sensor_id",
        F.col("window_end").alias("reading_timestamp"),
        "reading_value",
        "readings",
    )


def session_averages(
    readings: DataFrame, gap_ms: int, ticks: DataFrame | None = None
) -> DataFrame:
    """Compute each sensor's mean per session window of readings at most `gap_ms` apart."""
    windower = EventTimeWindower(
        filter_readings_with_values(readings), "reading_timestamp", ticks
    )
    return windower.sessions(["sensor_id"], mean_and_count(), gap_ms).select(
        "sensor_id",
        F.col("window_start").alias("session_start"),
        F.col("window_end").alias("reading_timestamp"),
        "reading_value",
        "readings",
    )


def alert_counts(
    alerts: DataFrame, size_ms: int, ticks: DataFrame | None = None
) -> DataFrame:
    """Count alerts per sensor and window."""
    counts_df = EventTimeWindower(alerts, "alert_time", ticks).windows(
        ["sensor_id"], [F.count("*").alias("alerts")], size_ms
    )
    return counts_df.select("sensor_id", "window_end", "alerts")


def delivery_delays(
    readings: DataFrame, quantiles: Mapping[str, float], ticks: DataFrame | None = None
) -> DataFrame:
    """Compute quantiles of measurement-to-arrival latency in milliseconds, per arrival hour."""
    delay_ms = millis_between("reading_timestamp", "broker_time")
    aggregations = [
        F.count("*").alias("messages"),
        F.count_if(delay_ms > 5 * SECOND).alias("over_5s"),
        *approx_quantiles(delay_ms, quantiles),
    ]
    hourly_df = EventTimeWindower(readings, "broker_time", ticks).windows(
        [], aggregations, HOUR
    )
    return hourly_df.select(
        F.col("window_start").alias("hour_start"), "messages", "over_5s", *quantiles
    )
