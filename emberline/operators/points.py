"""Build the sensor points that the application writes to the time-series store.

A sensor point has one tag and one field, so it is a flat row of (measurement, sensor, point_time,
field_key, float_value, int_value). Arrival columns from the source message are kept if present.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.formats import line_protocol
from emberline.functions.values import is_finite
from emberline.schemas import ARRIVAL_COLUMNS

# Measurement, field and tag names that dashboards query.
TEMPERATURE_MEASUREMENT = "temperature_readings"
PRESSURE_MEASUREMENT = "sensor_pressure"
SMOKE_MEASUREMENT = "smoke_alerts"
FIELD_KEYS = {
    TEMPERATURE_MEASUREMENT: "temperature",
    PRESSURE_MEASUREMENT: "pressure",
    SMOKE_MEASUREMENT: "count",
}
SENSOR_TAG = "sensor"


def to_temperature_points(readings: DataFrame) -> DataFrame:
    """Convert each reading with a finite value to a point at its event time."""
    finite_df = readings.filter(is_finite("reading_value"))
    return _to_points(
        finite_df,
        TEMPERATURE_MEASUREMENT,
        "reading_timestamp",
        float_value=F.col("reading_value"),
    )


def to_pressure_points(df: DataFrame, time: str = "broker_time") -> DataFrame:
    """Convert each row with a finite `pressure` to a point.

    The timestamp defaults to broker time rather than wall-clock time, so replays are idempotent.
    """
    finite_df = df.filter(is_finite("pressure"))
    return _to_points(
        finite_df, PRESSURE_MEASUREMENT, time, float_value=F.col("pressure")
    )


def to_smoke_points(alerts: DataFrame) -> DataFrame:
    """Convert each alert to a point with a count of 1."""
    return _to_points(alerts, SMOKE_MEASUREMENT, "alert_time", int_value=F.lit(1))


def _to_points(
    df: DataFrame,
    measurement: str,
    time: str,
    float_value: Column | None = None,
    int_value: Column | None = None,
) -> DataFrame:
    return df.select(
        F.lit(measurement).alias("measurement"),
        F.nullif("sensor_id", F.lit("")).alias("sensor"),
        F.col(time).alias("point_time"),
        F.lit(FIELD_KEYS[measurement]).alias("field_key"),
        F.lit(float_value).cast("double").alias("float_value"),
        F.lit(int_value).cast("bigint").alias("int_value"),
        *(name for name in ARRIVAL_COLUMNS if name in df.columns),
    )


def build_line_prefix_and_suffix() -> tuple[Column, Column]:
    """Return the line protocol text before and after a sensor point's optional float value.

    The tag is omitted if the sensor is null.
    """
    tag = F.concat(F.lit(f"{SENSOR_TAG}="), line_protocol.escape_name(F.col("sensor")))
    series_key = F.concat_ws(
        ",", line_protocol.escape_measurement(F.col("measurement")), tag
    )
    field_key = line_protocol.escape_name(F.col("field_key"))
    formatted_int = line_protocol.format_integer(F.col("int_value"))
    time = F.unix_millis("point_time")
    return (
        F.concat(series_key, F.lit(" "), field_key, F.lit("=")),
        F.concat_ws("", formatted_int, F.lit(" "), time.cast("string")),
    )
