"""Fleet reports that join readings and alerts with the sensor dimension table.

Readings are pre-aggregated to a few rows per sensor before the join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import (
    DAY,
    HOUR,
    bucket_start,
    day_start_ms,
    floor_to,
    utc_date,
)
from emberline.functions.values import sensor_number
from emberline.operators.keys import join_dimension
from emberline.operators.medians import compute_lower_medians
from emberline.operators.pressure import with_pressure
from emberline.operators.readings import normalize_sensor_ids


def build_hourly_overview(
    readings: DataFrame, alerts: DataFrame, pressure_table: DataFrame
) -> DataFrame:
    """Aggregate valid readings and alerts per sensor and hour, and add the sensor's pressure."""
    reading_events = readings.select(
        "sensor_id", F.col("reading_timestamp").alias("at"), "reading_value"
    )
    alert_events = alerts.select("sensor_id", F.col("alert_time").alias("at"))
    hourly_stats = (
        reading_events.unionByName(alert_events, allowMissingColumns=True)
        .groupBy("sensor_id", bucket_start("at", HOUR).alias("hour_start"))
        .agg(
            F.count("reading_value").alias("readings"),
            F.avg("reading_value").alias("mean_temperature"),
            F.count_if(F.col("reading_value").isNull()).alias("alerts"),
        )
    )
    return with_pressure(hourly_stats, pressure_table)


def with_reading_totals(sensors: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the count, sum and maximum of each registered sensor's valid `readings`."""
    totals_by_raw_id = readings.groupBy("sensor_id").agg(
        F.count("*").alias("readings"),
        F.sum("reading_value").alias("total"),
        F.max("reading_value").alias("max_value"),
    )
    totals_by_sensor = (
        normalize_sensor_ids(totals_by_raw_id)
        .groupBy("sensor_id")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("total").alias("total"),
            F.max("max_value").alias("max_value"),
        )
    )
    return sensors.join(totals_by_sensor, "sensor_id", "left")


def aggregate_by_model_and_team(
    sensors: DataFrame, readings: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate sensors, valid readings and alerts over a cube of model and team."""
    alert_counts = (
        normalize_sensor_ids(alerts)
        .groupBy("sensor_id")
        .agg(F.count("*").alias("alerts"))
    )
    rollup_levels = F.array(*map(F.lit, ("model_team", "model", "team", "total")))
    aggregates = {
        "sensors": F.count("*"),
        "silent_sensors": F.count_if(F.col("readings").isNull()),
        "readings": F.zeroifnull(F.sum("readings")),
        "alerts": F.zeroifnull(F.sum("alerts")),
        "mean_temperature": F.sum("total") / F.sum("readings"),
    }
    return (
        with_reading_totals(sensors, readings)
        .join(alert_counts, "sensor_id", "left")
        .cube("sensor_model", "managed_by")
        .agg(
            F.get(rollup_levels, F.grouping_id().cast("int")).alias("rollup_level"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
        .select("rollup_level", "sensor_model", "managed_by", *aggregates)
    )


def compute_daily_availability(
    sensors: DataFrame, readings: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the reading count, active hours and longest gap per registered sensor and day.

    Every day from `first_day` to `last_day` inclusive is reported, even if it has no readings.
    """
    time = F.col("reading_timestamp")
    time_ms = F.col("at")
    day = F.col("reading_date")
    start = F.timestamp_millis(day_start_ms(F.lit(first_day)))
    end = F.timestamp_millis(day_start_ms(F.lit(last_day)) + DAY)
    counts_by_timestamp = (
        normalize_sensor_ids(readings.filter((time >= start) & (time < end)))
        .groupBy("sensor_id", F.unix_millis(time).alias("at"))
        .agg(F.count_distinct("reading_id").alias("readings"))
        .withColumn("hour", floor_to(time_ms, HOUR))
    )
    hour_window = Window.partitionBy("sensor_id", "hour").orderBy(time_ms)
    hourly_stats = (
        counts_by_timestamp.withColumn(
            "pause", time_ms - F.lag(time_ms).over(hour_window)
        )
        .groupBy("sensor_id", "hour")
        .agg(
            F.sum("readings").alias("readings"),
            F.min(time_ms).alias("first_at"),
            F.max(time_ms).alias("last_at"),
            F.max("pause").alias("inner_pause"),
        )
        .withColumn("reading_date", utc_date(F.timestamp_millis("hour")))
    )
    previous_ms = F.lag("last_at").over(
        Window.partitionBy("sensor_id", day).orderBy("hour")
    )
    trailing_gap = day_start_ms(day) + DAY - F.max("last_at")
    daily_stats = (
        hourly_stats.withColumn(
            "pause", F.col("first_at") - F.coalesce(previous_ms, day_start_ms(day))
        )
        .groupBy("sensor_id", day)
        .agg(
            F.sum("readings").alias("readings"),
            F.count("*").cast("int").alias("active_hours"),
            F.greatest(F.max("pause"), F.max("inner_pause"), trailing_gap).alias(
                "longest_silence_ms"
            ),
        )
    )
    date_spine = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias(
        "reading_date"
    )
    return (
        sensors.select("sensor_id", date_spine)
        .join(daily_stats, ["sensor_id", "reading_date"], "left")
        .fillna({"readings": 0, "active_hours": 0, "longest_silence_ms": DAY})
    )


def rank_hottest_sensors_per_team(
    sensors: DataFrame, readings: DataFrame, places: int
) -> DataFrame:
    """Return each team's top `places` sensors by daily peak value. `readings` must be finite."""
    peak_sort_key = F.struct(
        (-F.col("reading_value")).alias("negated"), "reading_timestamp"
    )
    daily_peaks = (
        normalize_sensor_ids(readings)
        .groupBy("sensor_id", utc_date("reading_timestamp").alias("reading_date"))
        .agg(
            F.max("reading_value").alias("peak_value"),
            F.min(peak_sort_key)["reading_timestamp"].alias("peak_time"),
        )
    )
    # Spark pushes down the rank limit, so each task shuffles only its top rows per group.
    rank_window = Window.partitionBy("managed_by", "reading_date").orderBy(
        F.desc("peak_value"), "sensor_id"
    )
    return (
        daily_peaks.join(sensors, "sensor_id")
        .withColumn("heat_rank", F.row_number().over(rank_window))
        .filter(F.col("heat_rank") <= places)
        .select(
            "managed_by",
            "reading_date",
            "heat_rank",
            "sensor_id",
            "peak_value",
            "peak_time",
        )
    )


def find_peer_outliers(
    sensors: DataFrame, readings: DataFrame, min_peers: int, tolerance: float
) -> DataFrame:
    """Return hourly sensor medians that deviate from the zone median by more than `tolerance`."""
    bucketed_readings = normalize_sensor_ids(readings).withColumn(
        "hour_start", bucket_start("reading_timestamp", HOUR)
    )
    sensor_zones = sensors.select("sensor_id", "zone_id").dropna()
    sensor_medians = (
        compute_lower_medians(
            bucketed_readings, ["sensor_id", "hour_start"], "reading_value"
        )
        .select("sensor_id", "hour_start", F.col("median").alias("sensor_median"))
        .join(sensor_zones, "sensor_id")
    )
    zone_medians = compute_lower_medians(
        sensor_medians, ["zone_id", "hour_start"], "sensor_median"
    )
    deviation = F.col("sensor_median") - F.col("median")
    return (
        sensor_medians.join(
            zone_medians.filter(F.col("count") >= min_peers), ["zone_id", "hour_start"]
        )
        .filter(F.abs(deviation) > tolerance)
        .select(
            "sensor_id",
            "hour_start",
            "zone_id",
            F.col("count").alias("zone_sensors"),
            "sensor_median",
            F.col("median").alias("zone_median"),
            deviation.alias("deviation"),
        )
    )


def with_sensor_details(
    df: DataFrame, sensors: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add the model, team and zone name of each row's sensor, or nulls if it is not registered."""
    sensor_dim = sensors.select(
        F.col("sensor_id").alias("sensor_number"),
        "sensor_model",
        "managed_by",
        "zone_id",
    )
    with_sensor = join_dimension(
        df.withColumn("sensor_number", sensor_number()), sensor_dim, "sensor_number"
    )
    with_zone = join_dimension(
        with_sensor, zones.select("zone_id", "zone_name"), "zone_id"
    )
    return with_zone.select(*df.columns, "sensor_model", "managed_by", "zone_name")
