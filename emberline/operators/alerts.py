"""Parse, sessionize and aggregate smoke alerts, and correlate them with readings."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, floor_to, millis_between
from emberline.functions.values import decode_utf8_lenient
from emberline.operators.keys import filter_by_keys
from emberline.operators.readings import deduplicate_by_timestamp
from emberline.operators.sequences import (
    join_as_of,
    apply_per_distinct_timestamp,
    sessions,
    with_interval_aggregates,
)
from emberline.schemas import POSITION_COLUMNS

ALERT_COLUMNS = (*POSITION_COLUMNS, "sensor_id", "alert_time")


def parse_alerts(messages: DataFrame) -> DataFrame:
    """Parse each non-null payload as an alert, using the full untrimmed text as the sensor id.

    Alerts carry no event time, so the broker timestamp is used instead.
    """
    return messages.filter(F.col("payload").isNotNull()).select(
        *POSITION_COLUMNS,
        "broker_time",
        decode_utf8_lenient("payload").alias("sensor_id"),
        F.col("broker_time").alias("alert_time"),
    )


def sessionize_alerts(alerts: DataFrame, gap_ms: int) -> DataFrame:
    """Return one row per sensor and session of consecutive alerts at most `gap_ms` apart."""
    previous_end = F.lag("last_time").over(
        Window.partitionBy("sensor_id").orderBy("first_time")
    )
    return sessions(
        alerts, ["sensor_id"], "alert_time", gap_ms, {"alerts": F.lit(1)}
    ).select(
        "sensor_id",
        F.col("first_time").alias("first_alert"),
        F.col("last_time").alias("last_alert"),
        "alerts",
        millis_between(previous_end, "first_time").alias("quiet_before_ms"),
    )


def with_last_temperature(
    alerts: DataFrame, readings: DataFrame, max_age_ms: int
) -> DataFrame:
    """Add the sensor's latest reading as of each alert, or nulls if older than `max_age_ms`."""
    # Alerts are rare, so filtering to their lookback hours prunes most readings before the join.
    alert_ms = F.unix_millis("alert_time")
    lookback_hour = F.explode(
        F.sequence(floor_to(alert_ms - max_age_ms, HOUR), alert_ms, F.lit(HOUR))
    )
    reading_hour = floor_to(F.unix_millis("reading_timestamp"), HOUR)
    candidate_readings = filter_by_keys(
        deduplicate_by_timestamp(readings).withColumn("hour", reading_hour),
        alerts.withColumn("hour", lookback_hour),
        ["sensor_id", "hour"],
    ).drop("hour")

    def join_latest_reading(alert_times: DataFrame) -> DataFrame:
        return join_as_of(
            alert_times,
            candidate_readings,
            "sensor_id",
            "alert_time",
            "reading_timestamp",
        )

    matched = apply_per_distinct_timestamp(
        alerts, "sensor_id", "alert_time", join_latest_reading
    )
    age = millis_between("match.reading_timestamp", "alert_time")
    is_recent = age <= max_age_ms
    return matched.select(
        *ALERT_COLUMNS,
        F.when(is_recent, F.col("match.reading_id")).alias("reading_id"),
        F.when(is_recent, F.col("match.reading_value")).alias("temperature"),
        F.when(is_recent, age).alias("age_ms"),
    )


def confirm_alerts(
    alerts: DataFrame, hot_readings: DataFrame, within_ms: int
) -> DataFrame:
    """Return alerts whose sensor has a hot reading at most `within_ms` before or after them."""
    confirm = partial(
        _find_confirmed_alert_times, hot_readings=hot_readings, within_ms=within_ms
    )
    return apply_per_distinct_timestamp(
        alerts.select(*ALERT_COLUMNS), "sensor_id", "alert_time", confirm
    )


def _find_confirmed_alert_times(
    alert_times: DataFrame, hot_readings: DataFrame, within_ms: int
) -> DataFrame:
    """Return the hot reading count and peak value for each confirmed (sensor, alert time) pair.

    Each reading is expanded to the interval of alert times it confirms, which avoids a many-to-many
    join between bursts of alerts and readings. Each interval spans two consecutive time blocks.
    """
    is_start = F.col("starts")
    edge = F.col("edge")
    block_keys = ["sensor_id", "block"]
    block = floor_to(edge, 2 * within_ms)

    def split_interval(start: Column, end: Column) -> Column:
        return F.stack(F.lit(2), F.lit(True), start, F.lit(False), end).alias(
            "starts", "edge"
        )

    reading_ms = F.unix_millis("reading_timestamp")
    segments = hot_readings.select(
        "sensor_id",
        "reading_id",
        "reading_value",
        split_interval(reading_ms - within_ms, reading_ms + within_ms),
    ).withColumn("block", block)
    peaks = segments.groupBy(*block_keys, is_start, edge).agg(
        F.max("reading_value").alias("peak_value")
    )

    # Trim overlapping segments within a block so an id sent with several timestamps counts once.
    first_start = F.min(F.when(is_start, edge))
    last_end = F.max(F.when(~is_start, edge))
    trimmed_start = F.when(first_start <= last_end, last_end + 1).otherwise(first_start)
    counts = (
        segments.groupBy(*block_keys, "reading_id")
        .agg(trimmed_start.alias("start"), last_end.alias("end"))
        .select(
            *block_keys,
            F.lit(1).alias("hot_readings"),
            split_interval(F.col("start"), F.col("end")),
        )
        .filter(edge.isNotNull())
    )
    events = (
        alert_times.withColumn("edge", F.unix_millis("alert_time"))
        .withColumns({"starts": F.lit(True), "block": block})
        .unionByName(counts, allowMissingColumns=True)
        .unionByName(peaks, allowMissingColumns=True)
    )
    aggregates = {"hot_readings": F.sum, "peak_value": F.max}
    return (
        with_interval_aggregates(events, block_keys, aggregates)
        .filter(F.col("alert_time").isNotNull() & (F.col("hot_readings") > 0))
        .select("sensor_id", "alert_time", *aggregates)
    )


def find_heavy_hitter_sensors(alerts: DataFrame, one_in: int) -> DataFrame:
    """Return sensors that account for at least 1 / `one_in` of all alerts.

    Counts are exact. Partial aggregation already yields one row per sensor per task, so a sketch
    would save little, and its final merge would run in a single task.
    """
    counts = alerts.groupBy("sensor_id").agg(F.count("*").alias("alerts_estimate"))
    with_total = counts.withColumn("total_alerts", alerts.select(F.count("*")).scalar())
    return with_total.filter(F.col("alerts_estimate") * one_in >= F.col("total_alerts"))
