"""Smoke alert sessionization, temperature enrichment and spatiotemporal clustering."""

from pyspark.sql import DataFrame, SparkSession

from emberline.functions.time import HOUR, MINUTE
from emberline.operators.alerts import sessionize_alerts, with_last_temperature
from emberline.operators.readings import filter_valid_readings
from emberline.operators.smoke_spread import cluster_smoke_events
from emberline.plans.inputs import Recording


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sensor's alerts into incidents, with a maximum gap of five minutes.

    `quiet_before_ms` is the time since the sensor's previous incident, or null for its first.
    """
    return sessionize_alerts(Recording(spark, data_dir).alerts(), gap_ms=5 * MINUTE)


def alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its sensor's latest temperature from the preceding two hours.

    This helps distinguish fires from false alarms. Unmatched alerts are kept, with nulls.
    """
    recording = Recording(spark, data_dir)
    return with_last_temperature(
        recording.alerts(),
        filter_valid_readings(recording.archive()),
        max_age_ms=2 * HOUR,
    )


def smoke_spread_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster alerts within 15 metres and adjacent five-minute buckets into smoke spread events.

    Clustering is transitive, with no limit on path length. Each sensor and bucket is listed with
    the bucket and sensor where its event began.
    """
    recording = Recording(spark, data_dir)
    return cluster_smoke_events(
        recording.alerts(), recording.table("sensor_info"), 5 * MINUTE, reach_m=15
    )
