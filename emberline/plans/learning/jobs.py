"""Jobs for baselines, drift, anomalies, forecasting, classification, clustering and change points."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import timestamp_literal
from emberline.models import faults, profiles, smoke_risk
from emberline.models.anomaly import fit_sensor_baselines, with_anomaly_scores
from emberline.models.change_points import segment_by_change_points
from emberline.models.classifier import report_auc
from emberline.models.clipping import compute_clipped_baselines
from emberline.models.drift import fit_drift
from emberline.models.forecast import forecast_day
from emberline.plans.inputs import Playback, Recording
from emberline.schemas import MESSAGE_POSITION_SCHEMA
from emberline.sinks.tables import save_table
from emberline.workspace import materialize, new_job_folder

RECORDING_START = datetime(2025, 3, 3, tzinfo=UTC)
HELD_OUT_DAY = datetime(2025, 3, 7, tzinfo=UTC)
HELD_OUT_INSPECTIONS_FROM = date(2025, 3, 6)

SCORED_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, sensor_id string, reading_value double, score double, is_anomaly boolean"


def clipped_sensor_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline level and spread by sigma clipping until convergence.

    Each iteration drops values more than three standard deviations from the remaining values' mean.
    """
    return compute_clipped_baselines(Recording(spark, data_dir).usable_archive())


def sensor_drift_fit(
    spark: SparkSession, data_dir: str, origin: datetime = RECORDING_START
) -> DataFrame:
    """Fit and save each sensor's level, drift and daily seasonality to guide recalibration.

    Readings outside the year of `origin` are treated as clock errors and excluded.
    """
    year_bounds = [
        datetime(origin.year + offset, 1, 1, tzinfo=UTC) for offset in (0, 1)
    ]
    readings = _filter_time_range(
        Recording(spark, data_dir).usable_archive(), "reading_timestamp", *year_bounds
    )
    return save_table(
        fit_drift(readings, origin), new_job_folder(spark, "sensor_drift_fit")
    )


def stream_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-sensor baselines on the archive and score streamed readings against them.

    The score is the distance from the sensor's median in robust standard deviations. It is null for
    sensors with insufficient history.
    """
    playback = Playback(spark, data_dir, "stream_anomaly_scores")
    saved_model = save_table(
        fit_sensor_baselines(playback.usable_archive()), playback.path("model")
    )
    score_readings = partial(with_anomaly_scores, ranges=saved_model)
    return playback.play_readings_through(
        score_readings, ["sensor_id", "reading_value"], SCORED_SCHEMA
    )


def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = RECORDING_START,
    day: datetime = HELD_OUT_DAY,
) -> DataFrame:
    """Forecast each sensor's hourly temperature on `day` and save it with the actual values.

    Training uses only readings in [`train_from`, `day`) and requires at least 48 per sensor.
    """
    archive = Recording(spark, data_dir).usable_archive()
    readings = _filter_time_range(
        archive, "reading_timestamp", train_from, day + timedelta(days=1)
    )
    forecasts = forecast_day(readings, train_from, day)
    return save_table(forecasts, new_job_folder(spark, "temperature_forecast"))


def smoke_risk_model(
    spark: SparkSession, data_dir: str, day: datetime = HELD_OUT_DAY
) -> DataFrame:
    """Train a next-hour smoke alert classifier on data before `day` and score that day.

    Scoring loads the saved model, and the ROC AUC is saved alongside it.
    """
    recording = Recording(spark, data_dir)
    folder = new_job_folder(spark, "smoke_risk_model")
    examples = materialize(
        smoke_risk.build_hourly_examples(recording.usable_archive(), recording.alerts())
    )
    smoke_risk.train(examples, day, f"{folder}/model")
    held_out = _filter_time_range(examples, "hour_start", day, day + timedelta(days=1))
    scored = smoke_risk.with_risk(held_out, f"{folder}/model")
    report_auc(scored, "alert_follows", "risk", f"{folder}/quality")
    return scored


def sensor_fault_classifier(
    spark: SparkSession, data_dir: str, held_out_from: date = HELD_OUT_INSPECTIONS_FROM
) -> DataFrame:
    """Train a fault classifier on inspections before `held_out_from` and score the rest.

    Scores help prioritize technician visits. Scoring loads the saved model, and the ROC AUC is
    saved alongside it.
    """
    recording = Recording(spark, data_dir)
    folder = new_job_folder(spark, "sensor_fault_classifier")
    inspections = materialize(
        faults.with_day_features(
            recording.table("sensor_inspections"), recording.usable_archive()
        )
    )
    is_held_out = F.col("inspected_on") >= F.lit(held_out_from)
    faults.train(inspections.filter(~is_held_out), f"{folder}/model")
    scored = faults.with_fault_score(inspections.filter(is_held_out), f"{folder}/model")
    report_auc(scored, "faulty", "fault_score", f"{folder}/quality")
    return scored


def sensor_profile_clusters(
    spark: SparkSession, data_dir: str, clusters: int = 4
) -> DataFrame:
    """Cluster sensors by daily profile and save the cluster centroids.

    A profile is eight mean-centered three-hour medians, so cold and warm rooms can share a cluster.
    A large `distance` indicates a sensor that fits no cluster well.
    """
    daily_profiles = profiles.build_daily_profiles(
        Recording(spark, data_dir).usable_archive()
    )
    clustered = profiles.with_clusters(daily_profiles, clusters)
    centroids = save_table(
        profiles.mean_profiles(clustered), new_job_folder(spark, "mean_profiles")
    )
    return profiles.compute_centroid_distances(clustered, centroids)


def temperature_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect level shifts by splitting each sensor's history into constant-mean segments.

    Each additional segment must reduce the squared error of the hourly means by 150. The
    segmentation is globally optimal.
    """
    return segment_by_change_points(
        Recording(spark, data_dir).usable_archive(), penalty=150.0
    )


def _filter_time_range(
    df: DataFrame, time: str, start: datetime, end: datetime
) -> DataFrame:
    return df.filter(
        (F.col(time) >= timestamp_literal(start))
        & (F.col(time) < timestamp_literal(end))
    )
