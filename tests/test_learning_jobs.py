"""Test models against NumPy where results are deterministic, otherwise by held-out accuracy."""

from statistics import fmean, median, median_low

import numpy as np
import pyarrow as pa
import pytest

from emberline.models import change_points
from emberline.models.clipping import compute_clipped_baselines
from emberline.models.profiles import with_clusters
from emberline.plans.inputs import Recording
from emberline.plans.learning import jobs
from tests.support.fleet import Fleet, is_usable, position
from tests.support.odd_fleet import generate_edge_case_tables, write_tables
from tests.support.rows import (
    DAY,
    HOUR,
    to_dataframe,
    to_rows,
    assert_same_rows,
    millis_to_date,
    group_rows,
    march_epoch_millis,
)


@pytest.fixture(scope="module")
def large_fleet(data_root) -> Fleet:
    return Fleet(data_root / "sf0.1")


def values(readings: list[dict]) -> list[float]:
    return [reading["reading_value"] for reading in readings]


def compute_hourly_means(readings: list[dict]) -> dict[int, float]:
    by_hour = group_rows(
        readings, lambda reading: reading["reading_timestamp"] // HOUR * HOUR
    )
    return {hour: fmean(values(group)) for hour, group in by_hour.items()}


def area_under_roc(rows: list[dict], label_col: str, score_col: str) -> float:
    positives, negatives = (
        np.array([r[score_col] for r in rows if r[label_col] is label])
        for label in (True, False)
    )
    assert min(len(positives), len(negatives)) >= 50
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def expected_baselines(fleet) -> list[tuple]:
    expected = []
    for sensor, readings in fleet.series.items():
        inliers = np.array(values(readings))
        iterations = 0
        while (
            outliers := np.abs(inliers - inliers.mean()) > 3 * inliers.std() + 1e-6
        ).any():
            inliers = inliers[~outliers]
            iterations = iterations + 1
        counts = len(inliers), len(readings) - len(inliers), iterations
        expected.append((sensor, *counts, float(inliers.mean()), float(inliers.std())))
    return expected


def test_clipped_sensor_baseline(spark, fleet):
    assert_same_rows(
        jobs.clipped_sensor_baseline(spark, fleet.path), expected_baselines(fleet)
    )


def test_clipping_is_independent_of_bin_count(spark, fleet):
    baselines = compute_clipped_baselines(
        Recording(spark, fleet.path).usable_archive(), bins=4
    )
    assert_same_rows(baselines, expected_baselines(fleet))


def test_clipped_baselines_handle_extreme_values(spark):
    rows = [("same", 1e308)] * 3 + [
        ("wide", 1.7e308),
        ("wide", -1.7e308),
        ("spike", -1e308),
    ]
    rows += [("spike", 20.0 + i % 2) for i in range(40)]
    baselines = compute_clipped_baselines(
        to_dataframe(spark, rows, "sensor_id string, reading_value double")
    )
    expected = [("same", 3, 0, 0, 1e308, 0.0), ("wide", 2, 0, 0, 0.0, 1.7e308)]
    assert_same_rows(baselines, [*expected, ("spike", 40, 1, 1, 20.5, 0.5)])


def test_sensor_drift_fit(spark, fleet):
    expected = []
    for sensor, readings in fleet.series.items():
        readings = [
            r for r in readings if millis_to_date(r["reading_timestamp"]).year == 2025
        ]
        millis = np.array([reading["reading_timestamp"] for reading in readings])
        if len(set(millis // DAY)) < 3 or len(set(millis % DAY // HOUR)) < 12:
            continue
        days = (millis - march_epoch_millis(3)) / DAY
        angle = 2 * np.pi * days
        design = np.column_stack(
            [np.ones_like(days), days, np.cos(angle), np.sin(angle)]
        )
        coeffs = np.linalg.lstsq(design, values(readings))[0]
        rmse = np.sqrt(np.mean((design @ coeffs - values(readings)) ** 2))
        expected.append(
            (sensor, len(readings), coeffs[0], coeffs[1], np.hypot(*coeffs[2:]), rmse)
        )
    assert_same_rows(jobs.sensor_drift_fit(spark, fleet.path), expected)


def test_stream_anomaly_scores(spark, fleet):
    baselines = {}
    for sensor, readings in fleet.series.items():
        if len(readings) >= 20:
            median_value = median_low(values(readings))
            mad = median_low(abs(value - median_value) for value in values(readings))
            baselines[sensor] = median_value, max(0.1, 1.4826 * mad)
    expected = []
    for reading in filter(is_usable, fleet.decoded):
        sensor, value, score_and_flag = (
            reading["sensor_id"],
            reading["reading_value"],
            (None, None),
        )
        if sensor in baselines:
            score = abs(value - baselines[sensor][0]) / baselines[sensor][1]
            score_and_flag = score, score > 3.5
        expected.append((*position(reading), sensor, value, *score_and_flag))
    assert_same_rows(jobs.stream_anomaly_scores(spark, fleet.path), expected)


def filter_training_readings(readings: list[dict]) -> list[dict]:
    return [
        r
        for r in readings
        if march_epoch_millis(3) <= r["reading_timestamp"] < march_epoch_millis(7)
    ]


def test_forecast_covers_every_hour_of_every_trained_sensor(spark, fleet):
    expected = [
        (sensor, march_epoch_millis(7, hour), means.get(march_epoch_millis(7, hour)))
        for sensor, readings in fleet.series.items()
        if len(filter_training_readings(readings)) >= 48
        for means in [compute_hourly_means(readings)]
        for hour in range(24)
    ]
    forecasts = jobs.temperature_forecast(spark, fleet.path)
    assert_same_rows(forecasts.drop("forecast"), expected)
    assert np.isfinite([row["forecast"] for row in to_rows(forecasts)]).all()


def test_forecast_outperforms_sensor_median_baseline(spark, large_fleet):
    rows = to_rows(jobs.temperature_forecast(spark, large_fleet.path).dropna())
    medians = {
        sensor: median(values(filter_training_readings(large_fleet.series[sensor])))
        for sensor in {row["sensor_id"] for row in rows}
    }
    error = median(abs(row["forecast"] - row["actual"]) for row in rows)
    assert error <= 0.2 * median(
        abs(medians[row["sensor_id"]] - row["actual"]) for row in rows
    )


def test_smoke_risk_scores_every_hour_of_the_held_out_day(spark, fleet):
    alert_hours = {
        (a["sensor_id"], a["broker_time"] // HOUR * HOUR) for a in fleet.alerts
    }
    expected = [
        (sensor, hour, (sensor, hour + HOUR) in alert_hours)
        for sensor, readings in fleet.series.items()
        for hour in compute_hourly_means(readings)
        if march_epoch_millis(7) <= hour < march_epoch_millis(8)
    ]
    scored = jobs.smoke_risk_model(spark, fleet.path)
    assert_same_rows(scored.drop("risk"), expected)
    assert all(0 <= row["risk"] <= 1 for row in to_rows(scored))


def test_smoke_risk_meets_auc_threshold(spark, large_fleet):
    rows = to_rows(jobs.smoke_risk_model(spark, large_fleet.path))
    assert area_under_roc(rows, "alert_follows", "risk") >= 0.85


def test_fault_classifier_scores_every_held_out_inspection(spark, fleet):
    held_out = [
        i for i in fleet.table("sensor_inspections") if i["inspected_on"].day >= 6
    ]
    scored = jobs.sensor_fault_classifier(spark, fleet.path)
    assert_same_rows(scored.drop("fault_score"), held_out)
    for inspections in group_rows(
        to_rows(scored), lambda r: (r["sensor_id"], r["inspected_on"])
    ).values():
        (score,) = {inspection["fault_score"] for inspection in inspections}
        assert 0 <= score <= 1


def test_fault_classifier_meets_auc_threshold(spark, large_fleet):
    rows = to_rows(jobs.sensor_fault_classifier(spark, large_fleet.path))
    assert area_under_roc(rows, "faulty", "fault_score") >= 0.85


def test_models_have_no_target_leakage(spark, tmp_path):
    """Predictions ignore held-out labels and readings or alerts from noon of the held-out day on."""
    tables = generate_edge_case_tables()
    noon = march_epoch_millis(7, 12)
    original_dir = str(write_tables(tmp_path / "original", tables))
    data_overrides = {
        "archived_readings": [
            (
                reading | {"reading_value": 70.0}
                if reading["reading_timestamp"] >= noon
                else reading
            )
            for reading in tables["archived_readings"]
        ],
        "smoke_messages": [
            message for message in tables["smoke_messages"] if message[2] < noon
        ],
    }
    label_overrides = {
        "sensor_inspections": [
            (*inspection[:3], True) if inspection[2].day >= 6 else inspection
            for inspection in tables["sensor_inspections"]
        ]
    }
    for job, overrides, label_col, condition in (
        (jobs.temperature_forecast, data_overrides, "actual", "true"),
        (
            jobs.smoke_risk_model,
            data_overrides,
            "alert_follows",
            f"unix_millis(hour_start) < {noon}",
        ),
        (jobs.sensor_fault_classifier, label_overrides, "faulty", "true"),
    ):
        modified_dir = str(write_tables(tmp_path / job.__name__, tables | overrides))
        before, after = (
            job(spark, d).filter(condition).drop(label_col)
            for d in (original_dir, modified_dir)
        )
        assert_same_rows(after, to_rows(before))


def validate_and_compute_cluster_costs(spark, fleet) -> tuple[float, float, float]:
    """Validate rows; return total squared distances to assigned, nearest and global centroids."""
    medians = {}
    for sensor, readings in fleet.series.items():
        bins = group_rows(
            readings, lambda reading: reading["reading_timestamp"] % DAY // (3 * HOUR)
        )
        if len(bins) == 8:
            medians[sensor] = [
                median_low(values(bins[bin_index])) for bin_index in range(8)
            ]
    rows = to_rows(jobs.sensor_profile_clusters(spark, fleet.path))
    assert sorted(row["sensor_id"] for row in rows) == sorted(medians)

    bin_medians = np.array([medians[row["sensor_id"]] for row in rows])
    profiles = bin_medians - bin_medians.mean(axis=1, keepdims=True)
    cluster_ids = np.array([row["cluster_id"] for row in rows])
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array([profiles[cluster_ids == i].mean(axis=0) for i in range(4)])
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_costs = squared_distances[np.arange(len(rows)), cluster_ids]
    assert [row["daily_range"] for row in rows] == pytest.approx(
        np.ptp(bin_medians, axis=1)
    )
    assert [row["distance"] for row in rows] == pytest.approx(
        np.sqrt(assigned_costs), abs=1e-9
    )
    return (
        assigned_costs.sum(),
        squared_distances.min(axis=1).sum(),
        ((profiles - profiles.mean(axis=0)) ** 2).sum(),
    )


def test_sensors_are_assigned_to_nearest_cluster(spark, fleet):
    assigned_cost, nearest_cost, _ = validate_and_compute_cluster_costs(spark, fleet)
    assert assigned_cost <= 1.01 * nearest_cost


def test_clusters_explain_most_profile_variance(spark, large_fleet):
    assigned_cost, nearest_cost, global_cost = validate_and_compute_cluster_costs(
        spark, large_fleet
    )
    assert assigned_cost <= min(1.01 * nearest_cost, global_cost / 2)


@pytest.mark.parametrize(
    "heights, sizes",
    [([1], [1]), ([1, 2, 2], [1, 2]), ([0] * 500 + [0.01, 1, 1000], [500, 1, 1, 1])],
    ids=["one sensor", "two shapes", "four shapes of very different size"],
)
def test_up_to_four_distinct_profiles_get_separate_clusters(spark, heights, sizes):
    profiles = to_dataframe(
        spark, [([height, -height],) for height in heights], "profile array<double>"
    )
    counts = with_clusters(profiles, 4).groupBy("cluster_id").count()
    assert_same_rows(counts.select("count"), [(size,) for size in sizes])


def test_change_points_minimize_segmentation_cost(spark, fleet):
    segments_by_sensor = group_rows(
        to_rows(jobs.temperature_change_points(spark, fleet.path)), "sensor_id"
    )
    assert segments_by_sensor.keys() == fleet.series.keys()
    for sensor, readings in fleet.series.items():
        hours, means = map(np.array, zip(*compute_hourly_means(readings).items()))
        cumsum, cumsum_sq = (
            np.append(0, np.cumsum(terms)) for terms in (means, means**2)
        )
        min_costs = np.zeros(len(means) + 1)
        for end in range(1, len(min_costs)):
            lengths = end - np.arange(end)
            errors = (
                cumsum_sq[end]
                - cumsum_sq[:end]
                - (cumsum[end] - cumsum[:end]) ** 2 / lengths
            )
            min_costs[end] = (min_costs[:end] + errors + 150).min()

        cost, start = 0.0, 0
        for segment in sorted(
            segments_by_sensor[sensor], key=lambda row: row["first_hour"]
        ):
            end = start + segment["active_hours"]
            assert (segment["first_hour"], segment["last_hour"]) == (
                hours[start],
                hours[end - 1],
            )
            assert segment["segment_level"] == pytest.approx(means[start:end].mean())
            cost += 150 + ((means[start:end] - segment["segment_level"]) ** 2).sum()
            start = end
        assert start == len(means)
        assert cost == pytest.approx(min_costs[-1])


def test_change_point_search_scales_linearly_on_stationary_series(monkeypatch):
    original_fill_gaps = change_points._fill_gaps
    candidate_counts = []

    def count_and_fill_gaps(candidates, *args):
        candidate_counts[-1] += candidates.shape[1]
        return original_fill_gaps(candidates, *args)

    monkeypatch.setattr(change_points, "_fill_gaps", count_and_fill_gaps)
    for hours in (1000, 2000):
        candidate_counts.append(0)
        series = np.random.default_rng(0).normal(20, 1, (10, hours))
        change_points._assign_segment_ids(pa.array(series.tolist()), 150)
    assert candidate_counts[1] < 2.5 * candidate_counts[0]
