"""Test shared operators on edge cases missing from the recordings, and check their query plans."""

import random
import re
from statistics import median_low
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from emberline import workspace
from emberline.formats.line_protocol import format_plain_decimals
from emberline.functions.entries import filter_valid_float_fields, normalize_tags
from emberline.models.clipping import compute_clipped_baselines
from emberline.models.drift import fit_drift
from emberline.operators.alerts import confirm_alerts
from emberline.operators.components import connected_components
from emberline.operators.keys import join_dimension
from emberline.operators.medians import compute_lower_medians
from emberline.operators.point_writes import render_lines
from emberline.operators.pressure import with_pressure
from emberline.operators.smoothing import with_smoothed
from emberline.operators.spooled_lines import (
    parse_lines,
    explode_parsed_fields,
    get_rejected_lines,
)
from emberline.plans.catalog import discover_jobs
from emberline.plans.learning.jobs import RECORDING_START
from emberline.schemas import POINT_WRITE_SCHEMA, PRESSURE_ROW_SCHEMA
from tests.support import lines
from tests.support.rows import (
    HOUR,
    to_dataframe,
    to_rows,
    assert_same_rows,
    group_rows,
    march_epoch_millis,
)

READINGS_SCHEMA = "reading_id bigint, sensor_id string, reading_timestamp timestamp, reading_value double"
ALERTS_SCHEMA = "topic_partition bigint, topic_offset bigint, sensor_id string, alert_time timestamp"


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def get_max_partition_fraction(df) -> float:
    sizes = [
        row["count"] for row in to_rows(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(sizes) / sum(sizes)


def test_pressure_lookup_rules(spark):
    pressure_rows = [
        (1, 7, 101.3),
        (2, 8, None),
        (3, 9, 99.0),
        (4, 9, 98.0),
        (5, None, 1.0),
    ]
    expected = {"7": 101.3, "007": 101.3, "+7": 101.3, "0" * 30 + "7": 101.3, "9": 98.0}
    expected |= dict.fromkeys(["8", "42", "-2147483648"], 0.0)
    expected |= dict.fromkeys(
        [None, "", "+", " 7", "7\n", "7.0", "7e0", "٧", "2147483648"]
    )
    sensor_ids = to_dataframe(
        spark, [(sensor_id,) for sensor_id in expected], "sensor_id string"
    )
    assert_same_rows(
        with_pressure(
            sensor_ids, to_dataframe(spark, pressure_rows, PRESSURE_ROW_SCHEMA)
        ),
        expected.items(),
    )


def test_join_mitigates_skew_when_dimension_is_too_large_to_broadcast(
    spark, setting, capsys
):
    facts = spark.range(40_000).withColumn(
        "key", F.greatest(F.col("id") - 39_900, F.lit(0))
    )
    dimension = spark.range(50).select(
        F.col("id").alias("key"), (-F.col("id")).alias("found")
    )
    assert "BroadcastHashJoin" in get_query_plan(
        join_dimension(facts, dimension, "key"), capsys
    )

    setting("spark.sql.autoBroadcastJoinThreshold", "100")
    setting("spark.sql.adaptive.enabled", "false")
    joined = join_dimension(facts, dimension, "key")
    assert "Broadcast" not in get_query_plan(joined, capsys)
    assert get_max_partition_fraction(joined) < 0.25
    assert_same_rows(
        joined.agg(F.count("*"), F.sum("found")), [(40_000, -sum(range(50)))]
    )
    duplicates = facts.repartition(64, "id").select("key")
    assert (
        get_max_partition_fraction(join_dimension(duplicates, dimension, "key")) < 1 / 3
    )


@pytest.mark.parametrize("hot_key", [0, None])
def test_join_mitigates_skew_when_dimension_size_is_unknown(spark, setting, hot_key):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.shuffle.partitions", "64")
    facts = spark.range(40_000).withColumn("key", F.lit(hot_key).cast("bigint"))
    dimension_without_stats = spark.createDataFrame(
        [(0, 1)], "key bigint, found bigint"
    )
    cores = spark.sparkContext.defaultParallelism
    assert (
        get_max_partition_fraction(
            join_dimension(facts, dimension_without_stats, "key")
        )
        < 2.5 / cores
    )


def test_single_long_series_is_smoothed_in_parallel(spark, setting):
    setting("spark.sql.adaptive.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "700")
    rng = random.Random(1)
    rows = [
        (n, "1", max(n - 4000, 0) * 1000, rng.uniform(-50, 50)) for n in range(30_000)
    ]
    expected, ewma = [], rows[0][3]
    for reading_id, *_, value in rows:
        ewma = 0.001 * value + 0.999 * ewma
        expected.append((reading_id, ewma))
    smoothed = with_smoothed(to_dataframe(spark, rows, READINGS_SCHEMA), weight=0.001)
    assert_same_rows(smoothed.select("reading_id", "smoothed"), expected)
    assert get_max_partition_fraction(smoothed) < 1 / 3


def test_alert_confirmation_counts_distinct_reading_ids_across_timestamps(spark):
    rng = random.Random(4)
    hot_readings = [
        (rng.randrange(6), "7", rng.randrange(-100, 100), rng.random())
        for _ in range(60)
    ]
    alerts = [(0, timestamp, "7", timestamp) for timestamp in range(-130, 130)]
    expected = [
        (
            *alert,
            len({reading[0] for reading in matches}),
            max(reading[3] for reading in matches),
        )
        for alert in alerts
        if (
            matches := [
                reading for reading in hot_readings if abs(reading[2] - alert[3]) <= 10
            ]
        )
    ]
    confirmed = confirm_alerts(
        to_dataframe(spark, alerts, ALERTS_SCHEMA),
        to_dataframe(spark, hot_readings, READINGS_SCHEMA),
        10,
    )
    assert_same_rows(confirmed, expected)


def test_medians_are_exact_below_histogram_resolution(spark):
    rng = random.Random(2)
    groups = {
        "close": [20 + rng.random() * 1e-9 for _ in range(100)],
        None: [-5 - rng.random() * 1e-9 for _ in range(7)],
        "wide": [-1e308, -5e-324, 0.0, 5e-324, 1e-300, 1e308],
        "one": [3.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    medians = compute_lower_medians(
        to_dataframe(spark, rows, "key string, value double"), ["key"], "value"
    )
    expected = [
        (key, median_low(values), len(values)) for key, values in groups.items()
    ]
    assert_same_rows(medians, expected, tolerance=0)


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(1000, n) for n in range(1001, 1100)]
        + [(-1, -1)]
    )
    assignments = to_rows(
        connected_components(to_dataframe(spark, edges, "node bigint, other bigint"))
    )
    members = (
        sorted(r["node"] for r in rows)
        for rows in group_rows(assignments, "component").values()
    )
    assert sorted(members) == [[-1], list(range(201)), list(range(1000, 1100))]


def test_constant_sensor_has_exactly_zero_stddev_drift_and_amplitude(spark):
    rows = [(n, "7", march_epoch_millis(3) + n * 5 * HOUR, 21.3) for n in range(23)]
    two_day_rows = [
        (100 + n, "8", march_epoch_millis(3 + n % 2 * 4, n), 20.0 + n)
        for n in range(24)
    ]
    fits = fit_drift(
        to_dataframe(spark, rows + two_day_rows, READINGS_SCHEMA), RECORDING_START
    )
    assert_same_rows(fits.drop("base_level"), [("7", 23, 0.0, 0.0, 0.0)], tolerance=0)
    for max_values in (0, 10):
        baseline = compute_clipped_baselines(
            to_dataframe(spark, rows, READINGS_SCHEMA), max_values
        )
        assert_same_rows(
            baseline.drop("mean_value"), [("7", 23, 0, 0, 0.0)], tolerance=0
        )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.none() | st.floats(allow_nan=False, allow_infinity=False)))
def test_formats_floats_as_shortest_plain_decimals(values):
    expected = [
        None if value is None else lines.format_decimal(value) for value in values
    ]
    assert format_plain_decimals(pa.array(values, pa.float64())).to_pylist() == expected


def test_line_protocol_round_trips_special_characters_in_names(spark):
    rng = random.Random(3)

    def generate_name() -> str:
        return "".join(
            rng.choices([*"\\\\, =\n\rnr%+é", "%2C", "%25", "%5C"], k=rng.randint(1, 6))
        )

    writes = [
        (
            n,
            generate_name(),
            n,
            [(generate_name(), generate_name())],
            [(generate_name(), rng.uniform(-1, 1) ** 9)],
            None,
        )
        for n in range(1000)
    ]
    rendered = render_lines(to_dataframe(spark, writes, POINT_WRITE_SCHEMA)).toDF(
        "line_id", "line_text"
    )
    expected = [
        (n, measurement, lines.format_tags(dict(tags)), timestamp, *fields[0], None)
        for n, measurement, timestamp, tags, fields, _ in writes
    ]
    parsed = parse_lines(workspace.materialize(rendered))
    assert_same_rows(explode_parsed_fields(parsed), expected, tolerance=0)


def test_null_tag_and_field_entries_are_dropped(spark):
    df = to_dataframe(
        spark, [(1, "m", 0, [None, ("a", "b")], [None], None)], POINT_WRITE_SCHEMA
    )
    assert_same_rows(
        df.select(F.size(normalize_tags()), F.size(filter_valid_float_fields())),
        [(1, 0)],
    )


def test_rejected_lines_include_rejection_reason(spark):
    # Synthetic, intentionally malformed lines.
    reasons = {
        "m,t= f=1 1": "bad_measurement_or_tags",
        "m": "bad_fields",
        "m f=NaN 1": "bad_fields",
        "m f=1e999 1": "number_out_of_range",
        "m f=9223372036854775808i 1": "number_out_of_range",
        "m f=1": "missing_time",
        "m f=1 1741000000000000000": "bad_time",
    }
    raw_lines = [*reasons, None, "", "# note", "m f=1 1"]
    parsed = parse_lines(
        to_dataframe(spark, enumerate(raw_lines), "line_id bigint, line_text string")
    )
    assert_same_rows(get_rejected_lines(parsed).drop("line_id"), reasons.items())


def test_job_folder_uses_configured_checkpoint_dir():
    def make_cluster_session(conf: dict) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_job_folder(configured_session, "job").startswith(
        "hdfs:///shared/job-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_job_folder(make_cluster_session({}), "job")


@pytest.mark.parametrize(
    "name",
    [
        "lookup_pressure",
        "session_average",
        "moving_average",
        "alert_context",
        "stuck_value_runs",
        "sensor_availability",
        "temperature_pressure_correlation",
    ],
)
def test_plans_avoid_python_udfs_cross_joins_single_partitions_and_text_scans(
    spark, data_root, name, capsys
):
    plan = get_query_plan(
        discover_jobs()[name](spark, str(data_root / "sf0.001")), capsys
    )
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|reading_description", plan
    )
