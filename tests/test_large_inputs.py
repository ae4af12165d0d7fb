"""Memory use on the driver, in tasks and in Python workers must not grow with input size."""

import random
import re
from itertools import pairwise
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from emberline import workspace
from emberline.models import clipping
from emberline.operators import keys
from emberline.operators.alarms import detect_sharp_rises
from emberline.operators.points import to_temperature_points
from emberline.operators.series import find_stuck_runs
from emberline.operators.smoke_spread import cluster_smoke_events
from emberline.plans.ingestion.jobs import telemetry_ingest_recovery
from emberline.schemas import MESSAGE_POSITION_SCHEMA, READING
from emberline.sinks import divided
from emberline.sinks.point_store import PointStore
from emberline.streaming import replay
from emberline.streaming.alarms import OverheatAlarm
from emberline.streaming.archive import Archive, DeduplicationIndex
from emberline.streaming.job import StreamJob
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    to_dataframe,
    assert_same_rows,
    deliver,
)
from tests.test_ingestion_jobs import expected_store

READINGS_SCHEMA = (
    "reading_id bigint, sensor_id string, reading_timestamp timestamp, reading_value double, "
    f"broker_time timestamp, {MESSAGE_POSITION_SCHEMA}"
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def capture_write_plans(module, monkeypatch) -> list[str]:
    plans, original_write = [], module.write_parquet

    def capture_and_write(df, *args):
        plans.append(get_executed_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(module, "write_parquet", capture_and_write)
    return plans


def test_smoke_event_clustering_avoids_broadcasts(spark, monkeypatch):
    alerts = to_dataframe(
        spark, [(n, 0) for n in "123"], "sensor_id string, alert_time timestamp"
    )
    locations = [(1, 0, 0), (2, 15, 0), (3, 31, 0)]
    sensors = to_dataframe(
        spark, locations, "sensor_id bigint, east_m int, north_m int"
    )
    plans = capture_write_plans(workspace, monkeypatch)
    events = cluster_smoke_events(alerts, sensors, 5 * MINUTE, reach_m=15)
    assert_same_rows(
        events.select("sensor_id", "origin_sensor"), [(1, 1), (2, 1), (3, 3)]
    )
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_clipping_buffers_at_most_one_batch_plus_one_sensor():
    sensor_ids = [str(n) for n in range(200) for _ in range(1 + n % 25)]
    batches = pa.table({"sensor_id": sensor_ids}).to_batches(max_chunksize=10)
    chunks = [
        chunk["sensor_id"].to_pylist() for chunk in clipping._rebatch_by_sensor(batches)
    ]
    assert sum(chunks, []) == sensor_ids
    assert all(previous[-1] != current[0] for previous, current in pairwise(chunks))
    assert max(map(len, chunks)) < 10 + 25


def test_clipping_handles_sensors_spanning_multiple_arrow_batches(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [(sensor, float(value)) for sensor in "abc" for value in (*range(25), 1000)]
    readings = to_dataframe(spark, rows, "sensor_id string, reading_value double")
    expected = [(sensor, 25, 1, 1, 12.0, 52**0.5) for sensor in "abc"]
    assert_same_rows(clipping.compute_clipped_baselines(readings), expected)


def test_archive_and_deduplication_index_initialize_with_one_shuffle_each(
    spark, tmp_path, monkeypatch
):
    rows = [
        (n << 15, None, n % 3 * DAY, None if n % 2 else 1.0, None, "7")
        for n in range(-4, 40)
    ]
    archive = Archive(spark, str(tmp_path))
    plans = capture_write_plans(divided, monkeypatch)
    archive.start_from(to_dataframe(spark, rows + rows[::3], READING))
    assert_same_rows(archive.read().drop("reading_date", "origin"), rows)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_deduplication_index_drops_seen_ids_but_keeps_adjacent_ids(spark, tmp_path):
    index = DeduplicationIndex(spark, str(tmp_path))
    reading_ids = range(-200, 200)
    index.start_from(
        to_dataframe(
            spark, [(n, "7", 0, 1.0) for n in reading_ids if n % 3], READINGS_SCHEMA
        )
    )
    batch = to_dataframe(
        spark, [(n, "7", 0, 1.0, 0, 0, n) for n in reading_ids], READINGS_SCHEMA
    )
    with index.winners(batch, "batch") as deduplicated:
        assert_same_rows(
            deduplicated.select("reading_id"), [(n,) for n in reading_ids if n % 3 == 0]
        )


def test_large_store_is_repartitioned_before_sorting(spark, tmp_path, monkeypatch):
    store = PointStore(spark, str(tmp_path))
    cores = spark.sparkContext.defaultParallelism
    rows = [(n, "7", min(n, 50), float(n), 0, 0, n) for n in range(500)]
    for batch in (rows[::2], rows[1::2], rows[:100]):
        store.write(to_temperature_points(to_dataframe(spark, batch, READINGS_SCHEMA)))
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("**/*.parquet"))
    monkeypatch.setattr(keys, "TASK_BYTES", total_bytes // (3 * cores))
    points = store.points().select("point_time", "float_value")
    assert "Sort" not in get_executed_plan(points).rpartition("Exchange")[2]
    assert points.rdd.getNumPartitions() >= 3 * cores
    assert_same_rows(points, [*((n, float(n)) for n in range(50)), (50, 499.0)])


def test_store_with_skewed_file_sizes_is_sorted_in_parallel(
    spark, tmp_path, monkeypatch
):
    store = PointStore(spark, str(tmp_path))
    cores = spark.sparkContext.defaultParallelism
    rows = [
        (n, "7" if n % 2 else None, n % 1000, float(n), 0, 0, n) for n in range(2000)
    ]
    for batch in (rows[:5], rows, rows[-5:]):
        store.write(
            to_temperature_points(to_dataframe(spark, batch, READINGS_SCHEMA)).coalesce(
                1
            )
        )
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("**/*.parquet"))
    # The data exceeds one task's limit, but would fit in one task per core without file skew.
    monkeypatch.setattr(keys, "TASK_BYTES", total_bytes * 2 // 3)
    points = store.points().select("sensor", "point_time", "float_value")
    assert "Sort" not in get_executed_plan(points).rpartition("Exchange")[2]
    assert max(points.rdd.glom().map(len).collect()) < 2 * 1000 / cores
    assert_same_rows(points, [row[1:4] for row in rows[1000:]])


def test_recovered_store_is_complete_when_read_with_many_partitions(
    spark, fleet, monkeypatch
):
    for module in (keys, divided):
        monkeypatch.setattr(module, "tasks_needed", lambda df: 23)
    points = telemetry_ingest_recovery(spark, fleet.path)
    assert points.rdd.getNumPartitions() == 23
    assert_same_rows(points, expected_store(fleet))


def test_pending_readings_are_not_buffered_in_state_store(spark, tmp_path):
    rows = [(n, "7", n * 1000, 60.0) for n in range(1000)]
    deliver(tmp_path / "readings", rows + rows[:10], READINGS_SCHEMA)
    alarm = OverheatAlarm(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    progress = []
    job = alarm.job(
        spark.readStream.schema(READINGS_SCHEMA).parquet(f"{tmp_path}/readings")
    )
    job.observer = SimpleNamespace(
        on_progress=lambda query: progress.extend(query.recentProgress)
    )
    job.drain()
    assert_same_rows(alarm.table.read(), [("7", 0, 0, None, 994, 60.0)])
    assert (
        max(
            state.numRowsUpdated for batch in progress for state in batch.stateOperators
        )
        == 1
    )


def test_detects_sharp_rises_within_and_across_blocks_in_one_scan(spark):
    rng = random.Random(5)
    minutes = [*range(90), 149, 210, 211, 400]
    rows = [
        (n, rng.choice("789"), rng.choice(minutes) * MINUTE, float(rng.randrange(20)))
        for n in range(600)
    ]
    deduplicated = sorted(
        {row[1:3]: row for row in rows}.values(), key=lambda row: row[1:3]
    )
    expected = [
        (*row[:3], row[3] - previous[3], row[2] - previous[2])
        for previous, row in pairwise(deduplicated)
        if row[1] == previous[1]
        and row[3] - previous[3] >= 8
        and row[2] - previous[2] <= HOUR
    ]
    rises = detect_sharp_rises(
        to_dataframe(spark, rows + rows[::7], READINGS_SCHEMA), 8, HOUR
    )
    assert get_executed_plan(rises).count("Scan") == 1
    assert_same_rows(rises, expected)


def test_stuck_run_shuffle_partitions_scale_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(keys, "TASK_BYTES", 8000)
    cores = spark.sparkContext.defaultParallelism
    id_col = F.col("id")
    for num_blocks in (2 * cores, 4 * cores):
        readings = spark.range(1000 * num_blocks).select(
            id_col.alias("reading_id"),
            (id_col % 2).cast("string").alias("sensor_id"),
            F.timestamp_millis(id_col * MINUTE).alias("reading_timestamp"),
            F.floor(id_col / 1000).cast("double").alias("reading_value"),
        )
        runs = find_stuck_runs(readings, 5, HOUR).select("first_reading_id", "readings")
        partition_counts = re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(runs)
        )
        assert partition_counts == [str(num_blocks)] * 2
        assert_same_rows(
            runs,
            [(1000 * n + offset, 500) for n in range(num_blocks) for offset in (0, 1)],
        )


def test_replay_splits_large_batch_into_small_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "ROWS_PER_FILE", 100)
    readings = to_dataframe(
        spark, [(n, "7", n, 1.0) for n in range(1000)], READINGS_SCHEMA
    ).coalesce(1)
    replayer = replay.Replay(spark, str(tmp_path), replay.split_at_millis([]))
    batches = []

    def record_batch(batch, batch_name):
        max_partition_bytes = batch.sparkSession.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )
        batches.append((batch.count(), max_partition_bytes))

    stream = replayer.topic("readings", readings, "reading_timestamp").stream(spark)
    replayer.play(
        StreamJob.per_batch(stream, record_batch, f"{tmp_path}/checkpoint").drain
    )
    assert batches == [(1000, "16m")]
    files = tmp_path.glob("topics/**/*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [100] * 10
