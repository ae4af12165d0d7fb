"""Tests for streaming state under out-of-order data, lagging streams, restarts and crashes."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from emberline.functions.time import MAX_TIMESTAMP_MS
from emberline.operators.messages import decode_messages, inspect_messages, rejected
from emberline.schemas import (
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    PRESSURE_CHANGE_SCHEMA,
    PRESSURE_ROW_SCHEMA,
    READING,
    REGISTRY_TABLE_SCHEMA,
)
from emberline.sinks.divided import PartitionedTable
from emberline.sinks.point_store import Quarantine
from emberline.sinks.tables import Table
from emberline.sources.pressure import ParquetPressureSource
from emberline.sources.registry import RegistryTable
from emberline.sources.topics import FolderTopic
from emberline.streaming import alarms, followers, windows
from emberline.streaming.archive import Archive, DeduplicationIndex, HourlyRollup
from emberline.streaming.change_log import ChangeLog
from emberline.streaming.event_time import TICK_SCHEMA
from emberline.streaming.job import CLUSTER_SETTINGS, StreamJob
from emberline.streaming.live_tables import PressureReplica, SensorStatus
from tests.support import avro
from tests.support.rows import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_dataframe,
    assert_same_rows,
    millis_to_date,
    deliver,
)

READINGS_SCHEMA = (
    "reading_id bigint, sensor_id string, reading_timestamp timestamp, reading_value double, "
    f"broker_time timestamp, {MESSAGE_POSITION_SCHEMA}"
)
ALERTS_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, sensor_id string, alert_time timestamp"


class InputStream:
    """A file-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder: Path, schema: str):
        folder.mkdir()
        self.folder = folder
        self.topic = FolderTopic(str(folder), schema)
        self.stream = self.topic.stream(spark)

    def add(self, *rows: tuple) -> None:
        deliver(self.folder, rows, self.topic.schema)


@pytest.fixture
def feed(spark, tmp_path):
    return lambda name, schema: InputStream(spark, tmp_path / name, schema)


@pytest.fixture
def registry(spark, tmp_path) -> RegistryTable:
    schema = json.dumps(avro.record_schema(avro.READING_FIELD_TYPES))
    deliver(
        tmp_path / "registry", [(1, "readings-value", 1, schema)], REGISTRY_TABLE_SCHEMA
    )
    return RegistryTable(spark, str(tmp_path / "registry"))


@pytest.fixture
def crash_after_write(monkeypatch):
    """Inject a failure after the next successful write to a table, given its directory name."""
    pending_crashes = set()

    def with_crash_injection(write):
        def write_and_crash(table, *args, **kwargs):
            write(table, *args, **kwargs)
            if (name := Path(table.path).name) in pending_crashes:
                pending_crashes.remove(name)
                raise OSError("crash")

        return write_and_crash

    monkeypatch.setattr(Table, "_write", with_crash_injection(Table._write))
    monkeypatch.setattr(
        PartitionedTable, "append", with_crash_injection(PartitionedTable.append)
    )
    yield pending_crashes.add
    assert not pending_crashes


def make_message_row(
    offset: int, reading_id: int, time: int = 0, value: float = 20.0
) -> tuple:
    record = {
        "reading_id": reading_id,
        "reading_timestamp": time,
        "reading_value": value,
    }
    return 0, offset, offset, avro.write_message(record | {"sensor_id": "7"})


@pytest.mark.parametrize("state_store", [{}, CLUSTER_SETTINGS], ids=["heap", "rocksdb"])
def test_drops_late_readings_only_for_closed_windows(
    spark, feed, tmp_path, setting, state_store
):
    for key, value in state_store.items():
        setting(key, value)
    readings = feed("readings", READINGS_SCHEMA)
    output_path = str(tmp_path / "means")
    averages_df = windows.window_averages(readings.stream, 10 * SECOND)
    job = StreamJob.appending(averages_df, output_path, str(tmp_path / "checkpoint"))
    for batch in (
        [(-20_000, 7.0), (1000, 10.0), (9999, 20.0), (10_000, 30.0), (19_000, 50.0)],
        [(2000, 99.0), (11_000, 40.0), (60_000, 0.0)],
    ):
        readings.add(*((0, "7", time, value) for time, value in batch))
        job.drain()
    expected = [("7", -10_000, 7.0, 1), ("7", 10_000, 15.0, 2), ("7", 20_000, 40.0, 3)]
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_session_window_extends_across_restart_at_exact_gap_boundary(
    spark, feed, tmp_path
):
    readings = feed("readings", READINGS_SCHEMA)
    output_path = str(tmp_path / "means")
    averages_df = windows.session_averages(readings.stream, MINUTE)
    job = StreamJob.appending(averages_df, output_path, str(tmp_path / "checkpoint"))
    readings.add((1, "7", 0, 10.0), (2, "8", MINUTE, 0.0))
    job.drain()
    readings.add(
        (3, "7", MINUTE, 20.0), (4, "7", 2 * MINUTE + 1, 5.0), (5, "8", HOUR, 0.0)
    )
    job.drain()
    expected = [
        ("7", 0, 2 * MINUTE, 15.0, 2),
        ("7", 2 * MINUTE + 1, 3 * MINUTE + 1, 5.0, 1),
    ]
    assert_same_rows(
        spark.read.parquet(output_path).filter("sensor_id = '7'"), expected
    )


def test_windows_of_any_length_are_aligned_to_the_epoch(spark):
    readings_df = to_dataframe(spark, [(0, "7", 7 * MINUTE, 1.0)], READINGS_SCHEMA)
    assert_same_rows(
        windows.window_averages(readings_df, 7 * MINUTE), [("7", 14 * MINUTE, 1.0, 1)]
    )


def test_orders_by_event_time_and_separates_late_rows(
    spark, feed, tmp_path, crash_after_write
):
    readings = feed("readings", READINGS_SCHEMA)
    ticks = feed("ticks", TICK_SCHEMA)
    smoother = alarms.Smoother(
        spark, f"{tmp_path}/table", f"{tmp_path}/state", weight=0.5
    )
    job = smoother.job(readings.stream, ticks.stream)
    readings.add((1, "7", 1000, 16.0), (4, "7", 10_000, 0.0))
    job.drain()
    assert_same_rows(smoother.table.read(), [(1, "7", 1000, 16.0)])

    readings.add((2, "7", 4999, 99.0), (3, "7", 5000, 8.0), (4, "7", 10_000, 0.0))
    ticks.add((MAX_TIMESTAMP_MS,))
    crash_after_write("levels")
    crash_after_write("late")
    job.drain()
    smoothed_df = smoother.table.read().select("reading_id", "smoothed")
    assert_same_rows(smoothed_df, [(1, 16.0), (3, 12.0), (4, 6.0)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/state/late").select("reading_id"), [(2,)]
    )


def test_open_episode_is_emitted_and_survives_crash(
    spark, feed, tmp_path, crash_after_write
):
    readings = feed("readings", READINGS_SCHEMA)
    alarm = alarms.OverheatAlarm(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    job = alarm.job(readings.stream)
    readings.add((1, "7", 0, 49.9), (2, "7", 1000, 50.0), (3, "7", 2000, 70.0))
    readings.add((4, "7", HOUR, 45.0))
    job.drain()
    assert_same_rows(alarm.table.read(), [("7", 2, 1000, None, 2, 70.0)])

    readings.add((5, "7", 2 * HOUR, 44.9), (6, "8", 3 * HOUR, 20.0))
    crash_after_write("table")
    job.drain()
    assert_same_rows(alarm.table.read(), [("7", 2, 1000, 2 * HOUR, 3, 70.0)])


def test_inactivity_is_reported_before_sensor_resumes(spark, feed, tmp_path):
    heartbeats = feed("signs", "sensor_id string, broker_time timestamp")
    alarm = alarms.SilenceAlarm(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    job = alarm.job(heartbeats.stream)
    heartbeats.add(("quiet", 0), *(("busy", hours * HOUR) for hours in (1, 4, 5)))
    job.drain()
    assert_same_rows(alarm.table.read(), [("quiet", 0, None)])
    heartbeats.add(("quiet", 6 * HOUR), ("busy", 7 * HOUR))
    job.drain()
    assert_same_rows(alarm.table.read(), [("quiet", 0, 6 * HOUR)])


def test_inactivity_is_reported_on_first_event_after_timeout(spark, feed, tmp_path):
    heartbeats = feed("signs", "sensor_id string, broker_time timestamp")
    alarm = alarms.SilenceAlarm(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    job = alarm.job(heartbeats.stream)
    for batch in ([("quiet", 0), ("busy", HOUR)], [("busy", 5 * HOUR)]):
        heartbeats.add(*batch)
        job.drain()
    assert_same_rows(alarm.table.read(), [("quiet", 0, None), ("busy", HOUR, None)])


def test_single_alert_is_escalated_once_readings_watermark_passes_window(
    spark, feed, tmp_path
):
    alerts = feed("alerts", ALERTS_SCHEMA)
    readings = feed("readings", READINGS_SCHEMA)
    confirmer = alarms.AlertConfirmer(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    job = confirmer.job(alerts.stream, readings.stream)
    alerts.add((0, 0, "7", HOUR))
    readings.add((1, "7", HOUR, 90.0))
    for delay_ms, expected in ((5000, []), (5001, [(0, 0, "7", HOUR, 1, 90.0)])):
        readings.add((delay_ms, "8", HOUR + 10 * MINUTE + delay_ms, 20.0))
        job.drain()
        assert_same_rows(confirmer.table.read(), expected)
    state_files = map(str, tmp_path.glob("state/*/load=*/*.parquet"))
    assert (
        spark.read.parquet(*state_files, mergeSchema=True)
        .filter("reading_value < 50")
        .isEmpty()
    )


def test_stream_decodes_with_schema_registered_after_setup(
    spark, feed, registry, tmp_path
):
    topic = feed("topic", MESSAGE_SCHEMA)
    status = SensorStatus(spark, f"{tmp_path}/status")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    readings_df = decode_messages(topic.stream, registry)
    job = status.job(
        readings_df, feed("alerts", ALERTS_SCHEMA).stream, f"{tmp_path}/checkpoint"
    )
    job = job.also(
        rejected(inspect_messages(topic.stream, registry, [])), quarantine.upsert
    )
    v2_fields = {"battery": "int", **avro.READING_FIELD_TYPES}
    for offset, sensor in enumerate(("too early", "in time")):
        record = {
            "battery": 80,
            "reading_id": 1,
            "reading_timestamp": 0,
            "reading_value": 20.0,
        }
        topic.add(
            (
                0,
                offset,
                0,
                avro.write_message(record | {"sensor_id": sensor}, 2, v2_fields),
            )
        )
        job.drain()
        assert registry.register("readings", avro.record_schema(v2_fields)) == 2
    assert_same_rows(status.read().select("sensor_id"), [("in time",)])
    assert_same_rows(
        quarantine.read().select("topic_offset", "reason"), [(0, "unknown_schema")]
    )


@pytest.mark.parametrize("alerts_run_ahead", [True, False])
def test_alerts_are_confirmed_when_either_stream_lags(
    spark, feed, tmp_path, alerts_run_ahead
):
    alerts = feed("alerts", ALERTS_SCHEMA)
    readings = feed("readings", READINGS_SCHEMA)
    confirmer = alarms.AlertConfirmer(spark, f"{tmp_path}/table", f"{tmp_path}/state")
    job = confirmer.job(alerts.stream, readings.stream)
    values = [(49, 90.0), (50, 51.0), (65, 20.0)], [(70, 55.0), (71, 90.0), (300, 20.0)]
    batches = [
        (readings, [(m, "7", m * MINUTE, v) for m, v in batch]) for batch in values
    ]
    alert_batch = alerts, [(0, 0, "7", HOUR), (0, 1, "8", HOUR), (0, 2, "7", 5 * HOUR)]
    for source, rows in (
        [alert_batch, *batches] if alerts_run_ahead else [*batches, alert_batch]
    ):
        source.add(*rows)
        job.drain()
    assert_same_rows(confirmer.table.read(), [(0, 0, "7", HOUR, 2, 55.0)])


def test_status_does_not_double_count_alerts_after_crash(
    spark, feed, tmp_path, crash_after_write
):
    alerts = feed("alerts", ALERTS_SCHEMA)
    readings = feed("readings", READINGS_SCHEMA)
    status = SensorStatus(spark, f"{tmp_path}/status")
    job = status.job(readings.stream, alerts.stream, f"{tmp_path}/checkpoint")
    for offset, measured_at in enumerate((5000, 4000)):
        readings.add((offset, "7", measured_at, 20.0 + offset, offset, 0, offset))
        alerts.add((0, offset, "7", offset))
        crash_after_write("status")
        job.drain()
    assert_same_rows(status.read(), [("7", 20.0, 5000, 2, 1)])


def test_stale_update_does_not_restore_deleted_row(spark, feed, tmp_path):
    changes = feed("changes", PRESSURE_CHANGE_SCHEMA)
    replica = PressureReplica(spark, f"{tmp_path}/copy")
    snapshot_df = to_dataframe(spark, [(0, 1, 99.0), (1, 2, 98.0)], PRESSURE_ROW_SCHEMA)
    job = replica.job(changes.stream, f"{tmp_path}/checkpoint")
    delete = (5, 1, 2000, True, None)
    stale_update = (6, 1, 1000, False, 7.0)
    for batch in ([delete], [stale_update, (4, 3, 0, False, None)]):
        replica.start_from(snapshot_df)
        changes.add(*batch)
        job.drain()
    assert_same_rows(replica.present(), [(2, 98.0, None, None), (3, None, 4, 0)])


def test_rollup_writes_only_affected_hours(
    spark, feed, registry, tmp_path, crash_after_write
):
    history = [(1, None, 0, 10.0, None, "7"), (2, None, HOUR, 30.0, None, "7")]
    topic = feed("topic", MESSAGE_SCHEMA)
    archived_df = to_dataframe(spark, history, READING)
    rollup = HourlyRollup(f"{tmp_path}/rollup", f"{tmp_path}/state", archived_df)
    rollup.build()
    job = rollup.job(topic.topic, registry)
    topic.add(make_message_row(0, 1, value=99.0), make_message_row(1, 3, time=MINUTE))
    crash_after_write("rollup")
    crash_after_write("reading_ids")
    job.drain()
    topic.add(make_message_row(2, 3, time=HOUR))
    job.drain()
    hourly_df = rollup.read().select("hour_start", "readings", "streamed", "mean_value")
    assert_same_rows(hourly_df, [(0, 2, 1, 15.0), (HOUR, 1, 0, 30.0)])
    assert [rollup.read_load(load.name).count() for load in rollup.loads()] == [2, 1, 0]


def test_deduplication_keeps_first_arrival_with_uneven_batches_and_lagging_partition(
    spark, feed, registry, tmp_path, crash_after_write
):
    rng = random.Random(3)
    times = (0, 1, HOUR, 3 * DAY)
    values = (None, 10.0, 20.0, 99.0)
    events = [
        (n, rng.randrange(12) << 19, rng.choice(times), rng.choice(values))
        for n in range(40)
    ]
    events += [(40, -5, 0, 20.0), (41, -5, 9 * DAY, 99.0)]
    archived_df = to_dataframe(spark, [(0, None, 0, 15.0, None, "7")], READING)
    topic = feed("topic", MESSAGE_SCHEMA)
    archive = Archive(spark, f"{tmp_path}/archive")
    rollup = HourlyRollup(f"{tmp_path}/rollup", f"{tmp_path}/state", archived_df)
    archive.start_from(archived_df)
    rollup.build()
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    archive_job = archive.job(
        topic.topic, registry, quarantine, f"{tmp_path}/checkpoint"
    )
    jobs = archive_job, rollup.job(topic.topic, registry)
    for batch in (events[1:9:2], events[9::2] + events[:3:2], events[4::2]):
        topic.add(*(make_message_row(*fields) for fields in batch))
        crash_after_write("reading_ids")
        for job in jobs:
            job.drain()

    first_by_id = {
        reading_id: (time, value) for _, reading_id, time, value in reversed(events)
    } | {0: (0, 15.0)}
    actual_df = archive.read().select(
        "reading_id", "reading_timestamp", "reading_value"
    )
    assert_same_rows(
        actual_df,
        [(reading_id, *reading) for reading_id, reading in first_by_id.items()],
    )
    by_hour = {}
    for time, value in first_by_id.values():
        by_hour.setdefault(time // HOUR * HOUR, []).extend(filter(None, [value]))
    expected = [
        (hour, len(vals), sum(vals) / len(vals), max(vals))
        for hour, vals in by_hour.items()
        if vals
    ]
    hourly_df = rollup.read().select(
        "hour_start", "readings", "mean_value", "max_value"
    )
    assert_same_rows(hourly_df, expected)


def test_old_id_lookup_prunes_unrelated_index_partitions(spark, tmp_path):
    index = DeduplicationIndex(spark, str(tmp_path))
    index.start_from(
        to_dataframe(
            spark, [(block << 20, "7", 0, 1.0) for block in range(3)], READINGS_SCHEMA
        )
    )
    for file in tmp_path.glob("id_block=1/*/*.parquet"):
        file.write_text("deliberately corrupted, so that reading it would fail")
    batch = [
        (reading_id, "7", 0, 1.0, 0, 0, reading_id) for reading_id in (0, (2 << 20) + 1)
    ]
    with index.winners(
        to_dataframe(spark, batch, READINGS_SCHEMA), "batch"
    ) as deduplicated_df:
        assert_same_rows(deduplicated_df.select("reading_id"), [((2 << 20) + 1,)])


def test_change_log_reads_from_snapshot_and_includes_late_changes(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path))
    today = millis_to_date(5 * DAY)
    old_changes = [(day, 7, day * DAY, False, 100.0 + day) for day in range(3)]
    log.record(to_dataframe(spark, old_changes, PRESSURE_CHANGE_SCHEMA), "old")
    assert_same_rows(log.in_force(today, today), old_changes[2:])

    late_changes = [(8, 8, DAY, False, 99.0), (9, 7, 5 * DAY, True, None)]
    log.record(to_dataframe(spark, late_changes, PRESSURE_CHANGE_SCHEMA), "late")
    assert_same_rows(log.in_force(today, today), old_changes[2:] + late_changes)
    assert all(
        f"day={today}" in file for file in log.in_force(today, today).inputFiles()
    )
    assert_same_rows(
        log.in_force(millis_to_date(9 * DAY), millis_to_date(9 * DAY)), late_changes
    )


def test_archive_is_idempotent_on_topic_replay(spark, feed, registry, tmp_path):
    topic = feed("topic", MESSAGE_SCHEMA)
    archive = Archive(spark, f"{tmp_path}/archive")
    quarantine = Quarantine(spark, f"{tmp_path}/quarantine")
    topic.add(
        make_message_row(0, 1), make_message_row(1, 1, value=99.0), (0, 2, 2, None)
    )
    for checkpoint in ("first", "fresh"):
        archive.job(
            topic.topic, registry, quarantine, f"{tmp_path}/{checkpoint}"
        ).drain()
    assert_same_rows(archive.read().select("reading_id", "reading_value"), [(1, 20.0)])
    assert_same_rows(quarantine.read().select("reason"), [("null_payload",)])


@pytest.mark.parametrize(
    "backlog", [[], [make_message_row(0, 0)]], ids=["empty topic", "backlog"]
)
def test_backlog_is_skipped_only_on_first_start(
    spark, feed, registry, tmp_path, backlog
):
    topic = feed("topic", MESSAGE_SCHEMA)
    table = Table(spark, f"{tmp_path}/table", "reading_id bigint")
    job = followers.stream_readings_to_table(
        topic.topic, registry, table, f"{tmp_path}/checkpoint"
    )
    for pending_messages in (backlog, [make_message_row(1, 1)]):
        if pending_messages:
            topic.add(*pending_messages)
        followers.skip_backlog(topic.topic, job)
        job.drain()
    assert_same_rows(table.read(), [(1,)])


def test_streaming_lookups_are_written_in_offset_order(
    spark, feed, registry, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    topic = feed("topic", MESSAGE_SCHEMA)
    changes = feed("changes", PRESSURE_CHANGE_SCHEMA)
    deliver(tmp_path / "pressure", [(0, 7, 100.0)], PRESSURE_ROW_SCHEMA)
    changes.add((1, 7, 30, False, 101.0), (2, 7, 60, True, 102.0))
    topic.add(*(make_message_row(offset * 37 % 100, 0) for offset in range(100)))
    table = Table(spark, f"{tmp_path}/table", "topic_offset bigint, pressure double")
    pressure = ParquetPressureSource(f"{tmp_path}/pressure")
    checkpoint = f"{tmp_path}/checkpoint"
    followers.stream_pressure_as_of_arrival(
        topic.topic, registry, pressure, changes.topic, table, checkpoint
    ).drain()
    files = sorted(tmp_path.glob("table/load=*/*.parquet"))
    rows_per_file = (pq.ParquetFile(file).read().to_pylist() for file in files)
    rows = [tuple(row.values()) for file_rows in rows_per_file for row in file_rows]
    assert len(files) > 1
    assert rows == list(enumerate([100.0] * 30 + [101.0] * 30 + [0.0] * 40))
