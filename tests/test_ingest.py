"""Test the ingest pipeline on manually populated topics: live updates, recovery and the CLI."""

import json
import threading
from dataclasses import dataclass, replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from emberline import cli
from emberline.plans.ingestion.jobs import FailingSink
from emberline.schemas import MESSAGE_SCHEMA, PRESSURE_ROW_SCHEMA, REGISTRY_TABLE_SCHEMA
from emberline.sinks.destinations import FolderDestination
from emberline.sinks.line_batches import LineBatchSink, read_line_batches
from emberline.sinks.point_store import PointStore, Quarantine
from emberline.sources.pressure import ParquetPressureSource
from emberline.sources.registry import RegistryTable
from emberline.sources.topics import FolderTopic
from emberline.streaming.account import PartitionMetrics
from emberline.streaming.ingest import IngestPipeline, ReadingFeed
from emberline.streaming.monitor import ProgressMonitor
from tests.support import avro
from tests.support.rows import to_rows, assert_same_rows, deliver


class IngestEnvironment:
    """A file-backed ingest environment, seeded with a pressure of 100 for sensor 7."""

    def __init__(self, spark, root: Path):
        self.spark, self.root, self.sent = spark, root, 0
        self.register(1)
        deliver(root / "pressure", [(0, 7, 100.0)], PRESSURE_ROW_SCHEMA)
        for topic in ("readings", "alerts"):
            (root / topic).mkdir()
        self.store = PointStore(spark, f"{root}/store")
        self.feed = ReadingFeed(
            FolderTopic(f"{root}/readings"),
            RegistryTable(spark, f"{root}/registry"),
            Quarantine(spark, f"{root}/quarantine"),
            ParquetPressureSource(f"{root}/pressure"),
        )
        self.application = IngestPipeline(
            self.store, self.feed, FolderTopic(f"{root}/alerts")
        )

    def job(self, **changes):
        return replace(self.application, **changes).job(
            self.spark, f"{self.root}/checkpoint"
        )

    def register(self, schema_id: int) -> None:
        schema = json.dumps(avro.record_schema(avro.READING_FIELD_TYPES))
        deliver(
            self.root / "registry",
            [(schema_id, "s", schema_id, schema)],
            REGISTRY_TABLE_SCHEMA,
        )

    def send(self, topic: str, time: int, *payloads: bytes) -> None:
        rows = [(0, self.sent + n, time, payload) for n, payload in enumerate(payloads)]
        deliver(self.root / topic, rows, MESSAGE_SCHEMA)
        self.sent += len(rows)

    def points(self):
        return self.store.points().select("field_key", "point_time", "float_value")


def reading(time: int, value: float, schema_id: int = 1) -> bytes:
    record = {
        "reading_id": 1,
        "reading_timestamp": time,
        "reading_value": value,
        "sensor_id": "7",
    }
    return avro.write_message(record, schema_id)


@pytest.fixture
def site(spark, tmp_path) -> IngestEnvironment:
    return IngestEnvironment(spark, tmp_path)


def test_running_job_picks_up_new_pressures_and_schemas(site):
    stop_event, batches = threading.Event(), []

    class SourceUpdatingSink:
        def write(self, points, name):
            site.store.write(points, name)
            batches.append(name)
            if len(batches) > 1:
                return stop_event.set()
            deliver(site.root / "pressure", [(1, 7, 101.0)], PRESSURE_ROW_SCHEMA)
            site.register(2)
            site.send("readings", 2000, reading(20, 21.0, schema_id=2))

    site.send("readings", 1000, reading(10, 20.0))
    job = site.job(store=SourceUpdatingSink())
    assert job.checkpoint_seconds == 5
    replace(job, checkpoint_seconds=0.2).run(stop_event)
    temperatures = [("temperature", 10, 20.0), ("temperature", 20, 21.0)]
    pressures = [("pressure", 1000, 100.0), ("pressure", 2000, 101.0)]
    assert_same_rows(site.points(), temperatures + pressures)


def test_rerun_after_exhausted_restarts_writes_no_duplicates(site):
    site.send("readings", 1000, reading(10, 20.0), b"junk")
    site.send("alerts", 1000, b"7")
    sink = FailingSink(site.store, failures=10)
    with pytest.raises(StreamingQueryException, match="recovery drill"):
        site.job(store=sink).drain()
    assert sink.failures == 10 - 4

    site.job().drain()
    site.job().drain()
    assert site.spark.read.parquet(site.store.path).count() == 3
    assert site.spark.read.parquet(site.feed.quarantine.path).count() == 1
    quarantine_df = site.feed.quarantine.read().select("payload", "reason")
    assert_same_rows(quarantine_df, [(b"junk", "too_short")])


def test_keeps_latest_message_by_broker_time_regardless_of_read_order(site):
    job = site.job(readings=replace(site.feed, pressure=None), alerts=None)
    for broker_time, value in ((2000, 22.0), (1000, 21.0), (3000, None)):
        site.send("readings", broker_time, reading(10, value))
        job.drain()
    assert_same_rows(site.points(), [("temperature", 10, 22.0)])
    replace(job, checkpoint=f"{site.root}/fresh-checkpoint").drain()
    assert_same_rows(site.points(), [("temperature", 10, 22.0)])


def test_failed_delivery_is_retried_after_restart(site):
    blocking_file = site.root / "batches"
    blocking_file.write_text("a file where the folder should be")

    class UnblockingObserver:
        def on_progress(self, query):
            pass

        def on_failure(self, error, will_restart):
            blocking_file.unlink()

    destination = FolderDestination(str(blocking_file))
    site.send("alerts", 2000, *[b"hall 2"] * 2500)
    job = site.job(store=LineBatchSink(destination), readings=None)
    replace(job, observer=UnblockingObserver()).drain()
    lines_df = read_line_batches(site.spark, destination.folder)
    expected = [(n, r"smoke_alerts,sensor=hall\ 2 count=1i 2000") for n in range(2500)]
    assert_same_rows(lines_df.select("topic_offset", "line_text"), expected)
    assert_same_rows(
        lines_df.groupBy("batch_id").count().select("count"), [(1000,), (1000,), (500,)]
    )


def test_monitor_records_backlog_watermark_restarts_and_timeouts(site, caplog):
    @dataclass
    class TimeoutOnceSource:
        calls: int = 0

        def read(self, spark, sensors):
            self.calls += 1
            if self.calls == 2:
                raise RuntimeError("java.sql.SQLTimeoutException: made up for the test")
            return site.feed.pressure.read(spark, sensors)

    topic = replace(site.feed.topic, max_files_per_batch=1)
    job = site.job(
        readings=replace(site.feed, topic=topic, pressure=TimeoutOnceSource()),
        alerts=None,
    )

    def run_with_monitor() -> list[dict]:
        path = f"{site.root}/progress"
        limits = {"max_backlog": 1, "max_batch_ms": 10**9}
        monitor = ProgressMonitor(site.spark, path, {"readings": topic}, **limits)
        replace(job, observer=monitor).drain()
        return to_rows(monitor.table.read().orderBy("batch_id"))

    for _ in range(2):
        site.send("readings", 99_000, reading(10, 20.0), reading(60_000, 21.0))
    run_with_monitor()
    site.send("readings", 70_000, reading(30, 22.0))
    columns = (
        "messages consumed backlog watermark restarts lookup_timeouts is_behind".split()
    )
    assert [tuple(row[column] for column in columns) for row in run_with_monitor()] == [
        (0, 2, None, None, 1, 1, True),
        (2, 2, 2, None, 0, 0, True),
        (2, 4, 0, 55_000, 1, 1, False),
        (1, 5, 0, 55_000, 1, 1, False),
    ]
    assert "readings is behind" in caplog.text


def test_monitor_records_timeouts_when_restarts_are_exhausted(site):
    class AlwaysTimeoutSource:
        def read(self, spark, sensors):
            raise RuntimeError("java.sql.SQLTimeoutException: made up for the test")

    site.send("readings", 1000, reading(10, 20.0))
    job = site.job(
        readings=replace(site.feed, pressure=AlwaysTimeoutSource()), alerts=None
    )
    monitor = ProgressMonitor(
        site.spark, f"{site.root}/progress", {"readings": site.feed.topic}
    )
    with pytest.raises(StreamingQueryException):
        replace(job, observer=monitor).drain()
    log_df = monitor.table.read().filter("failure LIKE '%made up%'")
    assert_same_rows(
        log_df.select("restarts", "lookup_timeouts"), [(1, 1), (2, 2), (3, 3), (3, 4)]
    )


def test_unordered_table_lookup_requests_only_sensors_in_batch(site):
    rows = [(7, 101.0), (7, 99.0), (8, 98.0)]
    requested_ids = []
    deliver(site.root / "bare", rows, "sensor_id bigint, pressure double")

    class SpyPressureSource:
        def read(self, spark, sensors):
            requested_ids.append([row.sensor_id for row in sensors.collect()])
            return ParquetPressureSource(f"{site.root}/bare").read(spark, sensors)

    site.send("readings", 1000, reading(10, None), reading(20, None), b"junk")
    site.job(readings=replace(site.feed, pressure=SpyPressureSource())).drain()
    assert requested_ids == [[7]]
    assert_same_rows(site.points(), [("pressure", 1000, 101.0)])


def test_per_topic_starting_offsets_persist_across_runs(site):
    metrics = PartitionMetrics(site.spark, f"{site.root}/account")
    sources = {
        "readings": replace(site.feed, topic=replace(site.feed.topic, start="latest")),
        "alerts": replace(site.application.alerts, start={0: 1}),
    }
    site.send("readings", 1000, reading(10, 20.0))
    site.send("alerts", 9000, b"7", None)
    site.job(
        account=metrics, store=FailingSink(site.store, failures=1), **sources
    ).drain()
    site.send("readings", 8000, reading(7000, 21.0))
    site.job(account=metrics, **sources).drain()
    assert_same_rows(
        site.points(), [("temperature", 7000, 21.0), ("pressure", 8000, 100.0)]
    )
    expected = [
        ("readings", 0, 1, 1, 0, 3, 3, 2000, 6000),
        ("smoke", 0, 1, 1, 1, 2, 2, None, None),
    ]
    assert_same_rows(metrics.report(), expected)


def test_interrupted_redrive_is_idempotent_and_preserves_newer_points(site):
    feed = replace(site.feed, pressure=None)
    payloads = (
        reading(10, 1.0, 2),
        reading(20, 2.0, 2),
        reading(30, 3.0, 2)[:-1],
        reading(40, 4.0, 3),
    )
    site.send("readings", 1000, *payloads)
    site.send("readings", 2000, reading(10, 9.0))
    site.job(readings=feed).drain()
    site.register(2)
    with pytest.raises(RuntimeError, match="recovery drill"):
        feed.redrive(FailingSink(site.store, failures=1))
    for _ in range(2):
        feed.redrive(site.store)
        stored_df = site.store.read().select("float_value", "redriven")
        assert_same_rows(stored_df, [(9.0, None), (2.0, True)])
        quarantine_df = feed.quarantine.read().select("payload", "reason")
        assert_same_rows(
            quarantine_df, [(payloads[2], "bad_body"), (payloads[3], "unknown_schema")]
        )


def test_command_line_ingest(site):
    site.send("readings", 1000, reading(10, 20.0))
    site.send("alerts", 3000, b"7")
    folders = "readings", "alerts", "registry", "pressure", "store", "state"
    options = [f"--{name}={site.root / name}" for name in folders]
    cli.main(["ingest", "--drain", "--redrive", '--alerts-from={"0": 0}', *options])
    cli.main(["compact", site.store.path, "--before=1970-01-02"])
    assert len(site.store.retired_folders()) == 1
    expected = [
        ("temperature", 10, 20.0),
        ("pressure", 1000, 100.0),
        ("count", 3000, None),
    ]
    assert_same_rows(site.points(), expected)


def test_command_line_lists_and_runs_jobs(spark, data_root, tmp_path, capsys):
    cli.main(["list"])
    assert "lookup_pressure " in capsys.readouterr().out
    input_dir = data_root / "sf0.001"
    output_dir = str(tmp_path / "result")
    cli.main(["run", "lookup_pressure", str(input_dir), "--output", output_dir])
    archive_df = spark.read.parquet(str(input_dir / "archived_readings.parquet"))
    assert spark.read.parquet(output_dir).count() == archive_df.count()
