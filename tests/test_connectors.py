"""Test Kafka, JDBC and HTTP connector requests. All addresses and credentials are fake."""

import base64
import io
import json
import threading
import urllib.request
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.error import HTTPError

import pytest
from pyspark.sql import DataFrameReader

from emberline.credentials import Credentials
from emberline.formats.avro_schema import READING_SCHEMA
from emberline.plans.pressure.jobs import pressure_table_snapshot
from emberline.schemas import PRESSURE_ROW_SCHEMA
from emberline.sinks.destinations import FolderDestination, open_destination
from emberline.sinks.line_batches import Batcher
from emberline.sinks.tables import Table
from emberline.sources.pressure import JdbcPressureSource
from emberline.sources.registry import RegistryService, RegistryTable
from emberline.sources.topics import KafkaTopic, from_kafka_records
from tests.support import avro
from tests.support.rows import to_dataframe, assert_same_rows, deliver


@pytest.fixture
def http(monkeypatch):
    """Mock urlopen to record each request and return the next queued response or raise an error."""
    mock_http = SimpleNamespace(requests=[], answers=[])

    def fake_urlopen(request, timeout):
        mock_http.requests.append(request)
        response = mock_http.answers.pop(0) if mock_http.answers else []
        if isinstance(response, int):
            raise HTTPError(request.full_url, response, "made up", {}, None)
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return mock_http


def test_kafka_topic_defaults_to_latest_offsets_and_reports_backlog(spark):
    client_settings = {"ssl.key.password": "pw"}
    topic = KafkaTopic(
        "broker.invalid:9092", "readings", client_settings=client_settings
    )
    assert topic.options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.ssl.key.password": "pw",
        "subscribe": "readings",
        "startingOffsets": "latest",
        "maxRecordsPerPartition": "1000000",
    }
    progress = SimpleNamespace(
        latestOffset='{"readings": {"0": 10, "1": 4}}',
        endOffset='{"readings": {"0": 7}}',
    )
    assert topic.backlog(spark, progress, consumed=7) == 7
    resume_options = replace(topic, start={0: 41, 1: None}).options()
    assert json.loads(resume_options["startingOffsets"]) == {
        "readings": {"0": 42, "1": -2}
    }


def test_converts_kafka_records_to_messages(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka_records(
        to_dataframe(spark, [(b"k", b"7", 3, 2**40, 1000)], schema)
    )
    expected = {
        "topic_partition": 3,
        "topic_offset": 2**40,
        "broker_time": 1000,
        "payload": b"7",
    }
    assert_same_rows(messages_df, [expected])


def test_jdbc_source_uses_partitioned_read_with_timeout(spark):
    source = JdbcPressureSource("jdbc:made-up", "reader", "pw", sensor_range=(0, 5000))
    expected_options = {
        "queryTimeout": "5",
        "partitionColumn": "sensor_id",
        "numPartitions": "100",
    }
    assert expected_options.items() <= source.options().items()
    assert "pw" not in repr(source)

    ordered_source = JdbcPressureSource(
        "jdbc:made-up", "reader", "pw", order_column="sensor_id"
    )
    df = ordered_source.as_pressure_rows(
        to_dataframe(spark, [(7, 1.5)], "sensor_id int, pressure float")
    )
    assert_same_rows(df, [{"row_no": 7, "sensor_id": 7, "pressure": 1.5}])


def test_jdbc_source_pushes_down_sensor_ids_in_chunks(spark, monkeypatch):
    table_df = spark.range(5000).selectExpr("id AS sensor_id", "1.5 AS pressure")
    captured_predicates = []

    def fake_jdbc(reader, url, name, predicates, properties):
        captured_predicates.extend(predicates)
        return table_df.filter(" OR ".join(predicates))

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    sensors_df = spark.range(0, 5000, 2).toDF("sensor_id")
    df = JdbcPressureSource("jdbc:made-up", "reader", "pw").read(spark, sensors_df)
    assert_same_rows(df, [(None, sensor_id, 1.5) for sensor_id in range(0, 5000, 2)])
    assert [predicate.count(",") + 1 for predicate in captured_predicates] == [
        1000,
        1000,
        500,
    ]


def test_failed_read_preserves_previous_snapshot(spark, tmp_path):
    deliver(tmp_path / "sensor_pressure.parquet", [(0, 7, 101.3)], PRESSURE_ROW_SCHEMA)
    path = str(tmp_path / "snapshot")
    unreachable = JdbcPressureSource("jdbc:made-up", "reader", "pw")
    schema = pressure_table_snapshot(spark, str(tmp_path), path=path).schema
    with pytest.raises(Exception, match="No suitable"):
        pressure_table_snapshot(spark, str(tmp_path), unreachable, path)
    assert_same_rows(Table(spark, path, schema).read(), [(7, 0, 101.3, False, 1)])


def test_registry_table_reuses_id_for_identical_schema(spark, tmp_path):
    registry = RegistryTable(spark, str(tmp_path / "registry"))
    heartbeat_schema = avro.record_schema({"uptime": "long"})
    ids = [
        registry.register("a"),
        registry.register("b", heartbeat_schema),
        registry.register("c"),
    ]
    assert ids == [1, 2, 1]
    assert registry.layouts([1]).keys() == {1}
    layouts = registry.layouts([1, 2, 3])
    assert layouts.keys() == {1, 2} and layouts[1] and layouts[2] is None


def test_registry_service_fetches_schemas_by_id(http):
    registry = RegistryService("http://registry.invalid/", Credentials("reader", "pw"))
    schema = json.dumps(READING_SCHEMA)
    http.answers += [{"id": 4}, {"schema": schema}, {"schema": '"long"'}, 404, 503]
    assert registry.register("hall/2") == 4
    layouts = registry.layouts([4, 5, 6])
    assert layouts.keys() == {4, 5} and layouts[4] and layouts[5] is None
    with pytest.raises(HTTPError):
        registry.layouts([7])
    registration, *lookups = http.requests
    assert (
        registration.full_url
        == "http://registry.invalid/subjects/hall%2F2-value/versions"
    )
    assert json.loads(registration.data) == {"schema": schema}
    assert [lookup.selector for lookup in lookups] == [
        f"/schemas/ids/{n}" for n in (4, 5, 6, 7)
    ]
    assert all(request.has_header("Authorization") for request in http.requests)


def test_http_retries_transient_errors_and_quarantines_rejected_batch(
    spark, http, tmp_path
):
    destination = open_destination(
        spark, "http://store.invalid", "db", refused_folder=str(tmp_path)
    )
    destination = replace(destination, pauses_seconds=(0, 0))
    http.answers += [503, 429, [], 400, 401, 503, 503, 503]
    destination.send(b"patient")
    destination.send(b"malformed")
    for status_code in ("401", "503"):
        with pytest.raises(HTTPError, match=status_code):
            destination.send(b"kept for the restart")
    assert len(http.requests) == 8
    assert [file.read_bytes() for file in (tmp_path / "db").iterdir()] == [b"malformed"]


def test_http_destination_posts_gzip_with_credentials(spark, http):
    credentials = Credentials("writer", "pw")
    destination = open_destination(
        spark, "https://store.invalid/", "my db", credentials
    )
    destination.send(b"body")
    (request,) = http.requests
    assert request.full_url == "https://store.invalid/write?db=my+db&precision=ms"
    assert (request.get_method(), request.data) == ("POST", b"body")
    assert request.get_header("Content-encoding") == "gzip"
    assert (
        base64.b64decode(request.get_header("Authorization").split()[1]) == b"writer:pw"
    )
    assert "pw" not in repr(destination)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_folder_destination_send_is_idempotent(tmp_path, prefix):
    for body in (b"one", b"two", b"one"):
        FolderDestination(f"{prefix}{tmp_path}", "db").send(body)
    assert sorted(file.read_bytes() for file in (tmp_path / "db").iterdir()) == [
        b"one",
        b"two",
    ]


def test_folder_destination_path_is_fully_qualified_for_executors(spark, tmp_path):
    assert (
        open_destination(spark, "batches", "db").folder
        == f"file:{Path.cwd()}/batches/db"
    )
    destination = open_destination(spark, f"{tmp_path}/50% #1", "db")
    assert destination.folder == f"file:{tmp_path}/50% #1/db"
    destination.send(b"one")
    assert len(list((tmp_path / "50% #1" / "db").iterdir())) == 1


def test_batcher_flushes_full_batches_immediately_and_remainder_on_exit():
    sent = []
    with Batcher(sent.append, size=3, wait_ms=60_000) as batcher:
        batcher.add([1, 2])
        batcher.add([3, 4, 5, 6, 7])
        assert sent == [[1, 2, 3], [4, 5, 6]]
    assert sent[2:] == [[7]]


def test_batcher_flushes_partial_batch_on_timeout():
    flushed = threading.Event()
    with Batcher(lambda batch: flushed.set(), size=1000, wait_ms=20) as batcher:
        batcher.add([1])
        assert flushed.wait(timeout=30)


def test_batcher_retries_failed_timer_flush():
    attempts, has_failed = [], threading.Event()

    def send(batch):
        attempts.append(batch)
        if not has_failed.is_set():
            has_failed.set()
            raise OSError("store is down")

    with Batcher(send, size=1000, wait_ms=20) as batcher:
        batcher.add([1])
        assert has_failed.wait(timeout=30)
    assert attempts == [[1], [1]]
