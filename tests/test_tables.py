"""Tests for table consistency under retries, write failures, compaction and retention."""

from datetime import UTC, date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from emberline.operators.points import to_temperature_points
from emberline.schemas import READING
from emberline.sinks import divided, tables
from emberline.sinks.maintenance import (
    backfill_temperatures,
    compact_days,
    expire_points,
)
from emberline.sinks.point_store import PointStore
from emberline.sinks.tables import KeyedTable, Table
from tests.support.rows import to_dataframe, assert_same_rows, march_epoch_millis

SCHEMA = "key string, version bigint, value double"
CUTOFF = datetime(2025, 3, 5, 12, tzinfo=UTC)


def get_file_mtimes(folder: Path) -> dict[str, int]:
    return {
        str(file): file.stat().st_mtime_ns
        for file in folder.glob("**/load=*/*.parquet")
    }


def readings(spark, *samples: tuple[int, float]):
    rows = [
        (n, None, time, value, None, "7") for n, (time, value) in enumerate(samples)
    ]
    return to_dataframe(spark, rows, READING)


def stored(store: PointStore):
    return store.points().select("point_time", "float_value")


def test_new_table_is_empty(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "new"), SCHEMA, ["key"])
    assert table.read().columns == ["key", "version", "value"]
    assert table.read().isEmpty()


def test_duplicate_load_is_skipped_and_prior_snapshot_is_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    for load_name, value in (("first", 1.0), ("second_try", 2.0), ("second_try", 3.0)):
        table.append(to_dataframe(spark, [("a", 1, value)], SCHEMA), load_name)
    assert_same_rows(table.read().select("value"), [(1.0,), (2.0,)])
    assert_same_rows(table.read(before="second_try").select("value"), [(1.0,)])
    assert_same_rows(table.read_load("second_try").select("value"), [(2.0,)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA)
    df = to_dataframe(spark, [("a", 1, 1.0)], SCHEMA)
    table.replace(df)
    with pytest.raises(Exception, match="source is down"):
        table.replace(
            df.withColumn("value", F.raise_error("source is down").cast("double"))
        )
    assert_same_rows(table.read(), [("a", 1, 1.0)])


def test_write_fails_on_concurrent_commit(spark, tmp_path, monkeypatch):
    def write_with_concurrent_append(*args):
        monkeypatch.undo()
        Table(spark, str(tmp_path), SCHEMA).append(
            to_dataframe(spark, [("theirs", 1, 1.0)], SCHEMA)
        )
        tables.write_parquet(*args)

    table = Table(spark, str(tmp_path), SCHEMA)
    monkeypatch.setattr(tables, "write_parquet", write_with_concurrent_append)
    with pytest.raises(RuntimeError, match="another writer"):
        table.replace(to_dataframe(spark, [("mine", 1, 1.0)], SCHEMA))
    assert_same_rows(table.read(), [("theirs", 1, 1.0)])


def test_upsert_keeps_highest_version_and_breaks_ties_by_latest_load(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], ["version"])
    table.upsert(
        to_dataframe(spark, [("a", 2, 1.0), ("b", 1, 1.0), (None, None, 1.0)], SCHEMA)
    )
    table.upsert(
        to_dataframe(spark, [("a", 1, 2.0), ("b", 1, 0.0), (None, 0, None)], SCHEMA)
    )
    expected = [("a", 2, 1.0), ("b", 1, 0.0), (None, 0, None)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(
        table.read(matching=to_dataframe(spark, [(None,)], "key string")), expected[2:]
    )
    table.compact()
    assert len(table.loads()) == 1
    assert_same_rows(table.read(), expected)


def test_small_loads_are_compacted_without_rewriting_large_load(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LOADS", 4)
    table = KeyedTable(spark, str(tmp_path), "id bigint, batch int", ["id"])
    table.upsert(spark.range(50_000).withColumn("batch", F.lit(0)))
    large_load_mtimes = get_file_mtimes(tmp_path)
    for batch in range(1, 12):
        table.upsert(
            to_dataframe(spark, [(batch % 3, batch)], "id bigint, batch int"),
            str(batch),
        )
        assert len(table.loads()) <= 4
    assert large_load_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("load=*"))) < 12
    assert table.read().count() == 50_000
    assert_same_rows(table.read().filter("batch > 0"), [(0, 9), (1, 10), (2, 11)])
    assert_same_rows(
        table.read(before="11").filter("batch > 0"), [(0, 9), (1, 10), (2, 8)]
    )


def test_vacuum_removes_only_loads_written_by_same_instance(spark, tmp_path):
    df = to_dataframe(spark, [("a", 1, 1.0)], SCHEMA)
    Table(spark, str(tmp_path), SCHEMA).replace(df, "theirs")
    table = Table(spark, str(tmp_path), SCHEMA)
    table.replace(df, "mine")
    table.replace(df, "current")
    table.vacuum()
    remaining_loads = [
        folder.name.split("_")[-1] for folder in sorted(tmp_path.glob("load=*"))
    ]
    assert remaining_loads == ["theirs", "current"]
    assert [folder.split("_")[-1] for folder in table.retired_folders()] == ["theirs"]


@pytest.fixture
def week_store(spark, tmp_path) -> PointStore:
    store = PointStore(spark, str(tmp_path))
    times = (
        -1,
        march_epoch_millis(4),
        march_epoch_millis(5, 12) - 1,
        march_epoch_millis(5, 12),
        march_epoch_millis(6),
    )
    store.write(
        to_temperature_points(readings(spark, *((time, 20.0) for time in times)))
    )
    return store


def test_retention_rewrites_only_cutoff_day_partition(week_store, tmp_path):
    newer_mtimes = {
        file: mtime
        for file, mtime in get_file_mtimes(tmp_path).items()
        if "2025-03-06" in file
    }
    expire_points(week_store, CUTOFF)
    retained_mtimes = get_file_mtimes(tmp_path)
    assert_same_rows(
        stored(week_store),
        [(march_epoch_millis(5, 12), 20.0), (march_epoch_millis(6), 20.0)],
    )
    assert newer_mtimes.items() <= retained_mtimes.items()
    assert {Path(file).parents[1].name[-5:] for file in retained_mtimes} == {
        "03-05",
        "03-06",
    }
    expire_points(week_store, CUTOFF)
    assert get_file_mtimes(tmp_path) == retained_mtimes


def test_interrupted_retention_leaves_data_unchanged_and_can_be_retried(
    spark, week_store, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("interrupted")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(tables.HadoopFileSystem, "publish", crash)
        expire_points(week_store, CUTOFF)
    assert week_store.points().count() == 5

    reopened_store = PointStore(spark, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    expire_points(reopened_store, CUTOFF)
    assert_same_rows(
        stored(reopened_store),
        [(march_epoch_millis(5, 12), 20.0), (march_epoch_millis(6), 20.0)],
    )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(reopened_store.retired_folders()) == 3


def test_loads_are_append_only_and_compacted_partition_reads_without_shuffle(
    spark, week_store, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(tables, "MAX_LOADS", 3)
    mtimes_before = get_file_mtimes(tmp_path)
    for load in range(6):
        week_store.write(
            to_temperature_points(
                readings(spark, (march_epoch_millis(4 + load % 2 * 2), 1.0 * load))
            )
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()

    today_files = {file for file in get_file_mtimes(tmp_path) if "2025-03-06" in file}
    compact_days(week_store, date(2025, 3, 6))
    compacted_mtimes = get_file_mtimes(tmp_path)
    compact_days(week_store, date(2025, 3, 6))
    assert (
        get_file_mtimes(tmp_path) == compacted_mtimes
        and today_files < compacted_mtimes.keys()
    )
    assert week_store.stored().count() == 5 + 3

    compacted_df = week_store.read(parts=[date(2025, 3, 4)])
    compacted_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    overwritten_df = stored(week_store).filter("float_value < 20")
    assert_same_rows(
        overwritten_df, [(march_epoch_millis(4), 4.0), (march_epoch_millis(6), 5.0)]
    )


def test_compaction_preserves_concurrent_load(spark, week_store, monkeypatch):
    def write_with_concurrent_load(*args):
        monkeypatch.undo()
        divided.write_parquet(*args)
        PointStore(spark, week_store.path).write(
            to_temperature_points(readings(spark, (-1, 21.0)))
        )

    monkeypatch.setattr(divided, "write_parquet", write_with_concurrent_load)
    for expected_count in (6, 5):
        compact_days(week_store, date(2025, 3, 6))
        assert week_store.stored().count() == expected_count
        assert_same_rows(
            stored(week_store).filter("year(point_time) < 2000"), [(-1, 21.0)]
        )


def test_compaction_does_not_restore_expired_partitions(spark, week_store):
    reopened_store = PointStore(spark, week_store.path)
    expire_points(reopened_store, CUTOFF)
    for hour in range(1, 4):
        reopened_store.write(
            to_temperature_points(readings(spark, (march_epoch_millis(6, hour), 21.0)))
        )
    reopened_store.compact()
    assert stored(reopened_store).filter("float_value = 20").count() == 2


def test_backfill_writes_only_changes_and_is_idempotent(spark, week_store, tmp_path):
    archive_df = readings(
        spark,
        (march_epoch_millis(4), 20.0),
        (march_epoch_millis(5), 22.0),
        (march_epoch_millis(5, 12), 23.0),
        (march_epoch_millis(6), 24.0),
    )
    time_range = datetime(2025, 3, 4, tzinfo=UTC), datetime(2025, 3, 6, tzinfo=UTC)
    assert_same_rows(
        backfill_temperatures(week_store, archive_df, *time_range).drop("sensor"),
        [
            (march_epoch_millis(4), "unchanged"),
            (march_epoch_millis(5), "inserted"),
            (march_epoch_millis(5, 12), "updated"),
        ],
    )
    changed_df = stored(week_store).filter("float_value != 20")
    assert_same_rows(
        changed_df, [(march_epoch_millis(5), 22.0), (march_epoch_millis(5, 12), 23.0)]
    )

    mtimes_before = get_file_mtimes(tmp_path)
    rerun_df = backfill_temperatures(week_store, archive_df, *time_range)
    assert_same_rows(rerun_df.select("outcome"), [("unchanged",)] * 3)
    assert get_file_mtimes(tmp_path) == mtimes_before
