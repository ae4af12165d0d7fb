"""Backfill, compaction and retention jobs for existing point tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import timestamp_literal, utc_date
from emberline.operators.points import to_temperature_points
from emberline.operators.quality import compute_expected_temperatures
from emberline.sinks.divided import PartitionedTable
from emberline.sinks.point_store import PointStore
from emberline.workspace import materialize


def backfill_temperatures(
    store: PointStore, readings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Backfill the store from the archived `readings` in the range [`start`, `end`).

    Returns each derived point with its `outcome`: inserted, updated or unchanged. Only the date
    partitions in range are read and only changes are written, so a rerun writes nothing.
    """
    event_time = F.col("reading_timestamp")
    in_range = readings.filter(
        (event_time >= timestamp_literal(start)) & (event_time < timestamp_literal(end))
    )
    expected_points = to_temperature_points(compute_expected_temperatures(in_range))
    stored_points = (
        store.read()
        .filter(
            F.col("point_date").between(
                utc_date(timestamp_literal(start)), utc_date(timestamp_literal(end))
            )
        )
        .drop("int_value")
        .withColumnRenamed("float_value", "stored_value")
    )
    outcome = (
        F.when(F.col("stored_value").isNull(), "inserted")
        .when(F.col("stored_value") == F.col("float_value"), "unchanged")
        .otherwise("updated")
    )
    # A correction inherits the stored point's arrival columns and wins the tie as the later load.
    join_keys = ["measurement", "sensor", "point_time", "field_key"]
    comparison = materialize(
        expected_points.join(stored_points, join_keys, "left").withColumn(
            "outcome", outcome
        )
    )
    changed_points = comparison.filter(F.col("outcome") != "unchanged")
    if not changed_points.isEmpty():
        store.write(changed_points)
    return comparison.select("sensor", "point_time", "outcome")


def compact_days(table: PartitionedTable, before: date) -> None:
    """Compact date partitions earlier than `before`, dropping superseded and duplicate rows.

    Safe with concurrent writers. Partitions with no writes since their last compaction are skipped.
    """
    table.compact(day for day in table.parts() if day < before.isoformat())
    table.vacuum()


def expire_points(table: PartitionedTable, cutoff: datetime) -> None:
    """Delete rows with a `point_time` before `cutoff` from a table partitioned by point date.

    Earlier partitions are dropped unread, the cutoff partition is rewritten and later ones are
    untouched. Each partition changes atomically, and the next run completes an interrupted one.
    """
    cutoff_date = cutoff.astimezone(UTC).date()
    partitions = [day for day in table.parts() if day <= cutoff_date.isoformat()]
    is_expired = F.col("point_time") < timestamp_literal(cutoff)
    if not table.read(parts=partitions).filter(is_expired).isEmpty():
        is_retained = (F.col(table.column) == cutoff_date) & ~is_expired
        table.rewrite(partitions, lambda df: df.filter(is_retained))
    table.vacuum()
