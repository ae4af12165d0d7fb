"""A Parquet-backed time-series store and a quarantine table for rejected messages."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import utc_date
from emberline.schemas import (
    ARRIVAL_COLUMNS,
    MESSAGE_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    POSITION_COLUMNS,
)
from emberline.sinks.divided import PartitionedTable
from emberline.sinks.tables import KeyedTable


class PointSink(Protocol):
    """Interface for writing the application's points."""

    def write(self, points: DataFrame, name: str | None = None) -> None:
        """Write sensor points. Implementations must be idempotent."""


class PointStore(PartitionedTable):
    """Date-partitioned table with one value per measurement, sensor, time and field.

    The point from the latest-arriving message takes precedence, regardless of write order.
    `redriven` is true if the point's message was redriven from quarantine, and null otherwise.
    """

    SCHEMA = (
        "measurement string, sensor string, point_time timestamp, field_key string, "
        f"float_value double, int_value bigint, broker_time timestamp, {MESSAGE_POSITION_SCHEMA}, "
        "redriven boolean, point_date date"
    )

    def __init__(self, spark: SparkSession, path: str):
        keys = ("point_time", "sensor", "measurement", "field_key")
        super().__init__(spark, path, self.SCHEMA, "point_date", keys, ARRIVAL_COLUMNS)

    def write(self, points: DataFrame, name: str | None = None) -> None:
        """Upsert points. Points with a source message take precedence over those without one."""
        self.append(
            points.withColumn("point_date", utc_date("point_time")).to(self.schema),
            name,
        )

    def points(self) -> DataFrame:
        """Return the current points without the store's internal columns."""
        return self.read().drop(*ARRIVAL_COLUMNS, "redriven", "point_date")


class Quarantine(KeyedTable):
    """Dead-letter table storing each undecodable message once, with its reason and raw payload.

    Upserting a message with a null reason acts as a tombstone and removes it.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{MESSAGE_SCHEMA}, reason string, schema_id bigint",
            POSITION_COLUMNS,
        )

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, matching).filter(F.col("reason").isNotNull())
