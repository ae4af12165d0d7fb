"""Parquet and JDBC sources for the relational pressure table.

Each `read` returns the current contents, so a stream that reads once per batch picks up changes.
"""

from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import islice
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.values import sensor_number
from emberline.schemas import PRESSURE_ROW_SCHEMA

QUERY_TIMEOUT_SECONDS = 5
MAX_CONNECTIONS = 100
KEYS_PER_QUERY = 1000


class PressureSource(Protocol):
    """Interface for reading the pressure table."""

    def read(self, spark: SparkSession, sensors: DataFrame | None = None) -> DataFrame:
        """Read (row_no, sensor_id, pressure), optionally limited to the distinct IDs in `sensors`.

        `row_no` is null if the table has no ordering column.
        """


def fetch_pressure_rows(source: PressureSource, readings: DataFrame) -> DataFrame:
    """Fetch rows from `source` for only the sensors that appear in `readings`."""
    sensors = readings.select(sensor_number().alias("sensor_id")).dropna().distinct()
    return source.read(readings.sparkSession, sensors)


@dataclass(frozen=True)
class ParquetPressureSource:
    """Reads the pressure table from Parquet."""

    path: str

    def read(self, spark: SparkSession, sensors: DataFrame | None = None) -> DataFrame:
        df = spark.read.schema(PRESSURE_ROW_SCHEMA).parquet(self.path)
        return df if sensors is None else df.join(sensors, "sensor_id", "left_semi")


@dataclass(frozen=True)
class JdbcPressureSource:
    """Reads the pressure table over JDBC. The driver JAR must be on the classpath.

    The table must have `sensor_id` and `pressure` columns. If a sensor has several rows, the last
    by `order_column` takes precedence, or the highest pressure if that is unset. Keyed lookups
    query 1,000 sensors at a time and collect the IDs to the Spark driver, so limit the input batch
    size. Full scans are partitioned by `sensor_range`, which sets the bounds but filters no rows.
    """

    url: str = field(repr=False)
    user: str
    password: str = field(repr=False)
    table: str = "sensor_pressure"
    order_column: str | None = None
    timeout_seconds: int = QUERY_TIMEOUT_SECONDS
    sensor_range: tuple[int, int] | None = None
    connections: int = MAX_CONNECTIONS

    def options(self, sliced: bool = True) -> dict[str, str]:
        options = {
            "user": self.user,
            "password": self.password,
            "queryTimeout": self.timeout_seconds,
            "fetchsize": 10_000,
        }
        if sliced and self.sensor_range:
            options["partitionColumn"] = "sensor_id"
            options["lowerBound"], options["upperBound"] = self.sensor_range
            options["numPartitions"] = self.connections
        return {key: str(value) for key, value in options.items()}

    def read(self, spark: SparkSession, sensors: DataFrame | None = None) -> DataFrame:
        is_lookup = sensors is not None
        predicates = (
            build_key_predicates(sensors.toArrow()["sensor_id"].to_numpy())
            if is_lookup
            else None
        )
        properties = self.options(sliced=not is_lookup)
        df = spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=properties
        )
        return self.as_pressure_rows(df.coalesce(self.connections))

    def as_pressure_rows(self, table: DataFrame) -> DataFrame:
        """Cast the database columns to the declared schema, regardless of their numeric types."""
        order_col = F.col(self.order_column) if self.order_column else F.lit(None)
        return table.select(
            order_col.cast("bigint").alias("row_no"),
            F.col("sensor_id").cast("bigint"),
            F.col("pressure").cast("double"),
        )


def build_key_predicates(sensor_ids: Iterable[int]) -> list[str]:
    """Build SQL IN predicates covering `sensor_ids`, chunked to stay within database limits."""
    predicates = []
    remaining_ids = iter(sorted(sensor_ids))
    while chunk := list(islice(remaining_ids, KEYS_PER_QUERY)):
        predicates.append(f"sensor_id IN ({', '.join(map(str, chunk))})")
    return predicates
