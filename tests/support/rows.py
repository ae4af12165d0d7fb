"""Helpers for rows represented as plain dicts, with timestamps as epoch milliseconds."""

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SECOND = 1000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
NAN, INF = math.nan, math.inf


def march_epoch_millis(day: int, hour: int = 0) -> int:
    """Return epoch milliseconds for the given day and hour in March 2025 (UTC)."""
    return int(datetime(2025, 3, day, hour, tzinfo=UTC).timestamp()) * SECOND


def millis_to_date(millis: int) -> date:
    return date(1970, 1, 1) + timedelta(days=millis // DAY)


def is_finite(value: float | None) -> bool:
    return value is not None and math.isfinite(value)


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], object] | str
) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key] if isinstance(key, str) else key(row)].append(row)
    return dict(groups)


def picked(rows: Iterable[dict], *columns: str) -> list[dict]:
    return [{column: row[column] for column in columns} for row in rows]


def to_rows(data: DataFrame | pa.Table) -> list[dict]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            column.cast(pa.timestamp("ms")).cast(pa.int64())
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, table.column_names).to_pylist()


def to_arrow_table(rows: Iterable[dict | tuple], schema: str) -> pa.Table:
    target_schema = to_arrow_schema(StructType.fromDDL(schema))
    millis_schema = pa.schema(
        (
            field.with_type(pa.timestamp("ms", "UTC"))
            if pa.types.is_timestamp(field.type)
            else field
        )
        for field in target_schema
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(target_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, millis_schema).cast(target_schema)


def to_dataframe(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: str
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema))


def deliver(output_dir: Path, rows: Iterable[dict | tuple], schema: str) -> None:
    """Atomically add a Parquet file to a directory that a streaming query may be reading."""
    output_dir.mkdir(parents=True, exist_ok=True)
    filename = f"{uuid.uuid4().hex}.parquet"
    pq.write_table(to_arrow_table(rows, schema), output_dir / f".{filename}")
    (output_dir / f".{filename}").rename(output_dir / filename)


def assert_same_rows(
    actual_df: DataFrame, expected: Iterable[dict | tuple], tolerance=1e-9
) -> None:
    """Assert rows are equal as multisets. Dict rows must also match the column names and order."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert actual_df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual = sorted((tuple(row.values()) for row in to_rows(actual_df)), key=_order)
    for actual_row, expected_row in zip(actual, sorted(expected, key=_order)):
        assert len(actual_row) == len(expected_row), f"{actual_row} != {expected_row}"
        assert all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _order(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = (value for value in row if isinstance(value, float))
    return non_floats, [
        (1, 0.0) if math.isnan(value) else (0, value) for value in floats
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
