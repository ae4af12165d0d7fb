"""Sensor pressure lookups: current value, point-in-time value and change history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import MIN_TIMESTAMP_MS
from emberline.functions.values import is_finite, sensor_number
from emberline.operators.keys import join_dimension
from emberline.operators.sequences import (
    join_as_of,
    time_block,
    with_running_aggregates,
)
from emberline.workspace import materialize

# Fallback for a numeric sensor id that is missing from the table or has a null pressure.
DEFAULT_PRESSURE = 0.0
MIN_CORRELATION_PAIRS = 3


def deduplicate_pressure_table(table: DataFrame) -> DataFrame:
    """Return the latest row per sensor, with the sensor's input row count as `source_rows`.

    If all of a sensor's rows have a null `row_no`, the highest pressure is kept.
    """
    max_if_unordered = F.when(F.max("row_no").isNull(), F.max("pressure"))
    return (
        table.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            F.max("row_no").alias("row_no"),
            max_if_unordered.otherwise(F.max_by("pressure", "row_no")).alias(
                "pressure"
            ),
            F.count("*").alias("source_rows"),
        )
    )


def pressure_snapshot(table: DataFrame, default: float = DEFAULT_PRESSURE) -> DataFrame:
    """Return each sensor's pressure, with nulls replaced by `default` and flagged in `was_null`."""
    return deduplicate_pressure_table(table).select(
        "sensor_id",
        "row_no",
        F.coalesce("pressure", F.lit(default)).alias("pressure"),
        F.col("pressure").isNull().alias("was_null"),
        "source_rows",
    )


def with_pressure(
    rows: DataFrame, table: DataFrame, default: float = DEFAULT_PRESSURE
) -> DataFrame:
    """Add `pressure` to each row: null if its `sensor_id` is not numeric, `default` if unknown."""
    pressures = deduplicate_pressure_table(table).select(
        F.col("sensor_id").alias("sensor_number"), "pressure"
    )
    with_join_key = rows.withColumn("sensor_number", sensor_number())
    joined = join_dimension(with_join_key, pressures, "sensor_number")
    return joined.select(*rows.columns, _resolve_pressure("pressure", default))


def with_pressure_at(
    rows: DataFrame,
    time: str,
    table: DataFrame,
    changes: DataFrame,
    default: float | None = DEFAULT_PRESSURE,
) -> DataFrame:
    """Add `pressure` like `with_pressure`, applying `changes` to the table as of each row's `time`."""
    history = _build_state_history(table, changes).select(
        F.col("sensor_id").alias("sensor_number"), "changed_at", "pressure"
    )
    with_join_key = rows.withColumn("sensor_number", sensor_number())
    joined = join_as_of(with_join_key, history, "sensor_number", time, "changed_at")
    return joined.select(*rows.columns, _resolve_pressure("match.pressure", default))


def _resolve_pressure(pressure_col: str, default: float | None) -> Column:
    is_numeric = F.col("sensor_number").isNotNull()
    return F.when(is_numeric, F.coalesce(pressure_col, F.lit(default))).alias(
        "pressure"
    )


def _build_state_history(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each sensor's state at the minimum timestamp and after each change timestamp."""
    is_present = ~F.col("is_deleted")
    changed_states = (
        changes.filter(F.col("sensor_id").isNotNull())
        .groupBy("sensor_id", "changed_at")
        .agg(
            F.max_by(is_present, "change_id").alias("present"),
            F.max_by(F.when(is_present, F.col("pressure")), "change_id").alias(
                "pressure"
            ),
        )
    )
    initial_states = deduplicate_pressure_table(table).select(
        "sensor_id", _start_of_time(), F.lit(True), "pressure"
    )
    return changed_states.union(initial_states)


def _start_of_time() -> Column:
    return F.timestamp_millis(F.lit(MIN_TIMESTAMP_MS))


def build_pressure_intervals(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 validity intervals for each sensor's pressure.

    Consecutive identical states are merged, and periods in which the sensor is deleted are
    omitted. A null `valid_from` or `valid_to` means the interval is unbounded on that side.
    """
    state = F.struct("present", "pressure")
    time = F.col("changed_at")
    block = F.unix_millis(time_block(time))
    running_aggs = {"previous": (F.max, F.struct(time, state.alias("state")))}
    transitions = materialize(
        with_running_aggregates(
            _build_state_history(table, changes),
            ["sensor_id"],
            block,
            [time],
            running_aggs,
        )
        .filter(~state.eqNullSafe(F.col("previous.state")))
        .drop("previous")
    )
    intervals = with_running_aggregates(
        transitions, ["sensor_id"], -block, [time.desc()], {"valid_to": (F.min, time)}
    )
    valid_from = F.nullif(time, _start_of_time()).alias("valid_from")
    return intervals.filter("present").select(
        "sensor_id", valid_from, "valid_to", "pressure"
    )


def compute_pressure_correlation(
    readings: DataFrame, table: DataFrame, changes: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of valid readings and as-of pressure per numeric sensor id."""
    pairs = with_pressure_at(
        readings.select("sensor_id", "reading_timestamp", "reading_value"),
        "reading_timestamp",
        table,
        changes,
        default=None,
    ).filter(is_finite("pressure"))
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_PAIRS)
        & (F.min("reading_value") < F.max("reading_value"))
        & (F.min("pressure") < F.max("pressure"))
    )
    # F.corr would fail the job on a constant column when ANSI mode is on.
    stddev_product = F.stddev_pop("reading_value") * F.stddev_pop("pressure")
    correlation = F.try_divide(F.covar_pop("reading_value", "pressure"), stddev_product)
    return pairs.groupBy(sensor_number().alias("sensor_id")).agg(
        F.count("*").alias("pairs"),
        F.avg("pressure").alias("mean_pressure"),
        F.when(is_defined, correlation).alias("correlation"),
    )
