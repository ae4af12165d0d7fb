"""Data quality, lookup coverage and store reconciliation checks for archived readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import utc_date
from emberline.functions.values import is_finite, sensor_number
from emberline.operators.pressure import deduplicate_pressure_table
from emberline.operators.readings import (
    MEASUREMENT_COLUMNS,
    deduplicate_by_timestamp,
    filter_valid_readings,
)


def compute_daily_quality(readings: DataFrame) -> DataFrame:
    """Summarize duplicates, invalid values and timestamp collisions per sensor and day."""
    value = F.col("reading_value")
    finite_value = F.when(is_finite(value), value)
    counts = {
        "received": F.sum("count"),
        "readings": F.count("*"),
        "null_values": F.count_if(value.isNull()),
        "non_finite": F.count_if(~is_finite(value)),
        "missing_guids": F.count_if("lacks_guid"),
        "overwritten": F.greatest(F.count(finite_value) - 1, F.lit(0)),
    }
    return (
        readings.groupBy(
            *MEASUREMENT_COLUMNS, F.col("reading_guid").isNull().alias("lacks_guid")
        )
        .count()
        .groupBy("sensor_id", "reading_timestamp")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
        .groupBy("sensor_id", utc_date("reading_timestamp").alias("reading_date"))
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
    )


def compute_lookup_coverage(
    readings: DataFrame, pressure_table: DataFrame
) -> DataFrame:
    """Report whether each sensor id's pressure lookup succeeds, is ambiguous or uses a default."""
    sensors = (
        readings.groupBy("sensor_id")
        .agg(F.count_distinct("reading_id").alias("readings"))
        .withColumn("sensor_number", sensor_number())
    )
    lookup = deduplicate_pressure_table(pressure_table).withColumnRenamed(
        "sensor_id", "sensor_number"
    )
    match_count = F.zeroifnull("source_rows")
    outcome = (
        F.when(F.col("sensor_number").isNull(), "not_numeric")
        .when(match_count == 0, "no_row")
        .when(F.col("pressure").isNull(), "null_pressure")
        .when(match_count > 1, "ambiguous")
        .otherwise("found")
    )
    return sensors.join(lookup, "sensor_number", "left").select(
        "sensor_id",
        "sensor_number",
        match_count.alias("matches"),
        "readings",
        outcome.alias("outcome"),
    )


def find_noncanonical_ids(readings: DataFrame) -> DataFrame:
    """Find numeric sensor ids that are not in canonical form, such as "007" or "+7".

    The lookup treats these as the same sensor, but the store keeps a separate series for each.
    """
    numeric_id = sensor_number()
    return (
        readings.filter(F.col("sensor_id") != numeric_id.cast("string"))
        .groupBy("sensor_id", numeric_id.alias("sensor_number"))
        .agg(
            F.count_distinct("reading_id").alias("readings"),
            F.min("reading_timestamp").alias("first_reading"),
            F.max("reading_timestamp").alias("last_reading"),
        )
    )


def compute_expected_temperatures(readings: DataFrame) -> DataFrame:
    """Return the temperature expected in the store for each non-empty sensor id and timestamp."""
    return deduplicate_by_timestamp(
        filter_valid_readings(readings).filter(F.col("sensor_id") != "")
    )


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count matching, differing, missing and unexpected points per sensor and day."""
    expected_value = F.col("wanted")
    stored_value = F.col("held")
    joined = expected.withColumnRenamed("reading_value", "wanted").join(
        stored.withColumnRenamed("reading_value", "held"),
        ["sensor_id", "reading_timestamp"],
        "full",
    )
    return joined.groupBy(
        F.col("sensor_id").alias("sensor"),
        utc_date("reading_timestamp").alias("point_date"),
    ).agg(
        F.count_if(expected_value == stored_value).alias("matching"),
        F.count_if(expected_value != stored_value).alias("differing"),
        F.count_if(stored_value.isNull()).alias("missing"),
        F.count_if(expected_value.isNull()).alias("unexpected"),
    )
