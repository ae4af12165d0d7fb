"""Topic audits: late data, schema usage, volume, and gaps in offsets and reading ids."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberline.functions.time import (
    HOUR,
    SECOND,
    bucket_start,
    floor_to,
    millis_between,
)
from emberline.operators.sequences import with_running_aggregates
from emberline.schemas import POSITION_COLUMNS

# Topic partitions are processed in blocks of 2**16 offsets, regardless of their size.
_OFFSET_BLOCK_BITS = 16
# Bit widths of the nested id blocks; no block has more than 2**22 children.
_ID_BLOCK_BITS = (20, 42, 64)
# Readings in the same block of 2**10 consecutive ids are treated as neighbours.
_NEIGHBOUR_BITS = 10


def _offset_block() -> Column:
    return F.shiftright("topic_offset", _OFFSET_BLOCK_BITS)


def _with_max_event_time(readings: DataFrame) -> DataFrame:
    """Add `high_ms`, the maximum event time at earlier offsets in the same topic partition."""
    aggregations = {"high_ms": (F.max, F.unix_millis("reading_timestamp"))}
    return with_running_aggregates(
        readings, ["topic_partition"], _offset_block(), ["topic_offset"], aggregations
    )


def _window_end_ms(window_ms: int) -> Column:
    return floor_to(F.unix_millis("reading_timestamp"), window_ms) + window_ms


def find_late_readings(readings: DataFrame, delay_ms: int, window_ms: int) -> DataFrame:
    """Return decoded messages that arrived behind their partition's watermark, with `late_ms`."""
    watermark = F.col("high_ms") - delay_ms
    return (
        _with_max_event_time(readings)
        .select(
            *POSITION_COLUMNS,
            "sensor_id",
            "reading_timestamp",
            (watermark - F.unix_millis("reading_timestamp")).alias("late_ms"),
            (_window_end_ms(window_ms) <= watermark).alias("window_closed"),
        )
        .filter(F.col("late_ms") > 0)
    )


def count_late_drops(
    readings: DataFrame, window_seconds: Sequence[int], delay_seconds: Sequence[int]
) -> DataFrame:
    """Count the decoded messages each combination of window size and watermark delay would drop."""

    def build_drop_counts(window: int, delay: int) -> Column:
        is_dropped = (
            F.col("high_ms") - _window_end_ms(window * SECOND) >= delay * SECOND
        )
        return F.struct(
            F.lit(window).alias("window_seconds"),
            F.lit(delay).alias("delay_seconds"),
            F.count("*").alias("readings"),
            F.count_if(is_dropped).alias("lost"),
        )

    drop_counts = F.array(
        *(build_drop_counts(*pair) for pair in product(window_seconds, delay_seconds))
    )
    return (
        _with_max_event_time(readings)
        .agg(drop_counts.alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("lost_share", F.try_divide("lost", "readings"))
    )


def detect_clock_skew(
    readings: DataFrame, reference_time: str, max_lead_ms: int, max_lag_ms: int
) -> DataFrame:
    """Find sensors with timestamps too far ahead of or behind the `reference_time` column.

    A single future-dated reading can advance the watermark so far that all others count as late.
    """
    lead_ms = millis_between(reference_time, "reading_timestamp")
    return (
        readings.groupBy("sensor_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if(lead_ms > max_lead_ms).alias("ahead"),
            F.count_if(lead_ms < -max_lag_ms).alias("behind"),
            F.min(lead_ms).alias("least_lead_ms"),
            F.max(lead_ms).alias("greatest_lead_ms"),
        )
        .filter(F.col("ahead") + F.col("behind") > 0)
    )


def with_neighbours_time(readings: DataFrame) -> DataFrame:
    """Deduplicate readings and add `neighbours_time`, the median timestamp of their id block.

    Ids are assigned in arrival order, so this is a proxy for the arrival time that archives lack.
    """
    id_block_window = Window.partitionBy(F.shiftright("reading_id", _NEIGHBOUR_BITS))
    median_ms = F.floor(
        F.percentile(F.unix_millis("reading_timestamp"), 0.5).over(id_block_window)
    )
    deduplicated = readings.select(
        "reading_id", "sensor_id", "reading_timestamp"
    ).distinct()
    return deduplicated.withColumn("neighbours_time", F.timestamp_millis(median_ms))


def summarize_schema_usage(
    inspected_messages: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count messages and sensors per schema id, including unregistered and unused ids."""
    is_decodable = F.col("reason").isNull()
    usage = (
        inspected_messages.filter(F.col("schema_id").isNotNull())
        .groupBy("schema_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(is_decodable).alias("decodable"),
            F.count_distinct(F.when(is_decodable, F.col("sensor_id"))).alias("sensors"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )
    counts = [
        F.zeroifnull(name).alias(name) for name in ("messages", "decodable", "sensors")
    ]
    return registry.join(usage, "schema_id", "full").select(
        "schema_id", "subject_name", *counts, "first_seen", "last_seen"
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Compute hourly volume and skipped offsets per partition. Requires a `topic` column."""
    partition_keys = ["topic", "topic_partition"]
    offset = F.col("topic_offset")
    payload_sizes = messages.select(
        *partition_keys,
        offset,
        bucket_start("broker_time", HOUR).alias("hour_start"),
        F.length("payload").alias("size"),
    )
    return (
        with_running_aggregates(
            payload_sizes,
            partition_keys,
            _offset_block(),
            [offset],
            {"previous": (F.max, offset)},
        )
        .groupBy(*partition_keys, "hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("size").isNull()).alias("null_payloads"),
            F.zeroifnull(F.sum("size")).alias("payload_bytes"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.zeroifnull(F.sum(offset - F.col("previous") - 1)).alias(
                "skipped_offsets"
            ),
        )
    )


def find_missing_id_ranges(readings: DataFrame) -> DataFrame:
    """Find ranges of missing ids between the minimum and maximum `reading_id`.

    Ids are packed into 64-bit bitmaps before the first shuffle. Gaps are then found between
    adjacent runs within a block, and between whole blocks at the next level.
    """
    reading_id = F.col("reading_id")
    bits = F.col("bits")
    bitmaps = readings.groupBy(floor_to(reading_id, 64).alias("base")).agg(
        F.expr("bit_or(shiftleft(1L, int(reading_id & 63)))").alias("bits")
    )

    def get_boundary_ids(neighbour_mask: Column) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_mask))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda bit: F.getbit(boundary_bits, bit) == 1,
        )
        return F.transform(positions, lambda bit: F.col("base") + bit)

    runs = bitmaps.select(
        get_boundary_ids(F.shiftleft(bits, 1)).alias("low"),
        get_boundary_ids(F.shiftrightunsigned(bits, 1)).alias("high"),
    ).select(F.inline(F.arrays_zip("low", "high")))

    gaps = []
    for block_bits in _ID_BLOCK_BITS:
        block = F.shiftright("low", block_bits) if block_bits < 64 else F.col("low") * 0
        runs = runs.withColumn("block", block)
        previous_end = F.lag("high").over(Window.partitionBy("block").orderBy("low"))
        gaps.append(
            runs.select(previous_end.alias("below"), F.col("low").alias("above"))
        )
        runs = runs.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )

    previous_end = F.col("below")
    next_start = F.col("above")
    return (
        reduce(DataFrame.union, gaps)
        .filter(previous_end + 1 < next_start)
        .select(
            (previous_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - previous_end - 1).alias("missing_ids"),
        )
    )
