"""Jobs that convert readings and alerts to points and maintain the point store."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import DAY, HOUR, utc_date
from emberline.operators import points
from emberline.operators.point_writes import (
    FIELD_KEY_COLUMNS,
    SERIES_KEY_COLUMNS,
    roll_up_tier,
    downsample,
    explode_fields,
    render_lines,
    get_stored_temperatures,
)
from emberline.operators.pressure import with_pressure
from emberline.operators.quality import compute_expected_temperatures
from emberline.operators.spooled_lines import (
    parse_lines,
    explode_parsed_fields,
    get_rejected_lines,
)
from emberline.plans.inputs import Playback, Recording
from emberline.sinks.destinations import open_destination
from emberline.sinks.divided import PartitionedTable
from emberline.sinks.line_batches import LineBatchSink, read_line_batches
from emberline.sinks.maintenance import (
    backfill_temperatures,
    compact_days,
    expire_points,
)
from emberline.sinks.point_store import PointStore
from emberline.sinks.tables import save_table
from emberline.streaming.archive import HourlyRollup
from emberline.streaming.job import cached
from emberline.workspace import materialize, new_job_folder

BACKFILL_START = datetime(2025, 3, 4, tzinfo=UTC)
BACKFILL_END = datetime(2025, 3, 7, tzinfo=UTC)
RETENTION_CUTOFF = datetime(2025, 3, 5, 12, tzinfo=UTC)
COMPACTION_CUTOFF_DAY = date(2025, 3, 7)


def temperature_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each archived reading with a finite value to a temperature point."""
    return points.to_temperature_points(Recording(spark, data_dir).archive())


def smoke_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each recorded smoke alert to a point."""
    return points.to_smoke_points(Recording(spark, data_dir).alerts())


def pressure_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the recorded readings topic, look up each sensor's pressure and convert to points."""
    recording = Recording(spark, data_dir)
    enriched = with_pressure(
        recording.topic_readings(["sensor_id"]), recording.table("sensor_pressure")
    )
    return points.to_pressure_points(enriched)


def write_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repopulate a store from the archive by writing each expected temperature as line protocol.

    Returns all lines written to the destination folder.
    """
    expected = compute_expected_temperatures(Recording(spark, data_dir).archive())
    destination = open_destination(spark, new_job_folder(spark, "write_points"))
    LineBatchSink(destination).write(points.to_temperature_points(expected))
    return read_line_batches(spark, destination.folder).select("line_text")


def points_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize points with arbitrary tags and fields to line protocol.

    Tags and fields are sorted by key. Unsupported values, such as empty tags and NaN, are dropped,
    as are writes with no remaining fields.
    """
    return render_lines(Recording(spark, data_dir).table("point_writes"))


def upsert_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a write log into a store, keeping the latest value per point and field.

    The log is applied in two order-independent loads. A later write overwrites only the fields it
    contains.
    """
    return _load_store(spark, data_dir, "upsert_points").read().drop("point_date")


def compact_store(
    spark: SparkSession, data_dir: str, before: date = COMPACTION_CUTOFF_DAY
) -> DataFrame:
    """Compact date partitions earlier than `before`, removing overwritten and duplicate values.

    Compaction runs separately from ingestion. Query results are unchanged, and compacted partitions
    are read without a shuffle. Returns entry counts per measurement and day, before and after.
    """
    store = _load_store(spark, data_dir, "compact_store")
    keys = ["measurement", "point_date"]
    counts_before = materialize(
        store.stored().groupBy(*keys).agg(F.count("*").alias("entries_before"))
    )
    compact_days(store, before)
    grouped_after = store.stored().groupBy(*keys)
    count_exprs = F.count("*").alias("entries_after"), F.count_distinct(
        "write_id"
    ).alias("writes_after")
    return counts_before.join(grouped_after.agg(*count_exprs), keys)


def import_spooled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import points from line protocol spooled by gateways, quarantining malformed lines.

    Each line is accepted or rejected as a whole. Returns one row per valid line and field.
    """
    folder = new_job_folder(spark, "import_spooled_lines")
    with cached(
        parse_lines(Recording(spark, data_dir).table("spooled_lines"))
    ) as parsed:
        save_table(get_rejected_lines(parsed), f"{folder}/quarantine")
        return save_table(explode_parsed_fields(parsed), f"{folder}/points")


def temperature_backfill(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill a time range of archived readings into a partially populated store.

    The store is seeded from the recorded writes. Returns all points after the backfill, each with
    an `outcome`: inserted, updated, unchanged, or untouched if the backfill did not cover it.
    """
    recording = Recording(spark, data_dir)
    store = PointStore(spark, new_job_folder(spark, "temperature_backfill"))
    store.write(
        points.to_temperature_points(
            get_stored_temperatures(recording.table("point_writes"))
        )
    )
    outcomes = backfill_temperatures(store, recording.archive(), start, end)
    return (
        store.points()
        .join(outcomes, ["sensor", "point_time"], "left")
        .select(
            "sensor", "point_time", F.col("float_value").alias("temperature"), "outcome"
        )
        .fillna({"outcome": "untouched"})
    )


def downsample_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series into hourly and daily tables for long-range dashboards.

    A series is keyed by measurement, tag set and field. Overwritten values are excluded, and daily
    means weight each point equally rather than each hour.
    """
    writes = Recording(spark, data_dir).table("point_writes")
    folder = new_job_folder(spark, "downsample_points")
    hourly = save_table(downsample(writes, HOUR), f"{folder}/hour")
    daily = save_table(roll_up_tier(hourly, DAY), f"{folder}/day")
    rollup_columns = hourly.columns[len(SERIES_KEY_COLUMNS) :]
    return hourly.select(
        *SERIES_KEY_COLUMNS, F.lit("hour").alias("tier"), *rollup_columns
    ).union(daily.select(*SERIES_KEY_COLUMNS, F.lit("day"), *rollup_columns))


def apply_retention(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Expire writes before `cutoff` from a point table and count expired and retained writes.

    Returns one row per measurement and day in the original table.
    """
    writes = (
        Recording(spark, data_dir).table("point_writes").dropDuplicates(["write_id"])
    )
    dated_writes = writes.withColumn("point_date", utc_date("point_time"))
    folder = new_job_folder(spark, "apply_retention")
    table = PartitionedTable(spark, folder, dated_writes.schema, "point_date")
    table.append(dated_writes.hint("rebalance", "point_date"))

    keys = ["measurement", "point_date"]
    counts_before = materialize(
        table.read().groupBy(*keys).agg(F.count("*").alias("writes"))
    )
    expire_points(table, cutoff)
    counts_after = table.read().groupBy(*keys)
    counts_after = counts_after.agg(
        F.count("*").alias("kept"), F.min("point_time").alias("oldest_kept")
    )
    retained_count = F.zeroifnull("kept")
    return counts_before.join(counts_after, keys, "left").select(
        *keys,
        (F.col("writes") - retained_count).alias("expired"),
        retained_count.alias("kept"),
        "oldest_kept",
    )


def refresh_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly temperature aggregates from the stream, including late data.

    The rollup is seeded from the archive and deduplicated by reading ID. `streamed` counts each
    hour's readings that came only from the topic.
    """
    playback = Playback(spark, data_dir, "refresh_hourly_rollup")
    rollup = HourlyRollup(
        playback.path("rollup"), playback.path("state"), playback.archive()
    )
    rollup.build()
    playback.play(rollup.job(playback.topic("reading_messages"), playback.registry))
    return rollup.read().drop("total")


def _load_store(spark: SparkSession, data_dir: str, job_name: str) -> PartitionedTable:
    """Create a store with one entry per recorded write and field, appended in two loads."""
    writes = Recording(spark, data_dir).table("point_writes")
    fields = explode_fields(writes).withColumn("point_date", utc_date("point_time"))
    folder = new_job_folder(spark, job_name)
    store = PartitionedTable(
        spark, folder, fields.schema, "point_date", FIELD_KEY_COLUMNS, ["write_id"]
    )
    median_write_id = writes.agg(F.percentile_approx("write_id", 0.5, 100)).first()[0]
    store.append(fields.filter(F.col("write_id") < median_write_id))
    store.append(fields.filter(F.col("write_id") >= median_write_id))
    return store
