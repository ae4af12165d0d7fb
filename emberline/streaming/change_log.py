"""Change log for the pressure table, with snapshots to bound point-in-time lookup scans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import utc_date
from emberline.operators.keys import get_latest_per_key
from emberline.schemas import PRESSURE_CHANGE_SCHEMA
from emberline.sinks.divided import PartitionedTable


class ChangeLog:
    """Changes partitioned by day, with start-of-day snapshots created on demand.

    A snapshot holds each sensor's latest change before that day. Late-arriving changes are also
    appended to any existing snapshots for later days.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        schema = f"{PRESSURE_CHANGE_SCHEMA}, day date"
        self._changes = PartitionedTable(spark, f"{base_dir}/changes", schema, "day")
        self._snapshots = PartitionedTable(
            spark, f"{base_dir}/snapshots", schema, "day"
        )

    def record(self, changes: DataFrame, batch_name: str) -> None:
        """Append a batch of changes idempotently."""
        dated_df = changes.withColumn("day", utc_date("changed_at"))
        self._changes.append(dated_df, batch_name)
        if snapshot_days := self._snapshots.parts():
            later_days = F.filter(
                F.lit(snapshot_days).cast("array<date>"), lambda day: day > F.col("day")
            )
            self._snapshots.append(
                dated_df.withColumn("day", F.explode(later_days)), batch_name
            )

    def in_force(self, start_date: date, end_date: date) -> DataFrame:
        """Return the changes needed for point-in-time lookups within the inclusive date range."""
        start_day = start_date.isoformat()
        snapshot_day = max(
            (day for day in self._snapshots.parts() if day <= start_day), default=""
        )
        if snapshot_day != start_day:
            prior_df = self._since(snapshot_day, start_day).filter(
                utc_date("changed_at") < start_date
            )
            latest_df = get_latest_per_key(
                prior_df, ["sensor_id"], ["changed_at", "change_id"]
            )
            self._snapshots.append(latest_df.withColumn("day", F.lit(start_date)))
        self._changes.merge_small_loads([end_date])
        return self._since(start_day, end_date.isoformat()).drop("day")

    def _since(self, snapshot_day: str, end_day: str) -> DataFrame:
        days = [day for day in self._changes.parts() if snapshot_day <= day <= end_day]
        return self._snapshots.read(parts=[snapshot_day]).union(
            self._changes.read(parts=days)
        )
