"""Tables with one row per sensor, kept up to date by streaming upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.operators.keys import get_latest_per_key
from emberline.operators.pressure import deduplicate_pressure_table
from emberline.operators.readings import filter_valid_readings
from emberline.schemas import ARRIVAL_COLUMNS, PRESSURE_CHANGE_SCHEMA
from emberline.sinks.tables import KeyedTable
from emberline.streaming.job import StreamJob


class PressureReplica(KeyedTable):
    """A replica of the pressure table, maintained from a possibly out-of-order change log.

    Deletes are kept as tombstones so that older, late-arriving changes cannot undo them.
    """

    def __init__(self, spark: SparkSession, path: str):
        version_columns = ["changed_at", "change_id"]
        super().__init__(
            spark, path, PRESSURE_CHANGE_SCHEMA, ["sensor_id"], version_columns
        )

    def start_from(self, table: DataFrame) -> None:
        """Seed the replica from the pressure table, unless it is already initialized."""
        if not self.loads():
            seed_df = deduplicate_pressure_table(table).withColumn(
                "is_deleted", F.lit(False)
            )
            self.upsert(seed_df.to(self.schema), "start")

    def merge(self, changes: DataFrame, batch_name: str | None = None) -> None:
        """Apply inserts, updates and deletes idempotently."""
        keyed_df = changes.filter(F.col("sensor_id").isNotNull())
        self.upsert(get_latest_per_key(keyed_df, self.keys, self.version), batch_name)

    def job(self, changes: DataFrame, checkpoint: str) -> StreamJob:
        """Build a job that merges a stream of changes as they arrive."""
        return StreamJob.per_batch(changes, self.merge, checkpoint)

    def present(self) -> DataFrame:
        """Return the non-deleted sensors, each with its pressure and latest change, if any."""
        active_df = self.read().filter(~F.col("is_deleted"))
        return active_df.select("sensor_id", "pressure", "change_id", "changed_at")


class SensorStatus(KeyedTable):
    """Each sensor's latest temperature, cumulative alert count and last alert time.

    Aggregation state is stored in the job's checkpoint; a batch writes only the sensors it updated.
    """

    SCHEMA = (
        "sensor_id string, temperature double, measured_at timestamp, alerts bigint, "
        "last_alert timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, ["sensor_id"])

    def job(self, readings: DataFrame, alerts: DataFrame, checkpoint: str) -> StreamJob:
        """Build a job that updates this table from decoded messages and alerts."""
        reading_struct = F.struct(
            "reading_timestamp", *ARRIVAL_COLUMNS, "reading_value"
        ).alias("reading")
        events_df = (
            filter_valid_readings(readings)
            .select("sensor_id", reading_struct)
            .unionByName(
                alerts.select("sensor_id", "alert_time"), allowMissingColumns=True
            )
        )
        status_df = events_df.groupBy("sensor_id").agg(
            F.max("reading")["reading_value"].alias("temperature"),
            F.max("reading")["reading_timestamp"].alias("measured_at"),
            F.count("alert_time").alias("alerts"),
            F.max("alert_time").alias("last_alert"),
        )
        return StreamJob.per_batch(status_df, self.upsert, checkpoint, mode="update")
