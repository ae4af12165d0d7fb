"""Job inputs: recorded telemetry read as batch tables or replayed as live topics."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from emberline.files import HadoopFileSystem
from emberline.operators.alerts import parse_alerts
from emberline.operators.messages import decode_messages, inspect_messages, rejected
from emberline.operators.readings import MEASUREMENT_COLUMNS, get_usable_readings
from emberline.schemas import ARRIVAL_COLUMNS, MESSAGE_SCHEMA, READING_FIELDS
from emberline.sinks.point_store import Quarantine
from emberline.sinks.tables import Table
from emberline.sources.pressure import ParquetPressureSource
from emberline.sources.recorded import read_table, table_path
from emberline.sources.registry import RegistryTable
from emberline.sources.topics import FolderTopic
from emberline.streaming.followers import stream_readings_to_table
from emberline.streaming.job import StreamJob
from emberline.streaming.replay import DeliverySchedule, Replay, in_halves
from emberline.workspace import new_job_folder

# Timestamp column used to split each table into replay batches.
_DELIVERY_TIMES = {
    "reading_messages": "broker_time",
    "smoke_messages": "broker_time",
    "archived_readings": "reading_timestamp",
    "pressure_changes": "changed_at",
}


class Recording:
    """Batch access to the recorded tables in `data_dir`."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.registry = RegistryTable(spark, table_path(data_dir, "writer_schemas"))
        self.pressure = ParquetPressureSource(table_path(data_dir, "sensor_pressure"))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def archive(self) -> DataFrame:
        return self.table("archived_readings")

    def usable_archive(self) -> DataFrame:
        """Return deduplicated archived readings that have a sensor id and a finite value."""
        return get_usable_readings(self.archive())

    def inspected_messages(self, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
        """Return every message in the readings topic, decoded or with its rejection reason."""
        return inspect_messages(self.table("reading_messages"), self.registry, fields)

    def topic_readings(self, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
        """Decode the readings topic, dropping undecodable messages."""
        return decode_messages(self.table("reading_messages"), self.registry, fields)

    def alerts(self) -> DataFrame:
        return parse_alerts(self.table("smoke_messages"))


class Playback(Recording):
    """Replays a recording for one run of a streaming job, with a new folder for its tables.

    Unless `schedule` is given, there are two replay batches, each with about half of the table
    named by `halving`. Undecodable messages go to the `quarantine` table in the run's folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        job: str,
        schedule: DeliverySchedule | None = None,
        halving: str = "reading_messages",
    ):
        super().__init__(spark, data_dir)
        self._folder = new_job_folder(spark, job)
        self.checkpoint = self.path("checkpoint")
        schedule = schedule or in_halves(self.table(halving), _DELIVERY_TIMES[halving])
        self.replay = Replay(spark, self.path("replay"), schedule)
        self.quarantine = Quarantine(spark, self.path("quarantine"))
        self._side_outputs: list[tuple[DataFrame, Table]] = []

    def path(self, name: str) -> str:
        """Return the path to `name` in this run's folder."""
        return f"{self._folder}/{name}"

    def topic(self, table: str) -> FolderTopic:
        """Create an empty topic that the recorded `table` will be replayed into."""
        return self.replay.topic(table, self.table(table), _DELIVERY_TIMES[table])

    def reading_stream(self, fields: Sequence[str] = READING_FIELDS) -> DataFrame:
        """Stream the decoded readings topic in arrival order."""
        return self.decoded(self.topic("reading_messages"), fields)

    def punctual_reading_stream(self, fields: Sequence[str]) -> DataFrame:
        """Stream the decoded readings topic in event-time order so that no reading is late."""
        event_time_col = "reading_timestamp"
        messages = self.inspected_messages([event_time_col]).select(
            *ARRIVAL_COLUMNS, "payload", event_time_col
        )
        topic = self.replay.topic("reading_messages", messages, event_time_col)
        return self.decoded(replace(topic, schema=MESSAGE_SCHEMA), fields)

    def alert_stream(self) -> DataFrame:
        return parse_alerts(self.topic("smoke_messages").stream(self.spark))

    def archive_stream(self) -> DataFrame:
        """Stream the id, sensor, timestamp and value of archived readings in event-time order."""
        readings = self.archive().select(*MEASUREMENT_COLUMNS)
        return self.replay.topic("archive", readings, "reading_timestamp").stream(
            self.spark
        )

    def ticks(self) -> DataFrame:
        """Return the tick stream that closes all windows when the recording ends."""
        return self.replay.ticks()

    def set_aside(self, stream_df: DataFrame, table: Table) -> None:
        """Register `stream_df` as a side output to append to `table` during the replay."""
        self._side_outputs.append((stream_df, table))

    def play(
        self, job: StreamJob, run_job: Callable[[StreamJob], None] = StreamJob.drain
    ) -> None:
        """Replay the recording, executing `job` with `run_job` for each replay batch."""
        for stream_df, table in self._side_outputs:
            job = job.also(stream_df, table.append)
        self.replay.play(lambda: run_job(job))
        self.discard_deliveries()

    def discard_deliveries(self) -> None:
        """Delete this run's staged copy of the recording once the replay is complete."""
        HadoopFileSystem(self.spark, self._folder).remove(self.path("replay"))

    def play_into_table(self, stream_df: DataFrame) -> DataFrame:
        """Append a stream to a table until the recording ends, then return the table's contents."""
        if self._side_outputs:
            table = Table(self.spark, self.path("table"), stream_df.schema)
            self.play(StreamJob.per_batch(stream_df, table.append, self.checkpoint))
            return table.read()
        self.play(StreamJob.appending(stream_df, self.path("table"), self.checkpoint))
        return self.spark.read.schema(stream_df.schema).parquet(self.path("table"))

    def play_readings_through(
        self,
        transform: Callable[[DataFrame], DataFrame],
        fields: Sequence[str],
        schema: str,
    ) -> DataFrame:
        """Like `play_into_table`, but apply `transform` to each micro-batch of readings."""
        table = Table(self.spark, self.path("table"), schema)
        topic = self.topic("reading_messages")
        self.play(
            stream_readings_to_table(
                topic, self.registry, table, self.checkpoint, fields, transform
            )
        )
        return table.read()

    def decoded(self, topic: FolderTopic, fields: Sequence[str]) -> DataFrame:
        """Stream decoded readings from `topic`, quarantining undecodable messages."""
        messages = topic.stream(self.spark)
        self.set_aside(
            rejected(inspect_messages(messages, self.registry, [])), self.quarantine
        )
        return decode_messages(messages, self.registry, fields)
