"""Topics as streams of (topic_partition, topic_offset, broker_time, payload)."""

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.listener import SourceProgress

from emberline.files import HadoopFileSystem
from emberline.schemas import MESSAGE_SCHEMA

# Initial read position: "earliest", "latest", or a mapping of each partition to its last consumed
# offset, after which reading resumes. A partition mapped to None is read from the beginning.
StartingOffsets = str | Mapping[int, int | None]


class Topic(Protocol):
    """Interface for consuming and publishing a stream of messages."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return the messages as a streaming DataFrame."""

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        """Return the consumer lag in messages, given a stream's `progress` and `consumed` count."""

    def offsets_to_skip(self, spark: SparkSession) -> dict[int, int | None]:
        """Return the last offset per partition that `stream` emits before the configured start."""

    def publish(self, messages: DataFrame, name: str) -> None:
        """Publish the `payload` of each row in a micro-batch to this topic."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of atomically written Parquet message files.

    At most one of the two rate limits may be set. They throttle reads without dropping messages.
    """

    path: str
    schema: str = MESSAGE_SCHEMA
    max_files_per_batch: int | None = None
    max_bytes_per_batch: int | None = None
    start: StartingOffsets = "earliest"
    _sizes: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def stream(self, spark: SparkSession) -> DataFrame:
        # By default Spark ignores files that are a week older than the newest one it has seen.
        reader = spark.readStream.schema(self.schema).option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        return reader.parquet(self.path, recursiveFileLookup=True)

    def contents(self, spark: SparkSession) -> DataFrame:
        """Return all messages received so far as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        # Count each file only once, caching the total for a group of new files under the first one.
        if new_files := sorted(
            set(self.contents(spark).inputFiles()) - self._sizes.keys()
        ):
            message_count = (
                spark.read.schema(self.schema).parquet(*map(unquote, new_files)).count()
            )
            self._sizes.update(
                dict.fromkeys(new_files, 0) | {new_files[0]: message_count}
            )
        return sum(self._sizes.values()) - consumed

    def offsets_to_skip(self, spark: SparkSession) -> dict[int, int | None]:
        if self.start == "latest":
            return get_last_offsets(self.contents(spark))
        return {} if self.start == "earliest" else dict(self.start)

    def publish(self, messages: DataFrame, name: str) -> None:
        """Publish exactly once. With no broker, messages get no partition, offset or timestamp."""
        fs = HadoopFileSystem(messages.sparkSession, self.path)
        staging_dir = f"{self.path}/_{uuid.uuid4().hex}"
        if not fs.exists(f"{self.path}/{name}"):
            messages.select("payload").write.parquet(staging_dir)
            fs.publish(staging_dir, f"{self.path}/{name}")


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    `start` applies only to the first run; later runs resume from the checkpoint. As a mapping, it
    must list every partition. Pass Kafka client settings and credentials in `client_settings`.
    """

    servers: str
    name: str
    start: StartingOffsets = "latest"
    max_messages_per_batch: int | None = None
    max_messages_per_task: int = 1_000_000
    client_settings: Mapping[str, str] = field(default_factory=dict, repr=False)

    def options(self) -> dict[str, str]:
        options = {
            **self._connection(),
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(),
            # Split a high-volume partition across multiple tasks to reduce skew.
            "maxRecordsPerPartition": str(self.max_messages_per_task),
        }
        if self.max_messages_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.max_messages_per_batch)
        return options

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.options()).load()
        )

    def backlog(
        self, spark: SparkSession, progress: SourceProgress, consumed: int
    ) -> int:
        latest_offsets = json.loads(progress.latestOffset)[self.name]
        end_offsets = json.loads(progress.endOffset)[self.name]
        return sum(
            offset - end_offsets.get(partition, 0)
            for partition, offset in latest_offsets.items()
        )

    def offsets_to_skip(self, spark: SparkSession) -> dict[int, int | None]:
        return {}

    def publish(self, messages: DataFrame, name: str) -> None:
        """Publish at least once, the strongest guarantee that Spark's Kafka sink provides."""
        values = messages.select(F.col("payload").alias("value"))
        values.write.format("kafka").options(
            **self._connection(), topic=self.name
        ).save()

    def _starting_offsets(self) -> str:
        if isinstance(self.start, str):
            return self.start
        # Kafka expects the first offset to read, where -2 means earliest.
        next_offsets = {
            partition: -2 if offset is None else offset + 1
            for partition, offset in self.start.items()
        }
        return json.dumps({self.name: next_offsets})

    def _connection(self) -> dict[str, str]:
        settings = {"bootstrap.servers": self.servers, **self.client_settings}
        return {f"kafka.{key}": value for key, value in settings.items()}


def get_last_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the maximum offset per partition. Collects only one row per partition to the driver."""
    return dict(messages.groupBy("topic_partition").max("topic_offset").collect())


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").alias("payload"),
    )
