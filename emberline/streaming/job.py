"""Runs a streaming query from its checkpoint and restarts it on failure."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from threading import Event
from typing import NamedTuple, Protocol

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from emberline.files import HadoopFileSystem
from emberline.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    SMALL_SPLIT_SETTINGS,
    is_local,
    session_settings,
)

logger = logging.getLogger(__name__)

# Checkpoint every five seconds; restart a failed job up to three times, 100 ms apart.
CHECKPOINT_SECONDS = 5
MAX_RESTARTS = 3
RESTART_DELAY_SECONDS = 0.1

_POLL_SECONDS = 1

# Each of the settings below applies only while a job runs, and only if the user has not set it.
STREAM_SETTINGS = {
    **PARQUET_TIMESTAMP_SETTINGS,
    **SMALL_SPLIT_SETTINGS,
    # Pre-aggregate sessions locally to avoid shuffling all of a sensor's rows to one task.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Avoid spawning new Python workers and recompiling all generated code on every query start.
    "spark.sql.artifact.isolation.enabled": "false",
}
# RocksDB can spill to disk; the state for a large sensor fleet does not fit in the executor heaps.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint file manager spawns several processes per file written.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}
_UNCOMPRESSED_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}

# Receives a micro-batch and a batch name that is stable across retries.
BatchHandler = Callable[[DataFrame, str], None]


class Output(NamedTuple):
    """Streams whose micro-batches are passed to a single handler, along with the batch name."""

    streams: Sequence[DataFrame]
    handle: Callable[[list[DataFrame], str], None]

    @classmethod
    def single(cls, df: DataFrame, handler: BatchHandler) -> "Output":
        return cls([df], lambda batch_dfs, batch_name: handler(*batch_dfs, batch_name))


def parse_batch_id(batch_name: str) -> int:
    """Extract the checkpoint's batch ID from a batch name."""
    return int(batch_name.rpartition("-")[2])


class Observer(Protocol):
    """Receives progress and failure callbacks on the thread that runs the job."""

    def on_progress(self, query: StreamingQuery) -> None:
        """Called periodically while the query runs, and once after it terminates."""

    def on_failure(self, error: StreamingQueryException, will_restart: bool) -> None:
        """Called when the query has failed."""


@dataclass
class StreamJob:
    """A restartable streaming query that resumes from its checkpoint on each run."""

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    checkpoint_seconds: float = CHECKPOINT_SECONDS
    max_restarts: int = MAX_RESTARTS
    restart_delay_seconds: float = RESTART_DELAY_SECONDS
    observer: Observer | None = None
    outputs: Sequence[Output] = ()
    mode: str = "append"

    @classmethod
    def appending(cls, df: DataFrame, path: str, checkpoint: str) -> "StreamJob":
        """Build a job that appends each row exactly once to the Parquet directory `path`."""
        writer = df.writeStream.format("parquet").option("path", path)
        return cls(df.sparkSession, writer, checkpoint)

    @classmethod
    def per_batch(
        cls, df: DataFrame, handler: BatchHandler, checkpoint: str, mode: str = "append"
    ) -> "StreamJob":
        """Build a job that calls `handler` on each batch, replaying any interrupted batch."""
        return cls.of([Output.single(df, handler)], checkpoint, mode)

    @classmethod
    def of(
        cls, outputs: Sequence[Output], checkpoint: str, mode: str = "append"
    ) -> "StreamJob":
        """Like `per_batch`, but for multiple outputs that advance together under one checkpoint."""
        streams = [stream for output in outputs for stream in output.streams]
        spark = streams[0].sparkSession

        def dispatch_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is tied to the checkpoint, so a new checkpoint produces new batch names.
            batch_name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
            with _demultiplex_batch(batch_df, len(streams)) as stream_batches:
                for output in outputs:
                    output.handle(
                        [next(stream_batches) for _ in output.streams], batch_name
                    )

        writer = (
            _multiplex_streams(streams)
            .writeStream.outputMode(mode)
            .foreachBatch(dispatch_batch)
        )
        return cls(spark, writer, checkpoint, outputs=outputs, mode=mode)

    def also(self, df: DataFrame, handler: BatchHandler) -> "StreamJob":
        """Return a copy of this job with a side output, such as rejected messages."""
        if not self.outputs:
            raise ValueError(
                "only a job that hands out its batches can have a side output"
            )

        def handle_if_nonempty(batch_df: DataFrame, batch_name: str) -> None:
            if not batch_df.isEmpty():
                handler(batch_df, batch_name)

        combined_job = self.of(
            [*self.outputs, Output.single(df, handle_if_nonempty)],
            self.checkpoint,
            self.mode,
        )
        return replace(self, writer=combined_job.writer, outputs=combined_job.outputs)

    def run(self, stop: Event | None = None) -> None:
        """Process and checkpoint one batch per trigger interval until `stop` is set."""
        self._supervise(self._timed_writer(), partial(self._follow, stop=stop))

    def run_until_idle(self) -> None:
        """Like `run`, but stop after the first trigger interval with no new data."""
        self._supervise(self._timed_writer(), StreamingQuery.processAllAvailable)

    def drain(self) -> None:
        """Process all currently available data with no pause between batches, then stop."""
        self._supervise(self.writer.trigger(availableNow=True), self._follow)

    def _timed_writer(self) -> DataStreamWriter:
        return self.writer.trigger(processingTime=f"{self.checkpoint_seconds} seconds")

    def _supervise(
        self, writer: DataStreamWriter, await_query: Callable[[StreamingQuery], None]
    ) -> None:
        for restarts in range(self.max_restarts + 1):
            try:
                self._attempt(writer, await_query)
                return
            except StreamingQueryException as error:
                if self.observer:
                    self.observer.on_failure(error, restarts < self.max_restarts)
                if restarts == self.max_restarts:
                    raise
                logger.warning(
                    "query failed; restart %d of %d", restarts + 1, self.max_restarts
                )
                time.sleep(self.restart_delay_seconds)

    def _attempt(
        self, writer: DataStreamWriter, await_query: Callable[[StreamingQuery], None]
    ) -> None:
        with session_settings(self.spark, self._settings()):
            query = writer.start(checkpointLocation=self.checkpoint)
            try:
                await_query(query)
            finally:
                query.stop()
                self._report(query)

    def _follow(self, query: StreamingQuery, stop: Event | None = None) -> None:
        while not query.awaitTermination(_POLL_SECONDS) and not (
            stop and stop.is_set()
        ):
            self._report(query)

    def _report(self, query: StreamingQuery) -> None:
        if self.observer:
            self.observer.on_progress(query)

    def _settings(self) -> dict[str, str]:
        settings = dict(STREAM_SETTINGS)
        if HadoopFileSystem(self.spark, self.checkpoint).scheme == "file":
            settings |= LOCAL_DISK_SETTINGS
        if not is_local(self.spark):
            return settings | CLUSTER_SETTINGS
        cores = self.spark.sparkContext.defaultParallelism
        return settings | {"spark.sql.shuffle.partitions": str(cores)}


def _multiplex_streams(streams: list[DataFrame]) -> DataFrame:
    """Union multiple streams as one struct column each, since a query has only one output."""
    if len(streams) == 1:
        return streams[0]
    struct_dfs = (
        df.select(F.struct("*").alias(f"_{i}")) for i, df in enumerate(streams)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


@contextmanager
def _demultiplex_batch(
    batch_df: DataFrame, num_streams: int
) -> Iterator[Iterator[DataFrame]]:
    if num_streams == 1:
        yield iter([batch_df])
        return
    with cached(batch_df) as df:
        # Counting consumes every row, which Spark requires to commit the query's state.
        # It also lets the optimizer prune all work for streams that are empty in this batch.
        row_counts = zip(df.columns, df.agg(*map(F.count, df.columns)).first())
        yield (
            df.filter(F.isnotnull(column) & (count > 0)).select(f"{column}.*")
            for column, count in row_counts
        )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for reuse within a `with` block and unpersist it on exit."""
    # Compression costs more time than it saves for such a short-lived cache.
    with session_settings(df.sparkSession, _UNCOMPRESSED_CACHE_SETTINGS):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()
