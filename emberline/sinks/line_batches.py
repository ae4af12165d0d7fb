"""Sink that sends points from the executors as gzip-compressed line protocol batches."""

import gzip
import operator
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import suppress
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.files import HadoopFileSystem
from emberline.formats.line_protocol import format_plain_decimals
from emberline.operators.points import build_line_prefix_and_suffix
from emberline.schemas import POSITION_COLUMNS
from emberline.sinks.destinations import Destination

# Flush a batch when it reaches this many points, or this long after its first point.
BATCH_POINTS = 1000
BATCH_WAIT_MS = 100

_LINE_COLUMNS = ("origin", "value", "head", "tail")


@dataclass(frozen=True)
class LineBatchSink:
    """Point sink with at-least-once delivery: a failed send fails the task, which Spark retries.

    Each batch starts with a comment line listing the `partition:offset` of each point's message.
    The store ignores it, but operators can use it to trace a line back to its source message.
    """

    destination: Destination
    batch_points: int = BATCH_POINTS
    batch_wait_ms: int = BATCH_WAIT_MS

    def write(self, points: DataFrame, name: str | None = None) -> None:
        origin = F.concat_ws(
            ":", *(column for column in POSITION_COLUMNS if column in points.columns)
        )
        line_parts = points.select(
            origin, "float_value", *build_line_prefix_and_suffix()
        ).toDF(*_LINE_COLUMNS)
        line_parts.mapInArrow(self._deliver, "sent bigint").write.format("noop").mode(
            "append"
        ).save()

    def _deliver(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        with Batcher(
            self._send, self.batch_points, self.batch_wait_ms, _chain
        ) as batcher:
            for origin, value, prefix, suffix in (
                batch.columns for batch in record_batches
            ):
                formatted_value = format_plain_decimals(value).fill_null("")
                lines = pc.binary_join_element_wise(prefix, formatted_value, suffix, "")
                batcher.add(pa.table({"origin": origin, "line": lines}))
        return iter(())

    def _send(self, batch: pa.Table) -> None:
        body = b"# %s\n%s" % (
            _join_to_bytes(batch["origin"], b" "),
            _join_to_bytes(batch["line"], b"\n"),
        )
        self.destination.send(gzip.compress(body, compresslevel=6, mtime=0))


def _chain(*tables: pa.Table) -> pa.Table:
    return pa.concat_tables(tables)


def _join_to_bytes(strings: pa.ChunkedArray, separator: bytes) -> bytes:
    list_array = pa.ListArray.from_arrays(
        [0, len(strings)], strings.combine_chunks().cast(pa.binary())
    )
    return pc.binary_join(list_array, separator)[0].as_py()


class Batcher:
    """Buffers items and passes each batch to `send` when it is full or its timeout expires."""

    def __init__(
        self,
        send: Callable[[Sequence], None],
        size: int,
        wait_ms: int,
        chain=operator.concat,
    ):
        self._send = send
        self._chain = chain
        self._size = size
        self._wait_seconds = wait_ms / 1000
        self._waiting: Sequence = []
        self._lock = threading.Lock()
        self._timer: threading.Timer | None = None

    def add(self, items: Sequence) -> None:
        """Buffer `items`, send all full batches, and start the flush timer for any remainder."""
        with self._lock:
            self._waiting = (
                self._chain(self._waiting, items) if self._waiting else items
            )
            while len(self._waiting) >= self._size:
                self._send_first()
            if self._waiting and not self._timer:
                self._timer = threading.Timer(self._wait_seconds, self._flush_on_timer)
                self._timer.start()

    def flush(self) -> None:
        """Send any buffered items."""
        with self._lock:
            if self._waiting:
                self._send_first()

    def _flush_on_timer(self) -> None:
        # Items stay buffered until sent, so the task thread retries and raises if the error persists.
        with suppress(OSError):
            self.flush()

    def _send_first(self) -> None:
        self._stop_timer()
        self._send(self._waiting[: self._size])
        self._waiting = self._waiting[self._size :]

    def _stop_timer(self) -> None:
        if self._timer:
            self._timer.cancel()
        self._timer = None

    def __enter__(self) -> "Batcher":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        with self._lock:
            self._stop_timer()
        if exc_value is None:
            self.flush()


def read_line_batches(spark: SparkSession, batch_dir: str) -> DataFrame:
    """Read all lines in `batch_dir` with their batch ID and source partition and offset."""
    paths = [batch_dir] if HadoopFileSystem(spark, batch_dir).exists(batch_dir) else []
    batches = spark.read.text(paths, wholetext=True).select(
        F.substring_index("_metadata.file_name", ".", 1).alias("batch_id"),
        F.split(F.substring_index("value", "\n", 1), " ").alias("origin"),
        F.split("value", "\n").alias("line_text"),
    )
    lines = batches.select("batch_id", F.inline(F.arrays_zip("origin", "line_text")))
    return lines.filter(F.col("origin") != "#").select(
        F.regexp_extract("line_text", r"\A[^, ]+", 0).alias("measurement"),
        F.substring_index("origin", ":", 1).try_cast("bigint").alias("topic_partition"),
        F.substring_index("origin", ":", -1).try_cast("bigint").alias("topic_offset"),
        "line_text",
        "batch_id",
    )
