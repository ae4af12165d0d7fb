"""Records progress metrics for a streaming job and warns when it falls behind."""

import logging
import re
from collections.abc import Mapping
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from emberline.sinks.tables import Table
from emberline.sources.topics import Topic
from emberline.streaming.job import CHECKPOINT_SECONDS

logger = logging.getLogger(__name__)

# Matches generic JDBC and PostgreSQL-specific query timeout errors.
_LOOKUP_TIMEOUT = re.compile(r"SQLTimeoutException|canceling statement due to")
_NO_WATERMARK = "1970-01-01T00:00:00.000Z"


class ProgressMonitor:
    """An observer that appends one row per completed batch and topic to the table at `path`.

    Failures are logged immediately, as rows with the error text in `failure` and a null `batch_id`.
    `topics` must be in the order the job reads them. `consumed`, `restarts` and `lookup_timeouts`
    are running totals, which a new monitor on the same table resumes. A job is behind if a batch
    takes longer than `max_batch_ms` or leaves a backlog of more than `max_backlog` messages.
    """

    SCHEMA = (
        "batch_id bigint, topic string, started_at timestamp, duration_ms bigint, messages bigint, "
        "messages_per_second double, consumed bigint, backlog bigint, watermark timestamp, "
        "restarts bigint, lookup_timeouts bigint, is_behind boolean, failure string"
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        topics: Mapping[str, Topic],
        max_backlog: int = 100_000,
        max_batch_ms: int = CHECKPOINT_SECONDS * 1000,
    ):
        self.table = Table(spark, path, self.SCHEMA)
        self._spark = spark
        self._topics = topics
        self._max_backlog = max_backlog
        self._max_batch_ms = max_batch_ms
        self._last_batch = -1
        self._restarts = self._lookup_timeouts = 0
        self._consumed = dict.fromkeys(topics, 0)
        if self.table.loads():
            self._resume()

    def on_failure(self, error: StreamingQueryException, will_restart: bool) -> None:
        self._restarts += will_restart
        self._lookup_timeouts += bool(_LOOKUP_TIMEOUT.search(str(error)))
        failure_record = {
            "started_at": datetime.now(UTC).replace(microsecond=0),
            "messages": 0,
            "restarts": self._restarts,
            "lookup_timeouts": self._lookup_timeouts,
            "is_behind": True,
            "failure": str(error),
        }
        self._log(
            [
                failure_record | {"topic": name, "consumed": count}
                for name, count in self._consumed.items()
            ]
        )

    def on_progress(self, query: StreamingQuery) -> None:
        records = []
        for progress in query.recentProgress:
            if (
                progress.batchId > self._last_batch
                and "addBatch" in progress.durationMs
            ):
                records += self._records(progress)
                self._last_batch = progress.batchId
        if records:
            self._log(records)

    def _log(self, records: list[dict]) -> None:
        arrow_table = pa.Table.from_pylist(records, to_arrow_schema(self.table.schema))
        self.table.append(self._spark.createDataFrame(arrow_table).coalesce(1))

    def _records(self, progress: StreamingQueryProgress) -> list[dict]:
        watermark = progress.eventTime.get("watermark", _NO_WATERMARK)
        batch_metrics = {
            "batch_id": progress.batchId,
            "started_at": datetime.fromisoformat(progress.timestamp),
            "duration_ms": progress.batchDuration,
            "watermark": (
                None
                if watermark == _NO_WATERMARK
                else datetime.fromisoformat(watermark)
            ),
            "restarts": self._restarts,
            "lookup_timeouts": self._lookup_timeouts,
        }
        records = []
        for (name, topic), source in zip(
            self._topics.items(), progress.sources, strict=True
        ):
            self._consumed[name] += source.numInputRows
            backlog = topic.backlog(self._spark, source, self._consumed[name])
            is_behind = (
                backlog > self._max_backlog
                or progress.batchDuration > self._max_batch_ms
            )
            if is_behind:
                message = (
                    "%s is behind: batch %d took %d ms and left %d messages waiting"
                )
                logger.warning(
                    message, name, progress.batchId, progress.batchDuration, backlog
                )
            records.append(
                {
                    **batch_metrics,
                    "topic": name,
                    "messages": source.numInputRows,
                    "messages_per_second": source.processedRowsPerSecond,
                    "consumed": self._consumed[name],
                    "backlog": backlog,
                    "is_behind": is_behind,
                }
            )
        return records

    def _resume(self) -> None:
        consumed_columns = [
            F.when(F.col("topic") == name, F.col("consumed")) for name in self._topics
        ]
        aggregations = map(
            F.zeroifnull, map(F.max, ("restarts", "lookup_timeouts", *consumed_columns))
        )
        self._restarts, self._lookup_timeouts, *counts = (
            self.table.read().agg(*aggregations).first()
        )
        self._consumed = dict(zip(self._topics, counts))
