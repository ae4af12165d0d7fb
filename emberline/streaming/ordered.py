"""Apply order-dependent batch operators to a stream in event-time order.

Rows are buffered in a table until Spark's watermark passes them. All tasks write and read the
buffer in bulk, whereas a state store would process rows individually or send a skewed sensor to a
single task. Per-sensor state between batches is also stored as a table row.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.time import bucket_start
from emberline.sinks.tables import Table
from emberline.streaming.event_time import EventTimeWindower, read_watermark_ms
from emberline.streaming.job import Output, StreamJob, parse_batch_id

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class FinalizedBatch:
    """The final, deduplicated set of rows with event time in [`from_ms`, `until_ms`)."""

    rows: DataFrame
    from_ms: int
    until_ms: int
    name: str


def process_in_event_time_order(
    stream_df: DataFrame,
    time: str,
    process_fn: Callable[..., None],
    state_dir: str,
    ticks: DataFrame | None = None,
    wanted: Column | None = None,
    alongside: Sequence[DataFrame] = (),
) -> StreamJob:
    """Build a job that passes `process_fn` a `FinalizedBatch` when the `time` watermark advances.

    Rows that fail the `wanted` filter only advance the watermark. Late rows are written to the
    `late` table in `state_dir`. If `alongside` streams are given, `process_fn` is called for every
    micro-batch and also receives their new rows. It must write under the finalized batch's name
    and read its state from before that batch.
    """
    spark = stream_df.sparkSession
    checkpoint = f"{state_dir}/checkpoint"
    late_table = Table(spark, f"{state_dir}/late", stream_df.schema)
    buffer_table = Table(spark, f"{state_dir}/waiting", stream_df.schema)
    heartbeat_df = EventTimeWindower(stream_df, time, ticks, wanted=wanted).pulse()
    filtered_df = stream_df if wanted is None else stream_df.filter(wanted)
    event_time_ms = F.unix_millis(time)

    def process_micro_batch(batch_dfs: list[DataFrame], batch_name: str) -> None:
        _, new_df, *side_dfs = batch_dfs
        batch_id = parse_batch_id(batch_name)
        from_ms, until_ms = (
            read_watermark_ms(spark, checkpoint, n) for n in (batch_id - 1, batch_id)
        )
        late_df = new_df.filter(event_time_ms < from_ms)
        if not late_df.isEmpty():
            logger.warning(
                "batch %s has rows that came too late; see %s",
                batch_name,
                late_table.path,
            )
            late_table.append(late_df, batch_name)
        on_time_df = new_df.filter(event_time_ms >= from_ms).withColumn(
            time, bucket_start(time, 1)
        )
        buffered_df = buffer_table.read(before=batch_name).unionByName(on_time_df)
        watermark_advanced = from_ms < until_ms
        if watermark_advanced or side_dfs:
            finalized_df = buffered_df.filter(
                (event_time_ms < until_ms) & watermark_advanced
            ).distinct()
            process_fn(
                FinalizedBatch(finalized_df, from_ms, until_ms, batch_name), *side_dfs
            )
        if watermark_advanced:
            buffer_table.replace(
                buffered_df.filter(event_time_ms >= until_ms), batch_name
            )
        else:
            buffer_table.append(on_time_df, batch_name)

    return StreamJob.of(
        [Output([heartbeat_df, filtered_df, *alongside], process_micro_batch)],
        checkpoint,
    )
