"""Streaming jobs that append a row to a table for each decodable message in the readings topic."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.files import HadoopFileSystem
from emberline.functions.time import utc_date
from emberline.functions.values import sensor_number
from emberline.operators.keys import filter_by_keys
from emberline.operators.messages import decode_messages
from emberline.operators.pressure import with_pressure_at
from emberline.operators.sequences import apply_per_distinct_timestamp
from emberline.schemas import ARRIVAL_COLUMNS, POSITION_COLUMNS, READING_FIELDS
from emberline.sinks.tables import Table
from emberline.sources.pressure import PressureSource, fetch_pressure_rows
from emberline.sources.registry import SchemaRegistry
from emberline.sources.topics import Topic
from emberline.streaming.change_log import ChangeLog
from emberline.streaming.job import Output, StreamJob, cached


def stream_readings_to_table(
    topic: Topic,
    registry: SchemaRegistry,
    table: Table,
    checkpoint: str,
    fields: Sequence[str] = READING_FIELDS,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Decode each batch with the current registry, `transform` it and append it once to `table`."""

    def append_batch(messages_df: DataFrame, batch_name: str) -> None:
        decoded_df = decode_messages(messages_df, registry, fields)
        with cached(decoded_df.select(*ARRIVAL_COLUMNS, *fields)) as readings_df:
            table.append(transform(readings_df), batch_name)

    return StreamJob.per_batch(topic.stream(table.spark), append_batch, checkpoint)


def skip_backlog(topic: Topic, job: StreamJob) -> None:
    """Advance a single-topic job to the latest offsets, unless it has already run.

    The backlog's offsets are committed to the checkpoint without reading the messages.
    """
    if not HadoopFileSystem(job.spark, job.checkpoint).exists(
        f"{job.checkpoint}/metadata"
    ):
        StreamJob.per_batch(
            topic.stream(job.spark), lambda *_: None, job.checkpoint
        ).drain()


def stream_pressure_as_of_arrival(
    topic: Topic,
    registry: SchemaRegistry,
    pressure_source: PressureSource,
    changes: Topic,
    table: Table,
    state_dir: str,
) -> StreamJob:
    """Append each reading's pressure as of its arrival time, in offset order.

    Each batch queries the pressure table only for its sensors and reads changes only for its days.
    """
    change_log = ChangeLog(table.spark, state_dir)

    def enrich_batch(batch_dfs: list[DataFrame], batch_name: str) -> None:
        readings_df, changes_df = batch_dfs
        change_log.record(changes_df, batch_name)
        arrival_date = utc_date("broker_time")
        start_date, end_date = readings_df.agg(
            F.min(arrival_date), F.max(arrival_date)
        ).first()
        if start_date is None:
            return
        sensors_df = readings_df.select(sensor_number().alias("sensor_id"))
        add_pressure_at_arrival = partial(
            with_pressure_at,
            time="broker_time",
            table=fetch_pressure_rows(pressure_source, readings_df),
            changes=filter_by_keys(
                change_log.in_force(start_date, end_date), sensors_df, ["sensor_id"]
            ),
        )
        enriched_df = apply_per_distinct_timestamp(
            readings_df, "sensor_id", "broker_time", add_pressure_at_arrival
        )
        table.append(enriched_df.orderBy(*POSITION_COLUMNS), batch_name)

    decoded_df = decode_messages(topic.stream(table.spark), registry, ["sensor_id"])
    streams = [
        decoded_df.select(*ARRIVAL_COLUMNS, "sensor_id"),
        changes.stream(table.spark),
    ]
    return StreamJob.of([Output(streams, enrich_batch)], f"{state_dir}/checkpoint")
