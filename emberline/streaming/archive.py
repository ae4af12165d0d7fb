"""Streaming jobs that deduplicate readings by ID, keeping the earliest arrival."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberline.functions.time import HOUR, bucket_start, floor_to, utc_date
from emberline.operators.keys import (
    get_earliest_per_key,
    join_null_safe,
    get_latest_per_key,
    spread,
    filter_by_keys,
)
from emberline.operators.messages import (
    select_decoded_readings,
    decode_messages,
    inspect_messages,
    rejected,
)
from emberline.operators.readings import (
    MEASUREMENT_COLUMNS,
    filter_valid_readings,
    get_usable_readings,
)
from emberline.schemas import (
    ARRIVAL_COLUMNS,
    MESSAGE_POSITION_SCHEMA,
    READING,
    READING_FIELDS,
)
from emberline.sinks.divided import PartitionedTable
from emberline.sinks.point_store import Quarantine
from emberline.sinks.tables import KeyedTable
from emberline.sources.registry import SchemaRegistry
from emberline.sources.topics import Topic
from emberline.streaming.job import StreamJob, cached

# Reading IDs in messages are 32-bit, giving at most 4,096 blocks of about a million IDs each.
_ID_BLOCK_BITS = 20
# Adjacent IDs are written together, so each block starts with at most 16 files.
_ID_RANGE_BITS = 16
_IDS_PER_MASK = 64
_SENSOR_HOUR_COLUMNS = ["sensor_id", "hour_start"]


class DeduplicationIndex(PartitionedTable):
    """Index of the arrival metadata and measurement of the earliest record per reading ID.

    The index is partitioned by ID block, so a batch reads only the blocks containing its IDs.
    """

    SCHEMA = (
        "reading_id bigint, sensor_id string, reading_timestamp timestamp, reading_value double, "
        f"broker_time timestamp, {MESSAGE_POSITION_SCHEMA}, id_block bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, "id_block", ["reading_id"])

    def start_from(self, historical_df: DataFrame) -> None:
        """Seed the index with historical readings, whose null arrival sorts before any message."""
        int32_ids_df = historical_df.filter(
            F.col("reading_id").try_cast("int").isNotNull()
        )
        entries_df = int32_ids_df.select(
            *MEASUREMENT_COLUMNS, _id_block().alias(self.column)
        )
        self.fill(
            _deduplicate_by_partition(entries_df, self.column, MEASUREMENT_COLUMNS).to(
                self.schema
            )
        )

    @contextmanager
    def winners(self, readings_df: DataFrame, batch_name: str) -> Iterator[DataFrame]:
        """Index and yield new or earlier-arriving readings, with any superseded one in `beats`."""
        earliest_df = get_earliest_per_key(
            readings_df, self.keys, ARRIVAL_COLUMNS
        ).withColumn("id_block", _id_block())
        is_new_or_earlier = F.col("known").isNull() | (
            F.struct(*ARRIVAL_COLUMNS) < F.col("known")
        )
        with cached(_build_id_bitmasks(readings_df)) as masks_df:
            joined_df = earliest_df.join(
                self._known(masks_df, batch_name).hint("merge"), "reading_id", "left"
            )
            with cached(joined_df.filter(is_new_or_earlier)) as accepted_df:
                self.append(accepted_df, batch_name)
                yield accepted_df

    def in_hours(self, hours_df: DataFrame) -> DataFrame:
        """Return the deduplicated readings for the given (`sensor_id`, `hour_start`) keys."""
        start_ms = F.unix_millis("hour_start")
        bounds_ms = hours_df.agg(F.min(start_ms), F.max(start_ms) + HOUR).first()
        bounds = [F.timestamp_millis(F.lit(millis)) for millis in bounds_ms]

        def filter_to_hours(df: DataFrame) -> DataFrame:
            return filter_by_keys(
                df.withColumn("hour_start", _hour_start()),
                hours_df,
                _SENSOR_HOUR_COLUMNS,
            )

        in_range_df = self.stored().filter(F.col("reading_timestamp").between(*bounds))
        candidate_ids_df = filter_to_hours(in_range_df).select("reading_id")
        return filter_to_hours(
            self.read(matching=candidate_ids_df, parts=self._blocks(candidate_ids_df))
        )

    def _known(self, masks_df: DataFrame, batch_name: str) -> DataFrame:
        """Return the latest index entry written before `batch_name` for each ID in `masks_df`."""
        blocks = self._blocks(masks_df.withColumnRenamed("first_id", "reading_id"))
        if not any(self._part(block).has(batch_name) for block in blocks):
            self.merge_small_loads(blocks)
        first_id, bit = _bitmask_position()
        is_in_mask = (first_id == F.col("first_id")) & (
            F.col("mask").bitwiseAND(bit) != 0
        )
        entries_df = self._scan(self._loads(blocks, before=batch_name)).join(
            masks_df, is_in_mask, "left_semi"
        )
        return get_latest_per_key(entries_df, self.keys, ["load"]).select(
            "reading_id",
            F.struct(*ARRIVAL_COLUMNS).alias("known"),
            F.struct(*MEASUREMENT_COLUMNS).alias("beats"),
        )

    @staticmethod
    def _blocks(readings_df: DataFrame) -> list[int]:
        return readings_df.agg(F.collect_set(_id_block())).first()[0]


class Archive(PartitionedTable):
    """All readings, deduplicated by ID and partitioned by date.

    A streamed row is replaced if a duplicate with an earlier arrival is delivered later. If their
    dates differ, a tombstone (null `origin`) deletes the old row from its partition.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{READING}, reading_date date, origin string"
        super().__init__(spark, path, schema, "reading_date", ["reading_id"])
        self._first_copies = DeduplicationIndex(spark, f"{path}/reading_ids")

    def start_from(self, historical_df: DataFrame) -> None:
        """Seed the archive with historical readings, unless it is already initialized."""
        seed_df = self._rows(historical_df.select(*READING_FIELDS), "archive")
        self.fill(_deduplicate_by_partition(seed_df, self.column, READING_FIELDS))
        self._first_copies.start_from(historical_df)

    def read(
        self,
        before: str | None = None,
        matching: DataFrame | None = None,
        parts: Iterable[object] | None = None,
    ) -> DataFrame:
        return super().read(before, matching, parts).filter(F.col("origin").isNotNull())

    def job(
        self,
        topic: Topic,
        registry: SchemaRegistry,
        quarantine: Quarantine,
        checkpoint: str,
    ) -> StreamJob:
        """Build a job that appends new readings from `topic` and quarantines invalid messages."""

        def archive_batch(messages_df: DataFrame, batch_name: str) -> None:
            with (
                cached(inspect_messages(messages_df, registry)) as inspected_df,
                self._first_copies.winners(
                    select_decoded_readings(inspected_df), batch_name
                ) as accepted_df,
            ):
                quarantine.upsert(rejected(inspected_df), batch_name)
                date_changed = utc_date("beats.reading_timestamp") != utc_date(
                    "reading_timestamp"
                )
                tombstones_df = self._rows(
                    accepted_df.filter(date_changed).select("beats.*"), None
                )
                self.append(
                    self._rows(accepted_df, "topic").union(tombstones_df), batch_name
                )

        return StreamJob.per_batch(topic.stream(self.spark), archive_batch, checkpoint)

    def _newest(self, df: DataFrame) -> DataFrame:
        # Seed rows are never replaced, so they can skip the deduplication shuffle.
        is_seed = F.col("origin").eqNullSafe("archive")
        return super()._newest(df.filter(~is_seed)).union(df.filter(is_seed))

    def _rows(self, readings_df: DataFrame, origin: str | None) -> DataFrame:
        extra_columns = {
            "reading_date": utc_date("reading_timestamp"),
            "origin": F.lit(origin),
        }
        return readings_df.withColumns(extra_columns).to(self.schema)


class HourlyRollup(KeyedTable):
    """Temperature aggregates per sensor and hour, updated by late data with no lateness limit.

    `historical_df` holds the readings that predate the stream. New readings are aggregated
    incrementally. If one supersedes a duplicate with a later arrival, that duplicate's hour is
    recomputed from the index in `state_dir`.
    """

    SCHEMA = (
        "sensor_id string, hour_start timestamp, readings bigint, streamed bigint, "
        "mean_value double, min_value double, max_value double, total double"
    )

    def __init__(self, path: str, state_dir: str, historical_df: DataFrame):
        spark = historical_df.sparkSession
        super().__init__(spark, path, self.SCHEMA, _SENSOR_HOUR_COLUMNS)
        self._archived = historical_df
        self._first_copies = DeduplicationIndex(spark, f"{state_dir}/reading_ids")
        self._checkpoint = f"{state_dir}/checkpoint"

    def build(self) -> None:
        """Backfill the rollup from historical readings, unless it is already initialized."""
        self._first_copies.start_from(self._archived)
        if not self.loads():
            historical_df = get_usable_readings(self._archived).withColumn(
                "broker_time", F.lit(None)
            )
            self.upsert(_merge_totals(_to_partial_totals(historical_df)), "start")

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        return super().read(before, matching).filter(F.col("readings") > 0)

    def job(self, topic: Topic, registry: SchemaRegistry) -> StreamJob:
        """Build a job that upserts the hours affected by new readings from `topic`."""

        def update_rollup(messages_df: DataFrame, batch_name: str) -> None:
            decoded_df = decode_messages(messages_df, registry, MEASUREMENT_COLUMNS)
            with (
                cached(
                    decoded_df.select(*ARRIVAL_COLUMNS, *MEASUREMENT_COLUMNS)
                ) as readings_df,
                self._first_copies.winners(readings_df, batch_name) as accepted_df,
            ):
                self.upsert(
                    _merge_totals(self._changed_totals(accepted_df, batch_name)),
                    batch_name,
                )

        return StreamJob.per_batch(
            topic.stream(self.spark), update_rollup, self._checkpoint
        )

    def _changed_totals(self, accepted_df: DataFrame, batch_name: str) -> DataFrame:
        increments_df = _to_partial_totals(filter_valid_readings(accepted_df))
        totals_df = increments_df.unionByName(
            self.read(batch_name, matching=increments_df).drop("mean_value")
        )
        stale_df = _to_partial_totals(
            filter_valid_readings(accepted_df.select("beats.*", "broker_time"))
        )
        stale_df = stale_df.select(_SENSOR_HOUR_COLUMNS).distinct()
        if stale_df.isEmpty():
            return totals_df
        recomputed_df = _to_partial_totals(
            filter_valid_readings(self._first_copies.in_hours(stale_df))
        )
        totals_df = join_null_safe(
            totals_df, stale_df, _SENSOR_HOUR_COLUMNS, "left_anti"
        ).unionByName(recomputed_df)
        return totals_df.unionByName(stale_df, allowMissingColumns=True)


def _id_block() -> Column:
    return F.shiftright("reading_id", _ID_BLOCK_BITS)


def _bitmask_position() -> tuple[Column, Column]:
    """Return the first ID of the bitmask covering `reading_id`, and the reading's bit in it."""
    position = F.pmod("reading_id", F.lit(_IDS_PER_MASK)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
    return floor_to(F.col("reading_id"), _IDS_PER_MASK), bit


def _build_id_bitmasks(readings_df: DataFrame) -> DataFrame:
    """Encode the exact ID set as bitmasks. If Spark can broadcast them, no block is shuffled."""
    first_id, bit = _bitmask_position()
    return readings_df.groupBy(first_id.alias("first_id")).agg(
        F.bit_or(bit).alias("mask")
    )


def _deduplicate_by_partition(
    df: DataFrame, partition_column: str, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate on `fields` with a single shuffle and sort that the writer also reuses."""
    bucketed_df = df.withColumn("_range", F.shiftright("reading_id", _ID_RANGE_BITS))
    window = Window.partitionBy(partition_column, "_range", *fields).orderBy(
        "reading_id"
    )
    ranked_df = spread(bucketed_df, [partition_column, "_range"]).withColumn(
        "_copy", F.row_number().over(window)
    )
    return ranked_df.filter(F.col("_copy") == 1).select(df.columns)


def _hour_start() -> Column:
    return bucket_start("reading_timestamp", HOUR)


def _to_partial_totals(readings_df: DataFrame) -> DataFrame:
    return readings_df.select(
        "sensor_id",
        _hour_start().alias("hour_start"),
        F.lit(1).alias("readings"),
        F.col("broker_time").isNotNull().cast("int").alias("streamed"),
        *(
            F.col("reading_value").alias(name)
            for name in ("min_value", "max_value", "total")
        ),
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(_SENSOR_HOUR_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("readings", "streamed", "total")),
        (F.sum("total") / F.sum("readings")).alias("mean_value"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
    )
