"""Consumption metrics for each partition of the application's topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.functions.time import millis_between, add_millis
from emberline.sinks.tables import KeyedTable
from emberline.streaming.event_time import ALLOWED_DISORDER_MS

_AGGREGATIONS = {
    "skipped": F.sum,
    "consumed": F.sum,
    "rejected": F.sum,
    "first_offset": F.min,
    "last_offset": F.max,
    "newest_event": F.max,
    "newest_arrival": F.max,
}


class PartitionMetrics(KeyedTable):
    """Running totals per topic and partition. A retried batch is counted only once."""

    SCHEMA = (
        "topic string, topic_partition bigint, skipped bigint, consumed bigint, rejected bigint, "
        "first_offset bigint, last_offset bigint, newest_event timestamp, newest_arrival timestamp"
    )

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA, ["topic", "topic_partition"])

    def enter(self, messages: DataFrame, name: str) -> None:
        """Add a batch to the totals. Messages need `is_skipped` and `event_time` (null if invalid)."""
        is_consumed = ~F.col("is_skipped")
        count_conditions = (
            ~is_consumed,
            is_consumed,
            is_consumed & F.col("event_time").isNull(),
        )
        progress_columns = ("topic_offset", "topic_offset", "event_time", "broker_time")
        batch_metrics = messages.select(
            *self.keys,
            *(condition.cast("bigint") for condition in count_conditions),
            *(F.when(is_consumed, F.col(column)) for column in progress_columns),
        )
        grouped = self.read(before=name).union(batch_metrics).groupBy(*self.keys)
        self.upsert(
            grouped.agg(
                *(
                    agg_fn(metric).alias(metric)
                    for metric, agg_fn in _AGGREGATIONS.items()
                )
            ),
            name,
        )

    def report(self) -> DataFrame:
        """Return the totals with each partition's watermark and its lag behind the latest arrival."""
        watermark = add_millis("newest_event", -ALLOWED_DISORDER_MS)
        lag = millis_between(watermark, "newest_arrival")
        totals = self.read().withColumns({"watermark": watermark, "lag_ms": lag})
        return totals.drop("newest_event", "newest_arrival")
