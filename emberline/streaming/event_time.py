"""Event-time windowing and watermarks, with ticks that advance the watermark on idle streams."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.files import HadoopFileSystem
from emberline.functions.time import DAY, SECOND, interval_text, add_millis

# Watermark delay: how far out of order readings and alerts may arrive.
ALLOWED_DISORDER_MS = 5 * SECOND

# A tick is a heartbeat row on a separate stream that carries no data but advances event time.
# A far-future tick closes every window and flushes all pending results.
TICK_SCHEMA = "tick_ms bigint"

# Spark's watermark starts at 1970 and would drop older rows even in the first batch. The watermark
# column is therefore shifted forward by this offset, which moves the year 1 past 1970.
_CLOCK_LEAD_MS = 1_000_000 * DAY
_CLOCK_COLUMN = "_clock"


class EventTimeWindower:
    """Groups a stream into windows on the `time` column, emitting each once after it closes.

    A late row is dropped only if its window closed before it arrived. Rows that fail the `wanted`
    filter still advance the watermark, but are excluded from all windows.
    """

    def __init__(
        self,
        df: DataFrame,
        time: str,
        ticks: DataFrame | None = None,
        delay_ms: int = ALLOWED_DISORDER_MS,
        wanted: Column | None = None,
    ):
        shifted_df = df.withColumn(_CLOCK_COLUMN, add_millis(time, _CLOCK_LEAD_MS))
        if ticks is not None:
            tick_time = F.timestamp_millis(F.col("tick_ms") + _CLOCK_LEAD_MS).alias(
                _CLOCK_COLUMN
            )
            shifted_df = shifted_df.unionByName(
                ticks.select(tick_time), allowMissingColumns=True
            )
        # Only ticks have a null event time. Spark would push a plain null check below the watermark.
        event_time = time if wanted is None else F.when(wanted, F.col(time))
        is_data_row = F.coalesce(event_time, _CLOCK_COLUMN) < F.col(_CLOCK_COLUMN)
        self._rows = shifted_df.withWatermark(
            _CLOCK_COLUMN, interval_text(delay_ms)
        ).filter(is_data_row)

    def windows(
        self,
        keys: list[str],
        aggregations: list[Column],
        size_ms: int,
        slide_ms: int | None = None,
    ) -> DataFrame:
        """Aggregate by `keys` and epoch-aligned window, adding `window_start` and `window_end`."""
        slide_ms = slide_ms or size_ms
        intervals_ms = (size_ms, slide_ms, _CLOCK_LEAD_MS % slide_ms)
        return self._aggregate(
            keys,
            aggregations,
            F.window(_CLOCK_COLUMN, *map(interval_text, intervals_ms)),
        )

    def pulse(self) -> DataFrame:
        """Return daily counts, whose state makes Spark run a batch whenever the watermark advances."""
        return self.windows([], [F.count("*").alias("rows")], DAY)

    def sessions(
        self, keys: list[str], aggregations: list[Column], gap_ms: int
    ) -> DataFrame:
        """Aggregate by `keys` and session window, which ends `gap_ms` after its last row."""
        return self._aggregate(
            keys, aggregations, F.session_window(_CLOCK_COLUMN, interval_text(gap_ms))
        )

    def _aggregate(
        self, keys: list[str], aggregations: list[Column], window: Column
    ) -> DataFrame:
        aggregated_df = self._rows.groupBy(*keys, window).agg(*aggregations)
        window_column = aggregated_df.columns[len(keys)]
        bounds = {
            f"window_{bound}": add_millis(f"{window_column}.{bound}", -_CLOCK_LEAD_MS)
            for bound in ("start", "end")
        }
        return aggregated_df.withColumns(bounds).drop(window_column)


def read_watermark_ms(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return a batch's `EventTimeWindower` watermark, which is the next batch's late-data cutoff.

    Spark does not expose it to the batch handler, but checkpoints it before the batch runs.
    """
    if batch_id < 0:
        return -_CLOCK_LEAD_MS
    metadata = (
        HadoopFileSystem(spark, checkpoint)
        .read_text(f"{checkpoint}/offsets/{batch_id}")
        .splitlines()[1]
    )
    return json.loads(metadata)["batchWatermarkMs"] - _CLOCK_LEAD_MS
