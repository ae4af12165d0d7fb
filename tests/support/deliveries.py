"""Irregular replay schedules for the `deliveries` fixture, as alternatives to `in_halves`."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.streaming.replay import DeliverySchedule, in_halves, split_at_millis
from tests.support.rows import DAY


def unevenly(rows: DataFrame, time: str) -> DeliverySchedule:
    """Return a schedule of four batches holding about 3%, 67%, 2% and 28% of the rows."""
    split_points = F.percentile_approx(F.unix_millis(time), [0.03, 0.7, 0.72])
    return split_at_millis(rows.agg(split_points).first()[0])


def with_a_lagging_partition(rows: DataFrame, time: str) -> DeliverySchedule:
    """Return an uneven schedule in which the largest topic partition lags by one day."""
    base_schedule = unevenly(rows, time)
    largest_partition = rows.agg(F.mode("topic_partition")).first()[0]
    lag = F.when(F.col("topic_partition") == largest_partition, DAY).otherwise(0)
    return lambda millis: base_schedule(millis + lag)


def parametrize_deliveries(schedule_factory) -> pytest.MarkDecorator:
    """Parametrize a test to run with both `in_halves` and `schedule_factory`."""
    return pytest.mark.parametrize(
        "deliveries", [in_halves, schedule_factory], indirect=True
    )
