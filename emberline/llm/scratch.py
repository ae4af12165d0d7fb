"""Intermediate tables for operators whose shuffles are as large as the corpus."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.blocks import limit_arrow_batch_size
from emberline.session import session_settings
from emberline.workspace import Materializer, materialize, temporary_tables

# Upstream shuffle files are no longer needed once a table is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames as temporary tables, deleted on exit."""
    limit_arrow_batch_size(spark)
    with temporary_tables(spark) as save:
        yield partial(_save_with_shuffle_cleanup, save)


def save_result(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as a table that is retained for the caller to read later."""
    return _save_with_shuffle_cleanup(materialize, rows)


def _save_with_shuffle_cleanup(save: Materializer, rows: DataFrame) -> DataFrame:
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return save(rows)
