"""Shared storage for job tables, streaming checkpoints and results saved to truncate lineage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from emberline.files import HadoopFileSystem
from emberline.session import (
    PARQUET_TIMESTAMP_SETTINGS,
    SKEW_JOIN_SETTINGS,
    is_local,
    session_settings,
)

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder; only local sessions fall back to a temporary one."""
    folder = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="emberline-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path for one run of `job`."""
    return f"{get_shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def write_parquet(rows: DataFrame, path: str, divided_by: str | None = None) -> None:
    """Write a new Parquet dataset with a timestamp encoding that supports predicate pushdown."""
    with session_settings(
        rows.sparkSession, PARQUET_TIMESTAMP_SETTINGS | SKEW_JOIN_SETTINGS
    ):
        rows.write.parquet(path, partitionBy=divided_by)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared folder so that they survive executor loss.

    Unlike a checkpoint, a written table gives the planner accurate size statistics. A checkpoint
    inherits the size estimate of its joins, which grows without bound in a loop.
    """
    return _materialize(rows, new_job_folder(rows.sparkSession, "intermediate/rows"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    folder = new_job_folder(spark, "intermediate/steps")
    table_ids = count()
    try:
        yield lambda rows: _materialize(rows, f"{folder}/{next(table_ids)}")
    finally:
        HadoopFileSystem(spark, folder).remove(folder)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
