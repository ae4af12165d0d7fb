"""Shuffle small per-word records by packing each block's records into one row per bucket."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from emberline.llm.blocks import to_list_array
from emberline.llm.words import mix64, find_runs


def bucket_count(spark: SparkSession, n_records: int, bucket_size: int) -> int:
    """Return enough buckets for about `bucket_size` records each, and one per shuffle partition."""
    return max(
        -(-n_records // bucket_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    return (mix64(keys) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))


class BucketShuffle:
    """Hash-partition records of type `record_dtype` into `n_buckets` buckets.

    Records are shuffled as packed rows of `schema`: a `bucket` ID and one array per record field.
    """

    def __init__(self, record_dtype: np.dtype, n_buckets: int):
        self._layout = record_dtype
        self._buckets = n_buckets
        array_types = {
            n: pa.list_(pa.from_numpy_dtype(_to_signed_dtype(record_dtype[n])))
            for n in record_dtype.names
        }
        self.schema = from_arrow_schema(
            pa.schema({"bucket": pa.int64(), **array_types})
        )

    def pack(self, keys: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack records into one row per bucket, assigning equal `keys` to the same bucket."""
        bucket_ids = assign_buckets(keys, self._buckets)
        order = np.argsort(bucket_ids, kind="stable")
        starts, lengths = find_runs(bucket_ids[order])
        packed_columns = {"bucket": bucket_ids[order[starts]].astype(np.int64)}
        for name, column in zip(self._layout.names, columns, strict=True):
            values = column[order].astype(self._layout[name], copy=False)
            packed_columns[name] = to_list_array(
                values.view(_to_signed_dtype(values.dtype)), lengths
            )
        return pa.record_batch(packed_columns)

    def deliver(
        self,
        packed_df: DataFrame,
        func: Callable[..., pa.RecordBatch],
        schema: StructType | str,
    ) -> DataFrame:
        """Shuffle the packed rows by bucket and apply `func` to each bucket's unpacked columns."""

        def process_bucket(table: pa.Table) -> pa.Table:
            # A reused worker still holds Arrow buffers from earlier tasks, which NumPy can't use.
            pa.default_memory_pool().release_unused()
            dtype = self._layout
            columns = [
                pc.list_flatten(table[n]).to_numpy().view(dtype[n]) for n in dtype.names
            ]
            return pa.Table.from_batches([func(*columns)])

        return packed_df.groupBy("bucket").applyInArrow(process_bucket, schema)


def _to_signed_dtype(dtype: np.dtype) -> np.dtype:
    """Map unsigned dtypes to signed ones of the same width, since Spark has no unsigned integers."""
    return np.dtype(f"i{dtype.itemsize}") if dtype.kind == "u" else dtype
