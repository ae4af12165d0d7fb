"""Split texts into size-bounded blocks for NumPy processing, regardless of Spark's batch size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from emberline.llm.words import offsets

BLOCK_BYTES = 2 << 20
_BATCH_SIZE_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under two blocks, unless a size is already configured.

    By default, a batch of texts uses over 100 MB of off-heap memory per task. The setting is not
    restored because results are evaluated lazily, when the caller reads them.
    """
    if spark.conf.get(_BATCH_SIZE_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_SIZE_CONF_KEY, str(2 * BLOCK_BYTES - BLOCK_BYTES // 8))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) for blocks of consecutive rows totaling at most `block_bytes`.

    An oversized row is yielded unsplit as its own block. Nulls are treated as empty.
    """
    texts = texts.cast(pa.large_binary())
    byte_offsets = offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    byte_offsets, byte_offsets[start] + block_bytes, "right"
                )
            )
            - 1,
        )
        yield slice(start, end), [text or b"" for text in texts[start:end].to_pylist()]
        start = end


def iter_row_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Split `batches` into blocks and yield each block with its `text` values as bytes."""
    for batch in batches:
        for row_slice, texts in iter_text_blocks(batch["text"]):
            yield batch[row_slice], texts


def make_text_udf(
    process_block: Callable[..., Sequence],
    fields_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that maps each text to a struct with the fields in `fields_ddl`.

    `process_block` receives a block of texts plus the matching rows of any additional columns, and
    returns one array per field.
    """
    limit_arrow_batch_size(SparkSession.active())
    return_type = DataType.fromDDL(f"struct<{fields_ddl}>")
    arrow_fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_fields))]
        for row_slice, texts in iter_text_blocks(columns[0], block_bytes):
            values = process_block(
                texts, *(column[row_slice] for column in columns[1:])
            )
            arrays = [
                pa.array(v, field.type)
                for v, field in zip(values, arrow_fields, strict=True)
            ]
            chunks.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it to filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(offsets(lengths).astype(np.int32), values)
