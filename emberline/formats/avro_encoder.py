"""Vectorized encoding of Arrow batches of readings as Avro record bodies."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Zigzag-encoded branch indexes of a ["null", T] union.
_NULL_BRANCH = b"\x00"
_VALUE_BRANCH = b"\x02"


def encode_reading_body() -> Column:
    """Encode the six reading columns as an Avro record; `reading_id` must fit in 32 bits."""
    return F.arrow_udf(encode_bodies, "binary")(
        F.col("reading_id").cast("bigint"),
        F.col("reading_guid").cast("binary"),
        F.unix_millis("reading_timestamp"),
        F.col("reading_value").cast("double"),
        F.col("reading_description").cast("binary"),
        F.col("sensor_id").cast("binary"),
    )


def encode_bodies(
    ids: pa.Array,
    guids: pa.Array,
    timestamps_ms: pa.Array,
    values: pa.Array,
    descriptions: pa.Array,
    sensors: pa.Array,
) -> pa.Array:
    """Encode each row of the input arrays as an Avro record in the reading schema."""
    return _concat_bytes(
        _encode_integers(ids),
        _encode_nullable(_encode_strings(guids)),
        _encode_integers(timestamps_ms),
        _encode_nullable(_encode_doubles(values)),
        _encode_nullable(_encode_strings(descriptions)),
        _encode_nullable(_encode_strings(sensors)),
    )


def _concat_bytes(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_nullable(encoded: pa.Array) -> pa.Array:
    return _concat_bytes(_VALUE_BRANCH, encoded).fill_null(_NULL_BRANCH)


def _encode_strings(strings: pa.Array) -> pa.Array:
    return _concat_bytes(
        _encode_integers(pc.binary_length(strings)), strings.cast(pa.binary())
    )


def _encode_doubles(values: pa.Array) -> pa.Array:
    numbers = values.fill_null(0.0).to_numpy()
    nan_normalized = np.where(np.isnan(numbers), np.nan, numbers).astype("<f8")
    encoded = _build_binary_array(nan_normalized, np.full(len(values), 8))
    return pc.if_else(values.is_valid(), encoded, None)


def _encode_integers(values: pa.Array) -> pa.Array:
    numbers = values.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((numbers << 1) ^ (numbers >> 63)).astype(np.uint64)
    shifts = np.arange(0, int(zigzag.max(initial=1)).bit_length(), 7, dtype=np.uint64)
    shifted = zigzag[:, None] >> shifts
    byte_mask = (shifted > 0) | (shifts == 0)
    varint_bytes = np.where(shifted > 0x7F, shifted | 0x80, shifted).astype(np.uint8)
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
