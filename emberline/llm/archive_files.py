"""Read and write web archive files using Spark's built-in data sources and commit protocol."""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emberline.files import HadoopFileSystem
from emberline.llm.blocks import BLOCK_BYTES

_HTTP_HEADERS = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_COMMON_FIELDS = {
    "file": "string",
    "offset": "int64",
    "http_headers": "binary",
    "payload": "binary",
    "problem": "string",
}
_MAX_BATCH_RECORDS = 10_000
# A gzip member ends with its uncompressed size, whose last byte is zero for sizes below 2**24.
_MAX_MEMBER_BYTES = 2**24 - 1


def read_records(
    spark: SparkSession,
    path: str,
    parse: Callable[[BinaryIO], Iterator[dict]],
    fields: dict,
) -> DataFrame:
    """Read records from plain or gzipped files with `parse`, loading each file fully into memory.

    A truncated or corrupt gzip file yields the records before the error, then a `problem` row.
    """
    schema = pa.schema({**fields, **_COMMON_FIELDS})

    def parse_file(content: pa.Buffer) -> Iterator[dict]:
        stream = io.BufferedReader(pa.BufferReader(content))
        if stream.peek(2).startswith(b"\x1f\x8b"):
            stream = gzip.GzipFile(fileobj=stream, mode="rb")
        try:
            yield from parse(stream)
        except (EOFError, gzip.BadGzipFile, zlib.error):
            yield {"problem": "broken compression"}

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parse_file(content.as_buffer()):
                    rows.append({**record, "file": file_path})
                    buffered_bytes += len(record.get("payload", b""))
                    if buffered_bytes >= BLOCK_BYTES or len(rows) >= _MAX_BATCH_RECORDS:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return files_df.mapInArrow(read_files, from_arrow_schema(schema))


def read_block(stream: BinaryIO, declared_length: int) -> dict:
    """Read a block and split it into `http_headers` and `payload`; `declared_length` may be wrong."""
    chunks, remaining = [], declared_length
    while remaining and (chunk := stream.read(min(remaining, BLOCK_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    header_end = (
        header_match.end() if (header_match := _HTTP_HEADERS.match(block)) else 0
    )
    problem = "shorter than declared" if remaining else None
    return {
        "http_headers": block[:header_end],
        "payload": block[header_end:],
        "problem": problem,
    }


def write_records(
    df: DataFrame,
    output_dir: str,
    extension: str,
    serialize: Callable[[pa.RecordBatch], Iterator[bytes]],
) -> None:
    """Serialize `df` and write it to a new directory, compressing each record as a gzip member.

    Spark has no binary writer, but its text writer passes bytes through unchanged and appends a
    separator to each row. Each member's trailing zero byte is stripped, then restored by using a
    zero byte as the separator.
    """

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [_gzip(record)[:-1] for record in serialize(batch)]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    members_df = df.mapInArrow(compress, "member binary").select(
        F.col("member").cast("string")
    )
    members_df.write.text(output_dir, compression="none", lineSep="\x00")
    fs = HadoopFileSystem(df.sparkSession, output_dir)
    for name in fs.names(output_dir):
        if name.endswith(".txt"):
            fs.publish(
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('txt')}{extension}",
            )


def _gzip(record: bytes) -> bytes:
    starts = range(0, len(record), _MAX_MEMBER_BYTES)
    return b"".join(
        zlib.compress(record[start : start + _MAX_MEMBER_BYTES], 1, 31)
        for start in starts
    )
