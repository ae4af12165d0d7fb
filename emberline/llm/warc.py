"""Convert ARC records to WARC 1.1, and read and write WARC files."""

import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emberline.llm.archive_files import read_block, read_records, write_records
from emberline.llm.salting import join_salted
from emberline.llm.scratch import save_result, scratch_tables

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip": "WARC-IP-Address",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "content_type": "Content-Type",
}


def convert_arc_to_warc(
    records: DataFrame, min_revisit_bytes: int = 100, precedence: Column | None = None
) -> DataFrame:
    """Convert each `read_arc` row to a row of WARC fields, deriving those that ARC lacks.

    - `record_id` is a deterministic, name-based UUID of the record's file and offset.
    - `date` is the ARC date in ISO 8601 format, or the Unix epoch if the date is invalid.
    - `record_type` is `response` for HTTP and DNS captures and `resource` otherwise. File
      descriptions and malformed records become `metadata`, so no records are dropped.
    - HTTP responses with identical payloads of at least `min_revisit_bytes` are deduplicated. The
      first by `precedence` (default: date) is kept. The others become `revisit` records that refer
      to it and keep only their HTTP headers. Nulls sort first, and `record_id` breaks ties.

    Null payloads become empty and long payloads are not truncated. Extra columns are ignored.
    """
    warc_df = _derive_warc_fields(
        records, F.col("date") if precedence is None else precedence
    )
    is_http_response = (F.col("record_type") == "response") & (
        F.length("http_headers") > 0
    )
    candidates = warc_df.filter(
        is_http_response & (F.length("payload") >= min_revisit_bytes)
    )
    capture_cols = ("precedence", "record_id", "url", "date")
    with scratch_tables(records.sparkSession) as save:
        index = save(candidates.select("payload_digest", *capture_cols))
        originals = index.groupBy("payload_digest")
        originals = originals.agg(
            F.min(F.struct(*capture_cols)).alias("first"), F.count("*").alias("count")
        )
        originals = originals.filter("count > 1")
        duplicates = join_salted(
            index, originals, "payload_digest", "record_id", originals
        )
        duplicates = duplicates.filter("record_id != first.record_id")
        duplicates = duplicates.select(
            "record_id", "first.record_id", "first.url", "first.date"
        )
        duplicates = duplicates.toDF(
            "record_id", "refers_to", "refers_to_url", "refers_to_date"
        )
        revisits = save_result(duplicates.distinct())

    is_revisit = F.col("refers_to").isNotNull()
    revisit_overrides = {
        "record_type": F.when(is_revisit, "revisit").otherwise(F.col("record_type")),
        "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
    }
    converted = warc_df.join(revisits, "record_id", "left").withColumns(
        revisit_overrides
    )
    return converted.select(*_HEADERS, "http_headers", "payload")


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write the output of `convert_arc_to_warc` to a new directory of `.warc.gz` files."""
    block = F.concat("http_headers", "payload")
    headers = {header: F.col(name) for name, header in _HEADERS.items()} | {
        "WARC-Profile": F.when(F.col("record_type") == "revisit", _REVISIT_PROFILE),
        "WARC-Block-Digest": _digest(block),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{header}: "), value) for header, value in headers.items()]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines).cast("binary")
    separator = F.lit(b"\r\n\r\n")
    serialized = records.select(
        F.concat(warc_header, separator, block, separator).alias("record")
    )
    write_records(
        serialized,
        output_dir,
        "warc.gz",
        lambda batch: (r.as_py() for r in batch["record"]),
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per record: the `convert_arc_to_warc` columns, `file`, `offset` and `problem`."""
    return read_records(spark, path, _parse_records, dict.fromkeys(_HEADERS, "string"))


def index_captures(records: DataFrame, name: Column) -> DataFrame:
    """Index WARC records as (`name`, `record_type`, `payload_bytes`, `payload_digest`, `refers_to`).

    The size and unprefixed SHA-256 are computed from the stored payload. A revisit inherits both
    from the record it refers to, and `refers_to` holds that record's name. All three are null if
    the referenced record is not in `records`.
    """
    is_original = ~F.col("record_type").eqNullSafe("revisit")
    payload_stats = F.length("payload").cast("long"), F.sha2("payload", 256)
    record_cols = ("name", "record_type")
    payload_cols = ("payload_bytes", "payload_digest")
    with scratch_tables(records.sparkSession) as save:
        original_id = F.when(is_original, F.col("record_id")).otherwise(
            F.coalesce("refers_to", F.lit(""))
        )
        index = records.select(name, "record_type", *payload_stats, original_id)
        index = save(index.toDF(*record_cols, *payload_cols, "holder"))
        referenced = index.groupBy("holder").agg(
            F.min(F.when(is_original, F.struct(*payload_cols, "name"))).alias(
                "original"
            ),
            F.count_if(~is_original).alias("count"),
        )
        referenced = referenced.filter("count > 0")
        revisits = join_salted(
            index.filter(~is_original), referenced, "holder", "name", referenced
        )
        revisits = revisits.select(*record_cols, "original.*").toDF(
            *record_cols, *payload_cols, "refers_to"
        )
        originals = index.filter(is_original).drop("holder")
        return save_result(originals.unionByName(revisits, allowMissingColumns=True))


def _derive_warc_fields(records: DataFrame, precedence: Column) -> DataFrame:
    headers, payload = (
        F.coalesce(name, F.lit(b"")) for name in ("http_headers", "payload")
    )
    url, is_http = F.col("url"), F.length(headers) > 0
    is_metadata = (
        F.col("problem").isNotNull() | url.isNull() | url.startswith("filedesc:")
    )
    record_type = F.when(is_metadata, "metadata").when(
        is_http | url.startswith("dns:"), "response"
    )
    content_type = F.when(is_http & ~is_metadata, "application/http;msgtype=response")
    content_type = content_type.when(
        F.col("content_type").contains("/"), F.col("content_type")
    )
    return records.select(
        record_type.otherwise("resource").alias("record_type"),
        _record_id(F.concat_ws("#", "file", "offset")).alias("record_id"),
        _iso_date(F.col("date")).alias("date"),
        F.regexp_replace(url, r"\s", "%20").alias("url"),
        F.when(~F.col("ip").isin("-", "0.0.0.0"), F.col("ip")).alias("ip"),
        _digest(payload).alias("payload_digest"),
        content_type.otherwise("application/octet-stream").alias("content_type"),
        headers.alias("http_headers"),
        payload.alias("payload"),
        precedence.alias("precedence"),
    )


def _record_id(name: Column) -> Column:
    """Build a version 5 UUID in the URL namespace (RFC 4122)."""
    sha = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(sha, 17, 1), "0123456789abcdef", "89ab" * 4)
    prefix_parts = (F.substring(sha, *span) for span in ((1, 8), (9, 4), (14, 3)))
    suffix_parts = (F.substring(sha, *span) for span in ((18, 3), (21, 12)))
    return F.format_string(
        "<urn:uuid:%s-%s-5%s-%s%s-%s>", *prefix_parts, variant, *suffix_parts
    )


def _iso_date(digits: Column) -> Column:
    """Format a 14-digit UTC ARC date as ISO 8601. Early dates are shorter and a few are longer."""
    pattern = r"(\d{4})" + r"(\d\d)" * 5
    iso = F.regexp_replace(F.rpad(digits, 14, "0"), pattern, "$1-$2-$3T$4:$5:$6Z")
    return F.when(iso.try_cast("timestamp").isNotNull(), iso).otherwise(
        "1970-01-01T00:00:00Z"
    )


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    header_to_column = {
        header.lower().encode(): name for name, header in _HEADERS.items()
    }
    skipping = False
    while line := stream.readline():
        if not line.strip():
            continue
        record = {"offset": stream.tell() - len(line)}
        length = b""
        while line.startswith(b"WARC/") and (header := stream.readline()).strip():
            name, _, value = header.partition(b":")
            if name.lower() == b"content-length":
                length = value.strip()
            elif column := header_to_column.get(name.lower()):
                record[column] = value.strip().decode(errors="replace")
        if length.isdigit():
            yield record | read_block(stream, int(length))
        elif not skipping:
            yield {**record, "problem": "no record header"}
        skipping = not length.isdigit()
