"""ARC and WARC tests. All captures, including the corrupt ones, are synthetic."""

import gzip
import hashlib
import uuid
from collections import Counter

from pyspark.sql import functions as F

from emberline.llm.arc import read_arc
from emberline.llm.warc import (
    convert_arc_to_warc,
    index_captures,
    read_warc,
    write_warc,
)
from tests.llm.corpus import collect_row_counts

HTTP_HEADERS = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# The body mimics ARC and WARC headers, so a reader must use declared lengths to parse it correctly.
PAGE_BODY = (
    b"\r\n\r\nWARC/1.1\r\n\nhttp://x.example/ 1.2.3.4 20000101000000 a/b 1\n"
    + bytes(range(256))
)
PAGE_DIGEST = hashlib.sha256(PAGE_BODY).hexdigest()


def record(header: str, block: bytes) -> bytes:
    return f"{header} {len(block)}\n".encode() + block + b"\n"


ARC_V1_RECORDS = [
    record("filedesc://old.arc 0.0.0.0 19961104000000 text/plain", b"1 0 Test\nURL\n"),
    record(
        "http://a.example/b c 192.0.2.1 199611041422 text/html; charset=x",
        HTTP_HEADERS + PAGE_BODY,
    ),
    record("ftp://a.example/f - 19961399000000 no-type", PAGE_BODY),
    record(
        "http://a.example/small 192.0.2.1 19961104142103 text/html",
        HTTP_HEADERS + b"tiny",
    ),
]
ARC_V2_RECORDS = [
    record(
        "filedesc://new.arc 0.0.0.0 20050101000000 text/plain 200 - - 0 new.arc",
        b"2 0 Test\n",
    ),
    record(
        "http://b.example/ - 20050102030405 text/html 301 f00d /to 99 new.arc",
        HTTP_HEADERS + PAGE_BODY,
    ),
    record(
        "http://b.example/small - 20050102030406 text/html 200 - - 9 new.arc",
        HTTP_HEADERS + b"tiny",
    ),
]


def write_arc_folder(tmp_path, **files: bytes) -> str:
    (tmp_path / "arc").mkdir()
    for name, content in files.items():
        (tmp_path / "arc" / name).write_bytes(content)
    return str(tmp_path / "arc")


def both_versions(spark, tmp_path):
    compressed = b"".join(map(gzip.compress, ARC_V2_RECORDS))
    return read_arc(
        spark,
        write_arc_folder(
            tmp_path, old=b"".join(ARC_V1_RECORDS), new=compressed, empty=b""
        ),
    )


def test_header_lines_are_parsed_by_arc_version(spark, tmp_path):
    pages_df = both_versions(spark, tmp_path).filter(F.col("payload") == PAGE_BODY)
    columns = "version", "offset", "url", "content_type", "status", "location"
    assert collect_row_counts(pages_df, *columns) == Counter(
        [
            (
                1,
                len(ARC_V1_RECORDS[0]),
                "http://a.example/b c",
                "text/html; charset=x",
                None,
                None,
            ),
            (
                1,
                len(ARC_V1_RECORDS[0] + ARC_V1_RECORDS[1]),
                "ftp://a.example/f",
                "no-type",
                None,
                None,
            ),
            (2, len(ARC_V2_RECORDS[0]), "http://b.example/", "text/html", "301", "/to"),
        ]
    )


def test_ids_dates_types_and_digests_are_synthesised(spark, tmp_path):
    arc_df = both_versions(spark, tmp_path).withColumns(
        {"record_id": F.lit(1), "count": F.lit(2)}
    )
    rows_by_url = {row.url: row for row in convert_arc_to_warc(arc_df).collect()}
    assert {url: (row.record_type, row.date) for url, row in rows_by_url.items()} == {
        "filedesc://old.arc": ("metadata", "1996-11-04T00:00:00Z"),
        "http://a.example/b%20c": ("response", "1996-11-04T14:22:00Z"),
        "ftp://a.example/f": ("resource", "1970-01-01T00:00:00Z"),
        "http://a.example/small": ("response", "1996-11-04T14:21:03Z"),
        "filedesc://new.arc": ("metadata", "2005-01-01T00:00:00Z"),
        "http://b.example/": ("revisit", "2005-01-02T03:04:05Z"),
        "http://b.example/small": ("response", "2005-01-02T03:04:06Z"),
    }
    original = rows_by_url["http://a.example/b%20c"]
    revisit = rows_by_url["http://b.example/"]
    expected_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"file:{tmp_path}/arc/old#{len(ARC_V1_RECORDS[0])}"
    )
    assert original.record_id == revisit.refers_to == f"<{expected_id.urn}>"
    assert original.payload_digest == revisit.payload_digest == f"sha256:{PAGE_DIGEST}"
    assert (revisit.http_headers, revisit.payload) == (HTTP_HEADERS, b"")


def test_written_warc_files_are_valid_and_round_trip(spark, tmp_path):
    converted_df = convert_arc_to_warc(both_versions(spark, tmp_path))
    write_warc(converted_df, str(tmp_path / "warc"))
    stored_df = read_warc(spark, str(tmp_path / "warc"))
    assert collect_row_counts(stored_df, *converted_df.columns) == collect_row_counts(
        converted_df, "*"
    )

    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("warc/*.warc.gz")
    )
    for _ in ARC_V1_RECORDS + ARC_V2_RECORDS:
        header_bytes, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        size = int(headers["Content-Length"])
        block = remaining[:size]
        separator = remaining[size : size + 4]
        remaining = remaining[size + 4 :]
        assert (version, separator) == ("WARC/1.1", b"\r\n\r\n")
        assert (
            headers["WARC-Block-Digest"]
            == f"sha256:{hashlib.sha256(block).hexdigest()}"
        )
    assert remaining == b""

    revisits_df = index_captures(stored_df, F.col("url")).filter(
        "refers_to IS NOT NULL"
    )
    original_url = "http://a.example/b%20c"
    assert revisits_df.collect() == [
        ("http://b.example/", "revisit", len(PAGE_BODY), PAGE_DIGEST, original_url)
    ]


def test_reader_reports_corrupt_records_and_continues(spark, tmp_path):
    bad_length_record = (
        b"http://c.example/ - 20000101000000 a/b 3\nmore than three\nlines\n"
    )
    corrupt = b"".join(
        [
            b"stray\nbytes\n",
            ARC_V1_RECORDS[3],
            bad_length_record,
            ARC_V1_RECORDS[3],
            ARC_V1_RECORDS[1][:-50],
        ]
    )
    truncated = (
        gzip.compress(ARC_V1_RECORDS[3]) + gzip.compress(ARC_V1_RECORDS[1])[:-30]
    )
    arc_df = read_arc(spark, write_arc_folder(tmp_path, damaged=corrupt, cut=truncated))
    expected_errors = [
        "no header line",
        "does not end as declared",
        "shorter than declared",
    ]
    expected_errors += ["broken compression"]
    assert Counter(row.problem for row in arc_df.collect()) == Counter(
        [None] * 3 + expected_errors
    )
    assert collect_row_counts(convert_arc_to_warc(arc_df), "record_type") == {
        ("response",): 3,
        ("metadata",): 4,
    }


def test_handles_duplicates_with_tied_timestamps_and_large_or_empty_payloads(
    spark, tmp_path
):
    header_template = "http://d.example/{} - 20000101000000 text/html"
    blocks = [HTTP_HEADERS + PAGE_BODY] * 500 + [
        HTTP_HEADERS + b"x" * (2**24 + 5),
        HTTP_HEADERS,
    ]
    content = b"".join(
        record(header_template.format(n), block) for n, block in enumerate(blocks)
    )
    arc_df = read_arc(spark, write_arc_folder(tmp_path, a=content))
    write_warc(convert_arc_to_warc(arc_df), str(tmp_path / "warc"))
    index_df = index_captures(read_warc(spark, str(tmp_path / "warc")), F.col("url"))
    assert collect_row_counts(index_df, "record_type", "payload_bytes") == {
        ("revisit", len(PAGE_BODY)): 499,
        **{("response", size): 1 for size in (len(PAGE_BODY), 2**24 + 5, 0)},
    }


def test_empty_archive(spark, tmp_path):
    write_warc(
        convert_arc_to_warc(read_arc(spark, write_arc_folder(tmp_path, a=b""))),
        str(tmp_path / "warc"),
    )
    assert (
        index_captures(read_warc(spark, str(tmp_path / "warc")), F.col("url")).collect()
        == []
    )
