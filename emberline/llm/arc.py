"""Reader for legacy ARC files, versions 1 and 2."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from emberline.llm.archive_files import read_block, read_records

# Old crawlers left spaces in URLs and content types, so the IP and date fields anchor the match.
_COMMON_FIELDS_PATTERN = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) (?P<content_type>.*?)"
)
_V2_FIELDS_PATTERN = (
    rb" (?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) \d+ \S+"
)
_LENGTH_PATTERN = rb" (?P<length>\d{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS_PATTERN + _LENGTH_PATTERN),
    2: re.compile(_COMMON_FIELDS_PATTERN + _V2_FIELDS_PATTERN + _LENGTH_PATTERN),
}
_TEXT_FIELDS = ("url", "ip", "date", "content_type", "status", "checksum", "location")


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files at `path` into one row per record, including `filedesc:` records.

    Each row has the source `file`, the `offset` in the decompressed file, the `version`, the header
    fields as strings, and the block split into `http_headers` and `payload`. Each `filedesc:` record
    sets the version for subsequent records. Corrupt records never fail the read: they are flagged
    in `problem`, and parsing resumes at the next header line. Empty files produce no rows.
    """
    fields = {"version": "int32", **dict.fromkeys(_TEXT_FIELDS, "string")}
    return read_records(spark, path, _parse_records, fields)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    version = 1
    skipping = False
    line = stream.readline()
    while line:
        record = {"offset": stream.tell() - len(line), "version": version}
        is_filedesc = line.startswith(b"filedesc:")
        if not (header := _match_header(line, version)):
            if line.strip() and not skipping:
                skipping = True
                yield {**record, "payload": line, "problem": "no header line"}
            line = stream.readline()
            continue

        record |= read_block(stream, int(header["length"]))
        if is_filedesc:
            record["version"] = version = (
                2 if record["payload"].startswith(b"2 ") else 1
            )
            header = _HEADER_PATTERNS[version].fullmatch(line) or header
        record |= {
            name: text.decode(errors="replace")
            for name, text in header.groupdict().items()
        }
        # A record is followed by a line feed, though some writers include it in the record length.
        line = stream.readline()
        if skipping := bool(line.strip()) and not _match_header(line, version):
            record["problem"] = "does not end as declared"
        yield record


def _match_header(line: bytes, version: int) -> re.Match | None:
    return _HEADER_PATTERNS[1 if line.startswith(b"filedesc:") else version].fullmatch(
        line
    )
