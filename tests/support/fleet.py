"""Load a directory of recorded tables as Python rows to compute expected results by brute force."""

import json
import re
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import avro
from tests.support.rows import to_rows, group_rows, is_finite


def sensor_number(text: str | None) -> int | None:
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31
    ):
        return int(text)
    return None


def arrival(message: dict) -> tuple:
    return message["broker_time"], message["topic_partition"], message["topic_offset"]


def position(message: dict) -> tuple:
    return message["topic_partition"], message["topic_offset"]


def is_usable(reading: dict) -> bool:
    return reading["sensor_id"] is not None and is_finite(reading["reading_value"])


class Fleet:
    def __init__(self, data_dir: Path):
        self.path = str(data_dir)

    def table(self, name: str) -> list[dict]:
        return to_rows(pq.read_table(f"{self.path}/{name}.parquet"))

    @cached_property
    def schemas(self) -> dict[int, dict]:
        return {
            r["schema_id"]: json.loads(r["schema_json"])
            for r in self.table("writer_schemas")
        }

    @cached_property
    def messages(self) -> list[dict]:
        """Messages from the readings topic in arrival order, each with its decoding result."""
        return self.inspected("reading_messages")

    def inspected(self, *table_names: str) -> list[dict]:
        messages = sorted(
            (message for name in table_names for message in self.table(name)),
            key=arrival,
        )
        return [
            {**m, **avro.read_message(m["payload"], self.schemas)} for m in messages
        ]

    @cached_property
    def decoded(self) -> list[dict]:
        return [message for message in self.messages if message["reason"] is None]

    @cached_property
    def decoded_with_relays(self) -> list[dict]:
        return [
            m
            for m in self.inspected("reading_messages", "relay_messages")
            if not m["reason"]
        ]

    @cached_property
    def alerts(self) -> list[dict]:
        return [
            {**message, "sensor_id": message["payload"].decode(errors="replace")}
            for message in sorted(self.table("smoke_messages"), key=arrival)
            if message["payload"] is not None
        ]

    @cached_property
    def archive(self) -> list[dict]:
        return self.table("archived_readings")

    @cached_property
    def series(self) -> dict[str, list[dict]]:
        """Deduplicated archived readings with finite values, grouped by sensor in time order."""
        deduplicated = {
            r["reading_id"]: r for r in self.archive if is_usable(r)
        }.values()
        sorted_readings = sorted(
            deduplicated, key=lambda r: (r["reading_timestamp"], r["reading_id"])
        )
        return group_rows(sorted_readings, "sensor_id")

    @cached_property
    def sensors(self) -> dict[int, dict]:
        return {row["sensor_id"]: row for row in self.table("sensor_info")}

    @cached_property
    def _pressures(self) -> dict[int, float | None]:
        rows = sorted(self.table("sensor_pressure"), key=lambda row: row["row_no"])
        return {row["sensor_id"]: row["pressure"] for row in rows}

    def pressure(self, sensor_id: str | None) -> float | None:
        numeric_id = sensor_number(sensor_id)
        return None if numeric_id is None else self._pressures.get(numeric_id) or 0.0
