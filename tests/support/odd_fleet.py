"""Generate a small dataset dominated by edge cases.

All data is synthetic, including the deliberately corrupted messages and text. Timestamps are
coarse-grained so that ties and intervals exactly on a threshold are common. The data is skewed:
sensor 1 has about a third of all rows.
"""

import json
import random
from datetime import date
from pathlib import Path

from emberline.schemas import TABLE_SCHEMAS
from tests.support import avro
from tests.support.rows import (
    DAY,
    HOUR,
    INF,
    MINUTE,
    NAN,
    SECOND,
    deliver,
    march_epoch_millis,
)

TYPICAL_IDS = ["1"] * 5 + ["2", "3", "4", "5", "7", "007", "+7", "-8"]
EDGE_CASE_IDS = [
    None,
    "",
    " 7",
    "7\n",
    "7.0",
    "2147483648",
    "9",
    "10",
    "٣",
    "a b,c=d\\e\r",
    "倉庫",
]
EDGE_CASE_VALUES = [
    None,
    NAN,
    INF,
    -INF,
    -0.0,
    0.0,
    -127.0,
    85.0,
    1e-7,
    44.0,
    45.0,
    50.0,
    58.0,
]
EDGE_CASE_TIMES = [
    0,
    -1,
    -90 * MINUTE,
    2 * MINUTE,
    -400 * DAY,
    march_epoch_millis(4) + 4018 * DAY,
]
EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    'say "hi"\\',
    "tab\tline\nbell\x07 ",
    "😀" * 3,
    "long " * 4000,
]
EDGE_CASE_FLOATS = [
    None,
    NAN,
    INF,
    -0.0,
    2e23,
    1e23,
    5e-324,
    2.0**-44,
    1e-7,
    1.7e150,
    16e6,
    21.5,
    3.0,
]

WRITER_SCHEMAS = {
    1: avro.READING_FIELD_TYPES,
    2: {
        "battery": ["null", "int"],
        **avro.READING_FIELD_TYPES,
        "firmware": avro.NULLABLE_STRING,
    },
    -3: {
        "sensor_id": ["string", "null"],
        "reading_timestamp": "long",
        "reading_id": "int",
        "reading_value": ["null", "float"],
    },
    300: {"calibrated": "boolean", "sample": "bytes", **avro.READING_FIELD_TYPES},
}
OTHER_SCHEMAS = {
    12: {"uptime": "long"},
    13: {**avro.READING_FIELD_TYPES, "reading_id": "string"},
    14: WRITER_SCHEMAS[2],
}

LINE_PROTOCOL_SAMPLES = [
    None,
    "",
    "# m f=1 1",
    "m f=1 1",
    "m f=1 1",
    "m=x,b=2,a=1,b=3 f=1i,g=-2.5e-3,f=7 1741000000000",
    r"my\ m\,x,k\=1=v\\,z=a\nb\rc\q\\n f\ 1=-9223372036854775808i 0",
    "m,t=" + r"long\ " * 20_000 + " f=1E+2 9999999999999",
    "m," + ",".join(f"k{i % 900}=v{i}" for i in range(2000)) + " f=1 1",
    "m,倉=😀,～=x,😀=y f=007i 0000000000001",
    "m f=9223372036854775808i 1",
    "m f=1e999 1",
    "m f=NaN 1",
    "m f=NaN,f=1 1",
    'm f="a b" 1',
    "m f=+1 1",
    "m f=1. 1",
    "m f=1.5i 1",
    "m f=1d 1",
    "m f= 1",
    "m f=1, 1",
    "m =1 1",
    "m f=1=2 1",
    "m,t= f=1 1",
    "m,t f=1 1",
    "m,t=a=b f=1 1",
    ",t=a f=1 1",
    " m f=1 1",
    "m  f=1 1",
    "m f=1 1 ",
    "m f=1 1\n",
    "m f=1 -1",
    "m f=1 1741000000000000000",
    "m f=1",
    "m",
    "m\\",
]


def write_tables(output_dir: Path, tables: dict[str, list]) -> Path:
    """Write each table as a directory of two Parquet files. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        for file_rows in (rows[::2], rows[1::2]):
            deliver(output_dir / f"{name}.parquet", file_rows, schema)
    return output_dir


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    archived = _generate_readings(
        rng, range(-40, 2600), march_epoch_millis(3), march_epoch_millis(8)
    )
    for reading_id, reading in zip((2**31, -(2**31), 2**45, -(2**50)), archived):
        reading["reading_id"] = reading_id
    streamed = _generate_readings(
        rng, range(2590, 3900), march_epoch_millis(8), march_epoch_millis(10)
    )
    tables = {
        "archived_readings": archived
        + rng.choices(archived, k=100)
        + archived[500:501] * 200,
        "reading_messages": _generate_reading_messages(rng, streamed),
        "writer_schemas": [
            (
                schema_id,
                f"subject-{schema_id}",
                1,
                json.dumps(avro.record_schema(fields)),
            )
            for schema_id, fields in {**WRITER_SCHEMAS, **OTHER_SCHEMAS}.items()
        ],
        "smoke_messages": _generate_smoke_messages(rng, archived + streamed),
        "sensor_pressure": [
            (row_no, *row)
            for row_no, row in enumerate(
                [
                    (1, 99.0),
                    (7, 101.3),
                    (2, 98.0),
                    (2, None),
                    (None, 97.0),
                    (3, NAN),
                    (1, 100.5),
                ]
                + [(-8, 0.0), (10, INF), (2**31, 96.0), (99, 95.0)]
            )
        ],
        "pressure_changes": _generate_pressure_changes(rng, archived + streamed),
        "point_writes": _generate_point_writes(rng, archived),
        "spooled_lines": list(enumerate(LINE_PROTOCOL_SAMPLES)),
        "sensor_info": [
            (1, "TQ", "north", 5, 0, 0),
            (2, "TQ ", "north", 5, 9, 12),
            (3, None, None, 5, -15, 0),
            (4, "TQ", None, 5, 24, 13),
            (5, "tq", "south", 21, 10, -11),
            (7, None, "south", 30, 25, -11),
            (-8, "TQ", "north", None, None, 3),
            (9, "KX", "south", 777, 2**31 - 1, -(2**31)),
            *(
                (sensor_id, "KX", "south", sensor_id, 500, sensor_id)
                for sensor_id in range(100, 140, 3)
            ),
        ],
        "site_zones": _build_zones(),
        "sensor_inspections": [
            (
                inspection_id,
                rng.choice([1, 2, 3, 7, 99]),
                date(2025, 3, rng.randint(3, 7)),
                result,
            )
            for inspection_id, result in enumerate(
                rng.choices([True, False, False, None], k=60)
            )
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {
        "relay_messages": _generate_relay_messages(rng),
        "schema_registrations": _build_schema_registrations(tables["reading_messages"]),
    }


def _generate_relay_messages(rng: random.Random) -> list[tuple]:
    clock_skews = [0] * 12 + [5 * SECOND, 5 * SECOND + 1, 7 * HOUR, 4000 * DAY]
    messages = []
    for offset, reading in enumerate(
        _generate_readings(
            rng, range(5000, 5300), march_epoch_millis(8), march_epoch_millis(9)
        )[:-18]
    ):
        sent_at = reading["reading_timestamp"]
        payload = avro.write_message(
            reading | {"reading_timestamp": sent_at + rng.choice(clock_skews)}
        )
        messages.append((50, offset, sent_at, payload if offset % 40 else None))
    return messages


def _build_schema_registrations(messages: list[tuple]) -> list[tuple]:
    """Register schemas exactly at a mid-stream message, at the last one, and after the stream ends."""
    arrival_times = sorted(
        m[2] for m in messages if m[3] and m[3].startswith(avro.frame_message(2, b""))
    )
    end_time = max(message[2] for message in messages)
    return [
        (2, arrival_times[len(arrival_times) // 2]),
        (-3, end_time),
        (13, end_time),
        (300, end_time + 1),
        (99, 0),
    ]


def _random_timestamp(rng: random.Random, start: int, end: int) -> int:
    return rng.randrange(start, end, 5 * MINUTE)


def _generate_readings(
    rng: random.Random, ids: range, start: int, end: int
) -> list[dict]:
    intervals = [
        0,
        1,
        5 * SECOND,
        30 * SECOND,
        30 * SECOND + 1,
        5 * MINUTE,
        30 * MINUTE,
        HOUR,
    ]
    readings = []
    for reading_id in ids:
        if not readings or rng.random() < 0.12:
            sensor_id = rng.choice(EDGE_CASE_IDS if rng.random() < 0.2 else TYPICAL_IDS)
            timestamp = _random_timestamp(rng, start, end)
            value = rng.choice([20.0, 21.5, 42.0])
        timestamp += rng.choice(intervals)
        if rng.random() < 0.4:
            value = round(
                value + rng.choice([-8, 8, rng.gauss(0, 1), rng.gauss(0, 1)]), 2
            )
        if rng.random() < 0.97:
            readings.append(
                {
                    "reading_id": reading_id,
                    "reading_guid": rng.choice([None, "", f"guid-{reading_id}"]),
                    "reading_timestamp": timestamp,
                    "reading_value": (
                        rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.08 else value
                    ),
                    "reading_description": (
                        rng.choice(EDGE_CASE_STRINGS) if rng.random() < 0.05 else None
                    ),
                    "sensor_id": sensor_id,
                }
            )
    for reading, timestamp in zip(readings[-18:], EDGE_CASE_TIMES * 3):
        reading["reading_timestamp"] = timestamp
    return readings


def _assign_partition_offsets(
    rng: random.Random, arrivals: list[tuple[int, bytes | None]]
) -> list[tuple]:
    """Assign offsets that have gaps, cross multiples of 2**16, and only roughly follow arrival order."""
    offsets = {0: 2**32 - 300, 1: 2**16 - 100, 5: 0}
    messages = []
    for broker_time, payload in sorted(
        arrivals, key=lambda pair: pair[0] + rng.randrange(20 * MINUTE)
    ):
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 30 + [2, 70_000])
        messages.append((partition, offsets[partition], broker_time, payload))
    return messages


def _generate_reading_messages(rng: random.Random, readings: list[dict]) -> list[tuple]:
    conflicting_duplicates = [
        {
            **r,
            "reading_timestamp": r["reading_timestamp"] + 5 * MINUTE,
            "reading_value": 61.0,
        }
        for r in rng.sample(readings, 80)
    ]
    extra_fields = {
        "battery": 80,
        "firmware": "v2",
        "calibrated": True,
        "sample": b"\x00\xff",
    }
    arrivals = []
    for reading in readings + rng.sample(readings, 60) + conflicting_duplicates:
        schema_id = rng.choice(list(WRITER_SCHEMAS))
        if rng.random() < 0.01:
            reading = {**reading, "sensor_id": b"7\xff\xe2\x82"}
        payload = avro.write_message(
            {**extra_fields, **reading}, schema_id, WRITER_SCHEMAS[schema_id]
        )
        if rng.random() < 0.08:
            payload = _corrupt_payload(rng, payload, reading)
        sent_at = min(
            max(reading["reading_timestamp"], march_epoch_millis(8)),
            march_epoch_millis(10),
        )
        arrivals.append(
            (sent_at + rng.choice([0, 0, 0, 5 * SECOND, 9 * SECOND, 7 * HOUR]), payload)
        )
    return _assign_partition_offsets(rng, arrivals)


def _corrupt_payload(rng: random.Random, payload: bytes, reading: dict) -> bytes | None:
    return rng.choice(
        [
            None,
            b"",
            payload[:4],
            payload[:5],
            payload[:-1],
            payload + b"trailing",
            b"\x01" + payload[1:],
            avro.frame_message(rng.choice([12, 13, 99, -1]), payload[5:]),
            avro.frame_message(1, b"\x02\x04" + payload[7:]),
            avro.write_message({**reading, "reading_id": 2**31}),
            avro.write_message({**reading, "reading_timestamp": avro.YEAR_10000_MS}),
            avro.write_message({**reading, "reading_timestamp": -(2**63)}),
        ]
    )


def _generate_smoke_messages(rng: random.Random, readings: list[dict]) -> list[tuple]:
    edge_case_payloads = [
        None,
        b"",
        b"7\r\n",
        b"\xef\xbb\xbf7",
        b"7\xff",
        b"\xf0\x9f\x98?\xed\xa0\x80",
        b"{}",
    ]
    time_deltas = [
        -10 * MINUTE - 1,
        -10 * MINUTE,
        0,
        10 * MINUTE,
        2 * HOUR,
        2 * HOUR + 1,
    ]
    arrivals = []
    for reading in rng.sample([r for r in readings if r["sensor_id"] is not None], 300):
        timestamp = reading["reading_timestamp"] + rng.choice(time_deltas)
        for _ in range(rng.randint(1, 4)):
            payload = (
                rng.choice(edge_case_payloads)
                if rng.random() < 0.1
                else reading["sensor_id"].encode()
            )
            arrivals.append((timestamp, payload))
            timestamp += rng.choice([0, SECOND, 5 * MINUTE, 5 * MINUTE + 1])
    alternating_alerts = [
        (march_epoch_millis(5) + i * 5 * MINUTE, b"%d" % (1 + i % 2)) for i in range(70)
    ]
    return _assign_partition_offsets(rng, arrivals + alternating_alerts)


def _generate_pressure_changes(rng: random.Random, readings: list[dict]) -> list[tuple]:
    timestamps = [reading["reading_timestamp"] for reading in rng.sample(readings, 90)]
    changes = [
        (
            change_id,
            rng.choice([1, 1, 1, 2, 3, 4, 7, None]),
            rng.choice(timestamps),
            rng.random() < 0.2,
            rng.choice(
                [None, NAN, 100.5, 100.5, 101.3, round(rng.uniform(95, 105), 1)]
            ),
        )
        for change_id in range(300)
    ]
    return changes + rng.sample(changes, 30)


def _generate_point_writes(rng: random.Random, readings: list[dict]) -> list[tuple]:
    names = [
        None,
        "",
        "sensor",
        "sensor",
        "temperature",
        "a b",
        "a,b=c\\",
        "a\nb\r",
        "～",
        "😀",
    ]
    integers = [None, 0, -5, 2**53 + 1, -(2**63)]

    def generate_pairs(values: list) -> list | None:
        size = rng.choice([None, 0, 1, 2, 5])
        return (
            size
            and [(rng.choice(names), rng.choice(values)) for _ in range(size)]
            or None
        )

    writes = []
    for write_id, reading in enumerate(rng.choices(readings[-250:], k=600)):
        tags = [("sensor", reading["sensor_id"])]
        floats = [("temperature", rng.choice([reading["reading_value"]] * 3 + [19.0]))]
        if rng.random() < 0.4:
            tags = rng.choice(
                [None, [], tags + (generate_pairs(names) or []), generate_pairs(names)]
            )
            floats = rng.choice(
                [
                    None,
                    [],
                    floats + (generate_pairs(EDGE_CASE_FLOATS) or []),
                    generate_pairs(EDGE_CASE_FLOATS),
                ]
            )
        measurement = rng.choice(["temperature_readings"] * 3 + ["odd name,rev=2\\\n"])
        timestamp = (
            reading["reading_timestamp"]
            if write_id > 3
            else march_epoch_millis(5, 12) + write_id - 2
        )
        writes.append(
            (write_id, measurement, timestamp, tags, floats, generate_pairs(integers))
        )
    return writes + rng.sample(writes, 40)


def _build_zones() -> list[tuple]:
    parents = {1: None, 2: 1, 3: 2, 4: 2, 5: 4, 10: 999, 11: 10, 30: 30, 31: 30}
    cycle_with_descendants = {20: 22, 21: 20, 22: 21, 23: 21, 19: 23}
    deep_chain = {zone: zone + 1 for zone in range(100, 119)} | {119: 1}
    long_cycle = {zone: 120 + (zone - 119) % 16 for zone in range(120, 136)}
    parent_by_zone = parents | cycle_with_descendants | deep_chain | long_cycle
    return [
        (zone, parent, "room", f"Room {zone % 7}")
        for zone, parent in parent_by_zone.items()
    ]
