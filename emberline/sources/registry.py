"""Schema registry clients that resolve a message's schema ID to its Avro schema.

Decoding tasks look up each ID on first use, so the registry is never loaded in full and a running
stream can use a schema as soon as it is registered.
"""

import json
import urllib.parse
import urllib.request
from collections.abc import Sequence
from dataclasses import dataclass
from http import HTTPStatus
from typing import Protocol
from urllib.error import HTTPError

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from emberline.credentials import Credentials
from emberline.files import HadoopFileSystem, resolve_arrow_filesystem
from emberline.formats.avro_schema import READING_SCHEMA, Layout, parse_reading_layout
from emberline.schemas import REGISTRY_TABLE_SCHEMA


class SchemaRegistry(Protocol):
    """Interface to look up and register writer schemas. Implementations must be picklable."""

    def layouts(self, schema_ids: Sequence[int]) -> dict[int, Layout | None]:
        """Map each registered ID in `schema_ids` to its layout, or None if not a reading schema."""

    def register(self, topic: str, schema: dict = READING_SCHEMA) -> int:
        """Register `schema` as the value schema of `topic` and return its ID.

        If an equal schema is already registered under any subject, its ID is reused.
        """


class RegistryTable:
    """Schema registry backed by a Parquet table. Only one process may register at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = HadoopFileSystem(spark, path).qualified(path)

    def __getstate__(self) -> dict:
        return {"path": self.path}

    def layouts(self, schema_ids: Sequence[int]) -> dict[int, Layout | None]:
        filesystem, path = resolve_arrow_filesystem(self.path)
        arrow_schema = pa.schema({"schema_id": "int64", "schema_json": "string"})
        dataset = ds.dataset(path, arrow_schema, "parquet", filesystem)
        matches = dataset.to_table(
            filter=ds.field("schema_id").isin(schema_ids), use_threads=False
        )
        return {
            row["schema_id"]: parse_reading_layout(row["schema_json"])
            for row in matches.to_pylist()
        }

    def register(self, topic: str, schema: dict = READING_SCHEMA) -> int:
        subject = f"{topic}-value"
        schema_json = F.lit(json.dumps(schema))
        existing_id = max_id = max_version = None
        if HadoopFileSystem(self.spark, self.path).exists(self.path):
            is_same_schema = F.to_json(F.try_parse_json("schema_json")) == F.to_json(
                F.parse_json(schema_json)
            )
            entries = self.spark.read.schema(REGISTRY_TABLE_SCHEMA).parquet(self.path)
            existing_id, max_id, max_version = entries.agg(
                F.min(F.when(is_same_schema, F.col("schema_id"))),
                F.max("schema_id"),
                F.max(
                    F.when(F.col("subject_name") == subject, F.col("subject_version"))
                ),
            ).first()
        if existing_id is not None:
            return existing_id
        schema_id = (max_id or 0) + 1
        self.spark.range(1, numPartitions=1).select(
            F.lit(schema_id).cast("bigint").alias("schema_id"),
            F.lit(subject).alias("subject_name"),
            F.lit((max_version or 0) + 1).alias("subject_version"),
            schema_json.alias("schema_json"),
        ).write.mode("append").parquet(self.path)
        return schema_id


@dataclass(frozen=True)
class RegistryService:
    """Client for the standard Kafka schema registry REST API.

    Only HTTP 404 marks an ID as unknown. Any other error fails the task, so a registry outage
    never causes valid messages to be quarantined.
    """

    url: str
    credentials: Credentials | None = None
    timeout_seconds: float = 30

    def layouts(self, schema_ids: Sequence[int]) -> dict[int, Layout | None]:
        layouts_by_id = {}
        for schema_id in schema_ids:
            try:
                layouts_by_id[schema_id] = parse_reading_layout(
                    self._call(f"schemas/ids/{schema_id}")["schema"]
                )
            except HTTPError as error:
                if error.code != HTTPStatus.NOT_FOUND:
                    raise
        return layouts_by_id

    def register(self, topic: str, schema: dict = READING_SCHEMA) -> int:
        subject = urllib.parse.quote(f"{topic}-value", safe="")
        return self._call(
            f"subjects/{subject}/versions", {"schema": json.dumps(schema)}
        )["id"]

    def _call(self, path: str, body: dict | None = None) -> dict:
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/{path}",
            json.dumps(body).encode() if body else None,
            {"Content-Type": "application/vnd.schemaregistry.v1+json"},
        )
        if self.credentials:
            self.credentials.sign(request)
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)
