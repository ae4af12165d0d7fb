"""Destinations for gzipped line protocol batches, called from executors."""

import hashlib
import logging
import random
import time
import urllib.parse
import urllib.request
import uuid
from dataclasses import dataclass
from typing import Protocol
from urllib.error import HTTPError

from pyspark.sql import SparkSession

from emberline.credentials import Credentials
from emberline.files import HadoopFileSystem, resolve_arrow_filesystem

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "sensor_readings"

# HTTP status codes for a rejected payload and for rate limiting.
_BAD_BATCH_STATUS_CODES = (400, 413, 422)
_TOO_MANY_REQUESTS = 429


class Destination(Protocol):
    """Interface for batch destinations. Implementations must be picklable."""

    def send(self, body: bytes) -> None:
        """Send one compressed batch, raising on failure."""


@dataclass(frozen=True)
class HttpDestination:
    """The `/write` endpoint of an InfluxDB-compatible server.

    Rate limits, server errors and connection failures are retried with backoff. Permanently
    rejected batches go to the dead-letter destination `refused`, if set, so the stream can continue.
    """

    url: str
    database: str = DEFAULT_DATABASE
    credentials: Credentials | None = None
    refused: Destination | None = None
    timeout_seconds: float = 30
    pauses_seconds: tuple[float, ...] = (0.5, 1, 2, 4, 8, 16)

    def send(self, body: bytes) -> None:
        for backoff_seconds in self.pauses_seconds:
            try:
                return self._post(body)
            except OSError as error:
                if (
                    isinstance(error, HTTPError)
                    and _TOO_MANY_REQUESTS != error.code < 500
                ):
                    raise
            # Add jitter so that executors don't all retry at the same time.
            time.sleep(backoff_seconds * random.uniform(0.5, 1.5))
        return self._post(body)

    def _post(self, body: bytes) -> None:
        query = urllib.parse.urlencode({"db": self.database, "precision": "ms"})
        headers = {
            "Content-Encoding": "gzip",
            "Content-Type": "text/plain; charset=utf-8",
        }
        request = urllib.request.Request(
            f"{self.url.rstrip('/')}/write?{query}", body, headers
        )
        if self.credentials:
            self.credentials.sign(request)
        try:
            urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
        except HTTPError as error:
            if error.code not in _BAD_BATCH_STATUS_CODES or not self.refused:
                raise
            logger.warning("setting a batch aside in %s: %s", self.refused, error)
            self.refused.send(body)


@dataclass(frozen=True)
class FolderDestination:
    """A shared folder with one file per batch, named by content hash so retries are idempotent.

    On a cluster, `url` must be fully qualified; `open_destination` ensures this.
    """

    url: str
    database: str = DEFAULT_DATABASE

    @property
    def folder(self) -> str:
        return f"{self.url.rstrip('/')}/{self.database}"

    def send(self, body: bytes) -> None:
        filesystem, folder = resolve_arrow_filesystem(self.folder)
        filesystem.create_dir(folder)
        staging_path = f"{folder}/.{uuid.uuid4().hex}"
        with filesystem.open_output_stream(staging_path) as file:
            file.write(body)
        filesystem.move(
            staging_path,
            f"{folder}/{hashlib.blake2b(body, digest_size=16).hexdigest()}.gz",
        )


@dataclass(frozen=True)
class MirroredDestination:
    """A destination that sends each batch to `first`, then mirrors it to `copy`."""

    first: Destination
    copy: Destination

    def send(self, body: bytes) -> None:
        self.first.send(body)
        self.copy.send(body)


def open_destination(
    spark: SparkSession,
    url: str,
    database: str = DEFAULT_DATABASE,
    credentials: Credentials | None = None,
    refused_folder: str | None = None,
) -> HttpDestination | FolderDestination:
    """Return an HTTP destination for an HTTP(S) URL, otherwise a folder as resolved by Spark."""
    if url.startswith(("http://", "https://")):
        dead_letter = (
            open_destination(spark, refused_folder, database)
            if refused_folder
            else None
        )
        return HttpDestination(url, database, credentials, dead_letter)
    return FolderDestination(HadoopFileSystem(spark, url).qualified(url), database)
