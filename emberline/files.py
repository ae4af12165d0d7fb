"""File and directory operations on any file system accessible to the Spark session."""

import urllib.parse
import uuid

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root` that accepts paths as strings."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def scheme(self) -> str:
        return self._system.getUri().getScheme()

    def qualified(self, path: str) -> str:
        """Qualify `path` with its scheme and host so it resolves identically in any process."""
        is_mounted = self.scheme == "viewfs" and self.exists(path)
        resolve = self._system.resolvePath if is_mounted else self._system.makeQualified
        return resolve(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of the entries directly under `directory`."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def partition_values(self, directory: str, column: str) -> list[str]:
        """Return the sorted values of the `column=value` partitions directly under `directory`."""
        prefix = f"{column}="
        return [
            name.removeprefix(prefix)
            for name in self.names(directory)
            if name.startswith(prefix)
        ]

    def size_in_bytes(self, path: str) -> int:
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file atomically; fail if it already exists."""
        staging_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(staging_path, path)

    def publish(self, staging_path: str, path: str) -> None:
        """Atomically rename a fully written file or directory to `path`."""
        if self.exists(path):
            raise FileExistsError(path)
        if not self._system.rename(self._path(staging_path), self._path(path)):
            raise OSError(f"could not rename {staging_path} to {path}")

    def remove(self, path: str) -> None:
        """Delete a directory recursively. Use only on directories the caller created."""
        self._system.delete(self._path(path), True)


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and path, as tasks have no Spark session."""
    uri = urllib.parse.quote(path.replace("s3a://", "s3://", 1), safe=":/@")
    return FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)
