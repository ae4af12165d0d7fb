"""Parquet tables whose writes can be retried after a crash without losing or duplicating rows.

Each write, called a load, is a `load=...` directory that is committed by a rename once complete.
Nothing is overwritten: a load's label encodes which earlier loads it supersedes.
"""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from emberline.files import HadoopFileSystem
from emberline.operators.keys import get_latest_per_key, filter_by_keys
from emberline.workspace import write_parquet

# Beyond this many loads, the most recent small loads are compacted into one.
MAX_LOADS = 24


class Load(NamedTuple):
    """A committed write that supersedes the earlier loads numbered `first` or higher.

    A rewrite keeps the number of the last load it read and increments `revision`, so it never
    supersedes a load that was committed while it was running.
    """

    number: int
    revision: int
    first: int
    name: str

    @property
    def label(self) -> str:
        return f"{self.number:012}_{self.revision:012}_{self.first}_{self.name}"

    @classmethod
    def parse(cls, label: str) -> "Load":
        *numbers, name = label.split("_", 3)
        return cls(*map(int, numbers), name)


class Table:
    """A single-writer Parquet table.

    Writing with the name of an existing load is a no-op, which makes micro-batch retries
    idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = HadoopFileSystem(spark, path)
        self._own_loads: set[Load] = set()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table. A retried batch passes its name as `before` to exclude its own write."""
        return self.stored(before)

    def stored(self, before: str | None = None) -> DataFrame:
        """Return all rows in the active loads, including superseded row versions."""
        return self._scan(self.loads(before)).drop("load")

    def read_load(self, name: str) -> DataFrame:
        """Return the rows written by the named load."""
        return self._scan([load for load in self.loads() if load.name == name]).drop(
            "load"
        )

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Atomically append `df` as a single load."""
        if not self.has(name):
            self.merge_small_loads()
            self._write(df, name)

    def replace(self, df: DataFrame, name: str | None = None) -> None:
        """Replace the table contents with `df`, keeping the old contents if evaluation fails."""
        if not self.has(name):
            self._write(df, name, self.loads())

    def compact(self) -> None:
        """Rewrite the table as a single load."""
        self.replace(self.read())

    def merge_small_loads(self) -> None:
        loads = self.loads()
        if len(loads) < MAX_LOADS:
            return
        # Start at the first load no larger than all newer ones combined, to limit write amplification.
        sizes = [self._files.size_in_bytes(self.folder(load)) for load in loads]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        small_loads = loads[min(next(start_indices, len(loads)), len(loads) - 2) :]
        self._write(self._merged(self._scan(small_loads)), None, small_loads)

    def publish(
        self, staging_dir: str, name: str, instead_of: Sequence[Load] | None = None
    ) -> None:
        """Commit `staging_dir` as a new load, or as a rewrite of the loads in `instead_of`."""
        existing_loads = self._all_loads()
        if instead_of:
            first = min(min(load.first, load.number) for load in instead_of)
            load = Load(instead_of[-1].number, instead_of[-1].revision + 1, first, name)
        else:
            number = existing_loads[-1].number + 1 if existing_loads else 0
            load = Load(number, int(instead_of is not None), number + 1, name)
        self._files.make_folder(self.path)
        self._files.publish(staging_dir, self.folder(load))
        self._own_loads.add(load)

    def has(self, name: str | None) -> bool:
        return any(load.name == name for load in self._all_loads())

    def loads(self, before: str | None = None) -> list[Load]:
        """Return the active loads, oldest first."""
        return _get_active_loads(
            [load for load in self._all_loads() if load.name != before]
        )

    def folder(self, load: Load) -> str:
        return f"{self.path}/load={load.label}"

    def retired_folders(self) -> list[str]:
        """Return the directories of superseded loads, which storage cleanup can delete."""
        loads = self._all_loads()
        return sorted(map(self.folder, set(loads) - set(_get_active_loads(loads))))

    def vacuum(self, grace_loads: int = 0) -> None:
        """Delete superseded loads, but only those written by this instance.

        Loads superseded by the latest `grace_loads` loads are kept, as readers may still use them.
        """
        loads = self._all_loads()
        loads_past_grace = loads[: max(len(loads) - grace_loads, 0)]
        for load in self._own_loads.intersection(loads_past_grace) - set(
            _get_active_loads(loads_past_grace)
        ):
            self._files.remove(self.folder(load))

    def _all_loads(self) -> list[Load]:
        return [
            Load.parse(label)
            for label in self._files.partition_values(self.path, "load")
        ]

    def _scan(self, loads: list[Load]) -> DataFrame:
        return scan_loads(
            self.spark, self.path, self.schema, [*map(self.folder, loads)]
        )

    def _write(
        self, df: DataFrame, name: str | None, instead_of: Sequence[Load] | None = None
    ) -> None:
        attempt_id = uuid.uuid4().hex
        existing_loads = self._all_loads()
        staging_dir = f"{self.path}/_drafts/{attempt_id}"
        write_parquet(df.select(self.schema.names), staging_dir)
        if self._all_loads()[-1:] != existing_loads[-1:]:
            raise RuntimeError(
                f"another writer has changed {self.path} in the meantime"
            )
        self.publish(staging_dir, name or attempt_id, instead_of)
        if len(existing_loads) > MAX_LOADS:
            self.vacuum(grace_loads=MAX_LOADS)

    def _merged(self, df: DataFrame) -> DataFrame:
        return df


class KeyedTable(Table):
    """Merge-on-read table with one row per key: the highest `version` wins, then the latest load.

    An upsert writes only the incoming rows. Superseded rows are filtered out on read and removed
    during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        version: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.keys = keys
        self.version = version

    def upsert(self, df: DataFrame, name: str | None = None) -> None:
        """Insert or replace rows by key. Rows in `df` that share a key must differ in `version`."""
        self.append(df, name)

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to the keys in `matching`."""
        df = self._scan(self.loads(before))
        return self._merged(
            df if matching is None else filter_by_keys(df, matching, self.keys)
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self.keys, [*self.version, "load"]).drop("load")


def scan_loads(
    spark: SparkSession, root: str, schema: StructType, load_dirs: list[str]
) -> DataFrame:
    """Read `load_dirs` under `root`, with each row's load label in the `load` column."""
    schema_with_load = StructType(list(schema)).add("load", "string")
    if not load_dirs:
        # limit(0) tells the optimizer the relation is empty, so it can prune downstream operators.
        return spark.createDataFrame([], schema_with_load).limit(0)
    reader = spark.read.schema(schema_with_load).option("basePath", root)
    return reader.parquet(*load_dirs).select(schema_with_load.names)


def _get_active_loads(loads: list[Load]) -> list[Load]:
    active_loads: list[Load] = []
    for load in loads:
        while active_loads and active_loads[-1].number >= load.first:
            active_loads.pop()
        active_loads.append(load)
    return active_loads


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the contents of the table at `path` with `df` and read the table back."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
