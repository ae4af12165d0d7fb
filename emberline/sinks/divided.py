"""Unbounded tables, partitioned by day or block so operations touch only relevant partitions."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emberline.files import HadoopFileSystem
from emberline.operators.keys import (
    get_latest_per_key,
    spread,
    tasks_needed,
    filter_by_keys,
)
from emberline.sinks.tables import MAX_LOADS, KeyedTable, Load, Table, scan_loads
from emberline.workspace import write_parquet


class PartitionedTable:
    """A table partitioned by `column`, which must be a date or an integer.

    Each partition is its own table. With `keys`, it has one row per key, like a `KeyedTable`.
    Writes are append-only and commit per partition; retrying under the same name after a crash
    writes the missing partitions. Another process may compact concurrently, and compacted
    partitions are read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_column: str,
        keys: Sequence[str] = (),
        version: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.column = partition_column
        self.keys = keys
        self.version = version
        self._files = HadoopFileSystem(spark, path)
        self._parts: dict[str, Table] = {}

    def parts(self) -> list[str]:
        """Return the partition values as strings."""
        return self._files.partition_values(self.path, self.column)

    def read(
        self,
        before: str | None = None,
        matching: DataFrame | None = None,
        parts: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read current rows from `parts` (default: all); see `KeyedTable.read` for other options."""
        return self._current(self._loads(parts, before), matching)

    def stored(self) -> DataFrame:
        """Return all rows in active loads, including superseded versions."""
        return self._scan(self._loads()).drop("load")

    def append(self, df: DataFrame, name: str | None = None) -> None:
        """Append `df`, superseding rows with the same keys and an equal or lower version."""
        self._add(df, name or uuid.uuid4().hex, instead_of=None)

    def fill(self, df: DataFrame) -> None:
        """Write the initial load, which must have one row per key; no-op if already initialized.

        Rows are not shuffled: each task writes a file to every partition it has rows for.
        """
        marker = f"{self.path}/_filled"
        if not self._files.exists(marker):
            self._add(df, "start", instead_of=[])
            self._files.write_text(marker, "")

    def compact(self, parts: Iterable[object] | None = None) -> None:
        """Compact the partitions in `parts` that have had writes since their last compaction."""
        self.rewrite(
            [
                partition
                for partition, loads in self._loads(parts).items()
                if not _is_compacted(loads)
            ]
        )

    def rewrite(
        self,
        parts: Sequence[str],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Apply `transform` to the current rows of `parts` and replace each partition atomically."""
        if existing_loads := self._loads(parts):
            staging_path = self._draft(
                transform(self._current(existing_loads)).hint("rebalance", self.column)
            )
            for partition, loads in existing_loads.items():
                folder = f"{staging_path}/{self.column}={partition}"
                self._files.make_folder(folder)
                self._part(partition).publish(folder, uuid.uuid4().hex, loads)
            self._files.remove(staging_path)

    def merge_small_loads(self, parts: Iterable[object]) -> None:
        """Merge small loads for writers that read `parts` often and can't wait for compaction."""
        for partition_table in map(self._part, parts):
            partition_table.merge_small_loads()
            partition_table.vacuum(grace_loads=MAX_LOADS)

    def retired_folders(self) -> list[str]:
        """Return folders the table no longer references, for storage cleanup to delete."""
        return [
            folder
            for partition in self.parts()
            for folder in self._part(partition).retired_folders()
        ]

    def vacuum(self) -> None:
        """Delete only the retired folders written by this instance."""
        for partition_table in self._parts.values():
            partition_table.vacuum()

    def _part(self, value: object) -> Table:
        if (partition := str(value)) not in self._parts:
            schema = StructType(
                [field for field in self.schema if field.name != self.column]
            )
            table_args = self.spark, f"{self.path}/{self.column}={partition}", schema
            keyed_table = self.keys and KeyedTable(*table_args, self.keys, self.version)
            self._parts[partition] = keyed_table or Table(*table_args)
        return self._parts[partition]

    def _loads(
        self, parts: Iterable[object] | None = None, before: str | None = None
    ) -> dict[str, list[Load]]:
        parts = self.parts() if parts is None else parts
        return {
            str(partition): loads
            for partition in parts
            if (loads := self._part(partition).loads(before))
        }

    def _scan(
        self, loads: dict[str, list[Load]], matching: DataFrame | None = None
    ) -> DataFrame:
        folders = [
            self._part(partition).folder(load)
            for partition in loads
            for load in loads[partition]
        ]
        df = scan_loads(self.spark, self.path, self.schema, folders)
        return df if matching is None else filter_by_keys(df, matching, self.keys)

    def _current(
        self,
        loads_by_partition: dict[str, list[Load]],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        needs_dedup = {
            partition: loads
            for partition, loads in loads_by_partition.items()
            if self.keys and not _is_compacted(loads)
        }
        skip_dedup = {
            partition: loads
            for partition, loads in loads_by_partition.items()
            if partition not in needs_dedup
        }
        if not needs_dedup:
            return self._scan(skip_dedup, matching).drop("load")
        latest = self._newest(self._scan(needs_dedup, matching))
        return (
            latest.union(self._scan(skip_dedup, matching)) if skip_dedup else latest
        ).drop("load")

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the latest row per key. Repartition large inputs so no task sorts a whole split."""
        keys = [*self.keys, self.column]
        order_by = [*self.version, "load"]
        if not (num_tasks := tasks_needed(df)):
            return get_latest_per_key(df, keys, order_by)
        if self.version:
            # Salt to handle skew: a load may hold too many versions of one key for a single task.
            salted = df.withColumn(
                "_salt", F.pmod(F.xxhash64(*self.version), F.lit(num_tasks))
            )
            salted_keys = [*keys, "_salt"]
            df = get_latest_per_key(
                spread(salted, salted_keys), salted_keys, order_by
            ).drop("_salt")
        return get_latest_per_key(spread(df, keys), keys, order_by)

    def _draft(self, df: DataFrame) -> str:
        staging_path = f"{self.path}/_drafts/{uuid.uuid4().hex}"
        write_parquet(df.select(self.schema.names), staging_path, self.column)
        return staging_path

    def _add(self, df: DataFrame, name: str, instead_of: list[Load] | None) -> None:
        staging_path = self._draft(df)
        for partition in self._files.partition_values(staging_path, self.column):
            if not self._part(partition).has(name):
                self._part(partition).publish(
                    f"{staging_path}/{self.column}={partition}", name, instead_of
                )
        self._files.remove(staging_path)


def _is_compacted(loads: list[Load]) -> bool:
    return len(loads) == 1 and loads[0].revision > 0
