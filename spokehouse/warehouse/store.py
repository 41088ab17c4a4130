"""Atomic commits for plain Parquet tables, using the write-audit-publish pattern.

Overwriting a Parquet partition in place is not atomic, cannot empty a month and breaks concurrent
readers. Instead, Spark always writes to a new directory, and a small versioned JSON manifest lists
the directories that make up each table. Creating the next manifest is the only step visible to
readers, so a job that stops earlier leaves the tables unchanged. This module never deletes data;
`obsolete_folders` lists what a retention policy may remove.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.errors import ConcurrentWriteError, MissingTableError, SchemaChangeError
from spokehouse.filesystem import FileSystem
from spokehouse.runtime import create_scratch_dir
from spokehouse.warehouse.parquet import ParquetFolders, Staged, write_folders
from spokehouse.warehouse.tables import Table


class Warehouse:
    """The tables under one root directory. Supports concurrent readers and one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch space for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the currently published tables, isolated from later commits."""
        return Snapshot(self, self._latest_manifest())

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        return self.snapshot().read(table, partitions)

    def stage(self, table: Table, df: DataFrame) -> Staged:
        """Write data files for `table` without committing them."""
        return write_folders(df, f"{self.root}/{table.name}", table.partition_by)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Open a transaction that commits atomically if the block exits without an error."""
        draft = Draft(self, self._latest_manifest())
        yield draft
        manifest = draft.next_manifest()
        path = f"{self.root}/_manifests/{manifest['version']:012d}.json"
        if not self._files.create_text(path, json.dumps(manifest)):
            raise ConcurrentWriteError(f"another job has already published {path}")

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories left by replaced partitions and failed writes.

        The result includes running jobs' uncommitted writes, so delete only sufficiently old ones.
        """
        snapshot = self.snapshot()
        obsolete = []
        for name in self._files.names(f"{self.root}/[^_]*"):
            path = f"{self.root}/{name}"
            referenced_paths = {
                f"{path}/{folder}"
                for folder in chain(*snapshot.folders(Table(name)).values())
            }
            obsolete += self._unused(path, "write_id=*", referenced_paths)
        return obsolete

    def _unused(
        self, parent: str, pattern: str, referenced_paths: set[str]
    ) -> Iterator[str]:
        for name in self._files.names(f"{parent}/{pattern}"):
            folder = f"{parent}/{name}"
            if any(path.startswith(f"{folder}/") for path in referenced_paths):
                yield from self._unused(folder, "*=*", referenced_paths)
            elif folder not in referenced_paths:
                yield folder

    def _latest_manifest(self) -> dict[str, Any]:
        name = self._files.last_name(f"{self.root}/_manifests/*.json")
        if name is None:
            return {"version": 0, "tables": {}, "notes": {}}
        return json.loads(self._files.read_text(f"{self.root}/_manifests/{name}"))


class Snapshot:
    """A consistent view of all tables, plus the metadata (`notes`) that jobs need to resume."""

    def __init__(self, warehouse: Warehouse, manifest: dict[str, Any]):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.version: int = manifest["version"]
        self.notes: dict[str, Any] = manifest["notes"]
        self._tables = {
            name: ParquetFolders(
                f"{warehouse.root}/{name}",
                StructType.fromJson(entry["schema"]),
                entry["partition_by"],
                entry["folders"],
            )
            for name, entry in manifest["tables"].items()
        }

    def tables(self) -> list[Table]:
        return [
            Table(name, dataset.partition_by) for name, dataset in self._tables.items()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def folders(self, table: Table) -> dict[str, list[str]]:
        """Return the directories of each non-empty partition, or `{}` if the table is missing."""
        return dict(self._tables[table.name].folders) if self.has(table) else {}

    def stored(self, table: Table) -> ParquetFolders:
        if not self.has(table):
            raise MissingTableError(f"table {table.name} has not been built yet")
        return self._tables[table.name]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table or only the given partitions, pruning the rest before file listing."""
        dataset = self.stored(table)
        return (dataset if partitions is None else dataset.only(partitions)).read(
            self.spark
        )


class Draft(Snapshot):
    """A mutable snapshot whose reads include its own uncommitted writes.

    New data is either a DataFrame, which is written immediately, or previously staged directories.
    """

    def overwrite(self, table: Table, data: DataFrame | ParquetFolders) -> None:
        """Overwrite the entire table, including its schema, with `data`."""
        self._tables[table.name] = self._written(table, data)

    def replace(
        self,
        table: Table,
        data: DataFrame | ParquetFolders,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Drop `partitions` (all if None) and append `data`, creating the table if needed.

        Raises `SchemaChangeError` before writing if `data` does not match the table's schema.
        """
        existing = self._tables.get(table.name)
        if existing is None:
            self.overwrite(table, data)
            return
        if mismatched_cols := changed_columns(existing.schema, data.schema):
            raise SchemaChangeError(table.name, mismatched_cols)
        retained = existing.without(
            existing.folders if partitions is None else partitions
        )
        self._tables[table.name] = retained.plus(self._written(table, data))

    def append(self, table: Table, data: DataFrame | ParquetFolders) -> None:
        self.replace(table, data, partitions=())

    def next_manifest(self) -> dict[str, Any]:
        tables = {
            name: {
                "schema": dataset.schema.jsonValue(),
                "partition_by": dataset.partition_by,
                "folders": dataset.folders,
            }
            for name, dataset in self._tables.items()
        }
        return {"version": self.version + 1, "tables": tables, "notes": self.notes}

    def _written(
        self, table: Table, data: DataFrame | ParquetFolders
    ) -> ParquetFolders:
        return (
            data
            if isinstance(data, ParquetFolders)
            else self.warehouse.stage(table, data).sound
        )


def changed_columns(existing: StructType, incoming: StructType) -> list[str]:
    """Return the names of added, removed or retyped columns, ignoring order and nullability."""
    old, new = (
        {(f.name, f.dataType.simpleString()) for f in schema}
        for schema in (existing, incoming)
    )
    return sorted({name for name, _ in old ^ new})
