"""Write DataFrames to new Parquet directories and read a set of directories as one table."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokehouse.filesystem import FileSystem
from spokehouse.schemas import ERROR_COLUMN

# Spark's directory name for a null or empty partition value.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Sentinel partition value for the directories of an unpartitioned table.
WHOLE_TABLE = "*"
# A row group is the smallest unit a task can read. At the default 128 MB, a month of three million
# trips would be cleaned and aggregated by a single task.
_WRITE_OPTIONS = {"parquet.block.size": 16 << 20}


@dataclass(frozen=True)
class ParquetFolders:
    """A Parquet dataset made up of directories under `path`, keyed by partition value."""

    path: str
    schema: StructType
    partition_by: str | None
    folders: Mapping[str, list[str]]

    def read(self, spark: SparkSession) -> DataFrame:
        return self._scan(spark, self.schema)

    def files(self, spark: SparkSession) -> DataFrame:
        """Return the partition value, `file_path` and `file_size` of each file that has rows."""
        partition_schema = StructType(
            [field for field in self.schema if field.name == self.partition_by]
        )
        output_schema = partition_schema.add("file_path", "string").add(
            "file_size", "long"
        )
        return self._scan(
            spark, output_schema, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def _scan(
        self, spark: SparkSession, schema: StructType, *metadata_cols: str
    ) -> DataFrame:
        paths = [
            f"{self.path}/{name}" for names in self.folders.values() for name in names
        ]
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(0).select(*null_cols)
        df = (
            spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        )
        if metadata_cols:
            df = df.select("*", *metadata_cols)
        if "" in self.folders:
            df = df.fillna({self.partition_by: ""})
        return df.to(schema)

    def only(self, partitions: Collection[str]) -> ParquetFolders:
        selected = {
            value: names for value, names in self.folders.items() if value in partitions
        }
        return replace(self, folders=selected)

    def without(self, partitions: Collection[str]) -> ParquetFolders:
        return self.only(self.folders.keys() - set(partitions))

    def plus(self, other: ParquetFolders) -> ParquetFolders:
        merged = {
            value: self.folders.get(value, []) + other.folders.get(value, [])
            for value in sorted({*self.folders, *other.folders})
        }
        return replace(self, folders=merged)


@dataclass(frozen=True)
class Staged:
    """An uncommitted write, split into valid (`sound`) and invalid (`faulty`) rows."""

    sound: ParquetFolders
    faulty: ParquetFolders


def write_folders(df: DataFrame, path: str, partition_by: str | None) -> Staged:
    """Write `df` to a new directory under `path` without modifying existing data.

    In a partitioned write, rows with a non-null error column go to separate directories. This
    writes and validates the input in a single pass, and a directory listing shows which partitions
    contain invalid rows.
    """
    write_dir = f"write_id={datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    full_schema = df.schema.toNullable()
    schema = StructType([field for field in full_schema if field.name != ERROR_COLUMN])
    if partition_by is None:
        df.write.options(**_WRITE_OPTIONS).parquet(f"{path}/{write_dir}")
        valid_folders = {WHOLE_TABLE: [write_dir]}
        invalid_folders = {}
    else:
        has_error = (
            F.col(ERROR_COLUMN).isNotNull()
            if ERROR_COLUMN in df.columns
            else F.lit(False)
        )
        partition_value = F.coalesce(
            partition_by, F.raise_error(f"{partition_by} must not be null")
        )
        flagged_df = df.withColumns(
            {"faulty": has_error, partition_by: partition_value}
        )
        writer = flagged_df.write.options(**_WRITE_OPTIONS).partitionBy(
            "faulty", partition_by
        )
        writer.parquet(f"{path}/{write_dir}")
        fs = FileSystem(df.sparkSession, path)
        valid_folders = _list_partition_folders(fs, path, f"{write_dir}/faulty=false")
        invalid_folders = _list_partition_folders(fs, path, f"{write_dir}/faulty=true")
    return Staged(
        sound=ParquetFolders(path, schema, partition_by, valid_folders),
        faulty=ParquetFolders(path, full_schema, partition_by, invalid_folders),
    )


def row_counts(spark: SparkSession, versions: Sequence[ParquetFolders]) -> list[int]:
    """Count the rows in each version of a partitioned table with a single scan.

    Directories are immutable once written, so those shared between versions are scanned only once.
    """
    listings = [
        [(value, name) for value, names in version.folders.items() for name in names]
        for version in versions
    ]
    if not any(listings):
        return [0] * len(versions)
    table = versions[0]
    paths = sorted(
        {f"{table.path}/{name}" for listing in listings for _, name in listing}
    )
    df = spark.read.schema(table.schema).option("basePath", table.path).parquet(*paths)
    counts = df.groupBy(table.partition_by, "write_id").count().collect()
    folder_counts = {
        (value or "", f"write_id={write_id}"): count
        for value, write_id, count in counts
    }
    return [
        sum(folder_counts[value, name.partition("/")[0]] for value, name in listing)
        for listing in listings
    ]


def _list_partition_folders(
    fs: FileSystem, path: str, parent: str
) -> dict[str, list[str]]:
    partition_folders = {}
    for name in fs.names(f"{path}/{parent}/*=*"):
        value = unquote(name.partition("=")[2])
        partition_folders["" if value == _HIVE_DEFAULT_PARTITION else value] = [
            f"{parent}/{name}"
        ]
    return partition_folders
