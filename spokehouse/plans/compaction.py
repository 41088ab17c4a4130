"""Compact the small files produced by streaming writes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.runtime import session_settings, union_all
from spokehouse.warehouse import Snapshot, Table, Warehouse
from spokehouse.warehouse.parquet import WHOLE_TABLE

MIN_MEAN_FILE_BYTES = 16 << 20
_TARGET_FILE_BYTES = 256 << 20
# Matches the split size to a stored row group, the smallest unit that a task can read.
_SPLITS_PER_FILE = 16


def compact(warehouse: Warehouse, table: Table) -> list[str]:
    """Compact partitions with multiple files averaging under 16 MiB, and return their values.

    The rows are unchanged, as are the files of all other partitions. There is no shuffle: each
    task copies its share of one partition's files, at most about 512 MiB, into one new file.
    """
    with warehouse.draft() as draft:
        target_file_counts = {
            partition: max(total_bytes // _TARGET_FILE_BYTES, 1)
            for partition, file_count, total_bytes in file_sizes(draft, table).collect()
            if file_count > 1 and total_bytes < file_count * MIN_MEAN_FILE_BYTES
        }
        if target_file_counts:
            coalesced = (
                draft.read(table, [partition]).coalesce(n)
                for partition, n in target_file_counts.items()
            )
            with session_settings(draft.spark, _compaction_conf()):
                draft.replace(table, union_all(coalesced), target_file_counts)
    return sorted(target_file_counts)


def file_sizes(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the number of data `files` and their total `bytes` for each `partition` of a table."""
    partition_col = (
        F.col(table.partition_by) if table.partition_by else F.lit(WHOLE_TABLE)
    )
    files = snapshot.stored(table).files(snapshot.spark)
    return files.groupBy(partition_col.alias("partition")).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def _compaction_conf() -> dict[str, str]:
    return {
        # `coalesce` distributes splits by count, so they must be small and similar in size.
        "spark.sql.files.maxPartitionBytes": str(
            _TARGET_FILE_BYTES // _SPLITS_PER_FILE
        ),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.minPartitionNum": "1",
        # Otherwise a union of single-partition DataFrames runs as a single task.
        "spark.sql.unionOutputPartitioning": "false",
        # Each task writes to one partition directory, so the writer can skip sorting its rows.
        "spark.sql.maxConcurrentOutputFileWriters": "2",
    }
