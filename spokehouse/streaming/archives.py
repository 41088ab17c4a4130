"""Streaming ingestion of archives into the raw table and all downstream models.

Unlike the monthly load, the stream validates each file independently and appends it to its batch,
however late it arrives. It skips file names that any job has already loaded, so a corrected file
with the same name must be reloaded by the monthly job or a catch-up run.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators.cleaning import TripRules, audited_trips
from spokehouse.plans.loading import FILE_COLUMNS, resolve_source_columns
from spokehouse.plans.refresh import extend_models, trip_rules
from spokehouse.runtime import cached, run_concurrently, union_all
from spokehouse.schemas import ERROR_COLUMN
from spokehouse.sources import deliveries
from spokehouse.sources.csv_records import first_problem, read_records
from spokehouse.streaming.sink import start_publish_stream
from spokehouse.warehouse import Draft, Table, Warehouse
from spokehouse.warehouse.tables import LOADED_FILES, RAW

REJECTED_FILES = Table("refused_files")


def watch_folder(
    warehouse: Warehouse,
    folder: str,
    every: str | None = None,
    max_bytes: str | None = None,
) -> StreamingQuery:
    """Ingest a directory like `stream_archives`, also rejecting the zero-byte files Spark skips."""
    archives = deliveries.read_archive_stream(warehouse.spark, folder, max_bytes)
    return start_publish_stream(
        archives, warehouse, "archives", partial(_ingest_folder_batch, folder), every
    )


def stream_archives(
    archives: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Load valid archives into all tables atomically, and record why the others were rejected."""
    return start_publish_stream(archives, warehouse, "archives", _ingest_files, every)


def _ingest_folder_batch(folder: str, draft: Draft, files: DataFrame) -> None:
    empty_files = _exclude_recorded_files(
        draft, REJECTED_FILES, deliveries.list_empty_archives(draft.spark, folder)
    )
    _ingest_files(draft, files.unionByName(empty_files))


def _ingest_files(draft: Draft, files: DataFrame) -> None:
    new_files = _exclude_recorded_files(draft, LOADED_FILES, files)
    with cached(
        read_records(new_files, columns=resolve_source_columns(draft))
    ) as records:
        staged_rejections = draft.warehouse.stage(
            REJECTED_FILES, _find_rejected_files(records, trip_rules(draft))
        ).sound
        draft.append(REJECTED_FILES, staged_rejections)
        rejected_files = staged_rejections.read(draft.spark)
        valid_records = records.join(rejected_files, "file_name", "anti").drop(
            "file_name", "problem"
        )
        valid_files = new_files.select(*FILE_COLUMNS).join(
            rejected_files, "file_name", "anti"
        )
        run_concurrently(
            draft.spark,
            lambda: draft.append(RAW, valid_records),
            lambda: draft.append(LOADED_FILES, valid_files),
            lambda: extend_models(draft, valid_records),
        )


def _exclude_recorded_files(draft: Draft, table: Table, files: DataFrame) -> DataFrame:
    return (
        files.join(draft.read(table), "file_name", "anti")
        if draft.has(table)
        else files
    )


def _find_rejected_files(records: DataFrame, rules: TripRules) -> DataFrame:
    """Return one row per file that cannot be loaded or contains malformed values."""
    file_keys = ("file_name", "source_month")
    error_dfs = [
        records.select(*file_keys, "problem").filter(F.col("problem").isNotNull()),
        audited_trips(records, rules)
        .select(*file_keys, ERROR_COLUMN)
        .filter(F.col(ERROR_COLUMN).isNotNull()),
    ]
    reason = F.coalesce(first_problem(F.col("problem")), F.min(ERROR_COLUMN))
    return union_all(error_dfs).groupBy(*file_keys).agg(reason.alias("reason"))
