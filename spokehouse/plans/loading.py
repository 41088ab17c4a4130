"""Ingest trips into the raw table as strings, one complete batch at a time.

A load atomically overwrites a month's partition and creates the table if it does not exist. Loads
are idempotent.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.errors import LoadError, MissingArchivesError, SchemaChangeError
from spokehouse.functions.months import is_month, require_month
from spokehouse.operators.audits import count_rows_per_batch
from spokehouse.runtime import run_concurrently
from spokehouse.schemas import ERROR_COLUMN, RAW_COLUMNS, TRIP_COLUMNS
from spokehouse.sources.csv_records import read_headers, read_records, with_faults
from spokehouse.sources.deliveries import filter_archives_by_month
from spokehouse.warehouse import Draft, ParquetFolders, Snapshot, Staged, Warehouse
from spokehouse.warehouse.tables import LOADED_FILES, RAW

log = logging.getLogger(__name__)

# Metadata recorded for each loaded archive.
FILE_COLUMNS = ("file_name", "modified_at", "size", "source_month")
# Column names reserved by the loading and storage layers, which source files cannot use.
_RESERVED_NAMES = (
    "",
    "source_month",
    "file_name",
    "problem",
    ERROR_COLUMN,
    "faulty",
    "write_id",
)


@dataclass(frozen=True)
class MonthOutcome:
    """The result of loading a month's CSV files: either `replaced` or `refused`."""

    source_month: str | None
    outcome: str
    files: int
    faulty_files: int


@dataclass(frozen=True)
class MonthLoad:
    """The result of loading a month's archives: either `loaded`, or `refused` with a `reason`."""

    source_month: str
    outcome: str
    files: int
    rows_replaced: int
    rows_stored: int
    reason: str | None


@dataclass(frozen=True)
class StagedArchives:
    """Unpublished `rows` and `files` for a set of months, with the reason for each rejection."""

    rows: ParquetFolders
    files: ParquetFolders
    refusals: Mapping[str, str]

    @property
    def sound_months(self) -> list[str]:
        return sorted(self.files.folders.keys() - self.refusals.keys())

    def refusing(self, new_rejections: Mapping[str, str]) -> "StagedArchives":
        return replace(self, refusals={**new_rejections, **self.refusals})

    def require_sound(self, month: str) -> None:
        if month in self.refusals:
            raise LoadError(month, self.refusals[month])

    def publish(self, draft: Draft, months: Sequence[str]) -> None:
        """Overwrite the raw rows and source file metadata for the given months."""
        draft.replace(RAW, self.rows.only(months), months)
        draft.replace(LOADED_FILES, self.files.only(months), months)

    def report(self, base_snapshot: Snapshot) -> list[MonthLoad]:
        """Log and return each month's load result, relative to the raw table in `base_snapshot`."""
        new_df = self.rows.read(base_snapshot.spark)
        old_df = (
            base_snapshot.read(RAW, self.files.folders)
            if base_snapshot.has(RAW)
            else new_df.limit(0)
        )
        counts = count_rows_per_batch(
            files=self.files.read(base_snapshot.spark), old_rows=old_df, new_rows=new_df
        )
        loads = []
        for month, file_count, old_count, new_count in sorted(counts.collect()):
            if reason := self.refusals.get(month):
                loads.append(
                    MonthLoad(month, "refused", file_count, 0, old_count, reason)
                )
            else:
                loads.append(
                    MonthLoad(month, "loaded", file_count, old_count, new_count, None)
                )
            log.log(
                logging.WARNING if reason or not new_count else logging.INFO,
                "%s",
                loads[-1],
            )
        return loads


def overwrite_raw_table(warehouse: Warehouse, raw: DataFrame) -> None:
    """Overwrite the entire raw table with rows that already have a `source_month`."""
    with warehouse.draft() as draft:
        draft.overwrite(RAW, raw.select(*RAW_COLUMNS))


def to_raw_batch(df: DataFrame, month: str) -> DataFrame:
    """Add `source_month` and align columns by name. Missing columns are null; extra ones raise."""
    if unknown_columns := sorted(set(df.columns) - set(TRIP_COLUMNS)):
        raise SchemaChangeError(RAW.name, unknown_columns)
    missing_columns = dict.fromkeys(
        set(TRIP_COLUMNS) - set(df.columns), F.lit(None).cast("string")
    )
    tagged = df.withColumns(
        {**missing_columns, "source_month": F.lit(require_month(month))}
    )
    return tagged.select(*RAW_COLUMNS)


def replace_raw_month(warehouse: Warehouse, month: str, df: DataFrame) -> None:
    """Overwrite a month's raw partition with string-typed rows. An empty DataFrame clears it."""
    with warehouse.draft() as draft:
        draft.replace(RAW, to_raw_batch(df, month), [month])


def load_month(
    warehouse: Warehouse,
    archives: DataFrame,
    month: str,
    columns_from_header: bool = False,
) -> MonthLoad:
    """Overwrite a month from its archives, or raise `LoadError` if any archive is invalid.

    See `resolve_source_columns` for `columns_from_header`.
    """
    base_snapshot = warehouse.snapshot()
    staged = stage_archives(
        base_snapshot, archives, [require_month(month)], columns_from_header
    )
    if not staged.files.folders:
        raise MissingArchivesError([month])
    staged.require_sound(month)
    with warehouse.draft() as draft:
        staged.publish(draft, [month])
    return staged.report(base_snapshot)[0]


def load_months(
    warehouse: Warehouse,
    archives: DataFrame,
    months: Sequence[str],
    columns_from_header: bool = False,
) -> list[MonthLoad]:
    """Overwrite each month whose archives exist and are all valid, and return the load results.

    While the table's schema has yet to be inferred from a header, months are tried one at a time
    in the given order. All remaining months are parsed in one Spark job.
    """
    pending_months = [require_month(month) for month in months]
    loads = []
    while pending_months:
        base_snapshot = warehouse.snapshot()
        group_size = (
            1
            if columns_from_header and not base_snapshot.has(RAW)
            else len(pending_months)
        )
        staged = stage_archives(
            base_snapshot, archives, pending_months[:group_size], columns_from_header
        )
        if staged.sound_months:
            with warehouse.draft() as draft:
                staged.publish(draft, staged.sound_months)
        pending_months = pending_months[group_size:]
        loads = loads + staged.report(base_snapshot)
    return loads


def load_csv_files(warehouse: Warehouse, files: DataFrame) -> list[MonthOutcome]:
    """Overwrite every month that has files, rejecting those with an invalid month value or file."""
    spark = warehouse.spark
    month_col = F.col("source_month")
    file_counts = files.groupBy(month_col).agg(
        F.count("*").alias("files"), is_month(month_col)
    )
    files_with_month = files.filter(month_col.isNotNull())
    columns = resolve_source_columns(warehouse.snapshot())
    staged, month_stats = run_concurrently(
        spark,
        lambda: _stage_records(warehouse, files_with_month, columns),
        file_counts.collect,
    )
    invalid_counts_df = (
        staged.faulty.read(spark)
        .groupBy(month_col)
        .agg(F.count_distinct(f"{ERROR_COLUMN}.file_name"))
    )
    invalid_file_counts = dict(invalid_counts_df.collect())

    outcomes = []
    for month, file_count, is_valid in sorted(
        month_stats, key=lambda row: row.source_month or ""
    ):
        outcome = (
            "replaced" if is_valid and month not in invalid_file_counts else "refused"
        )
        outcomes.append(
            MonthOutcome(month, outcome, file_count, invalid_file_counts.get(month, 0))
        )
        log.log(
            logging.INFO if outcome == "replaced" else logging.WARNING,
            "%s",
            outcomes[-1],
        )
    valid_months = [
        result.source_month for result in outcomes if result.outcome == "replaced"
    ]
    with warehouse.draft() as draft:
        draft.replace(RAW, staged.sound.only(valid_months), valid_months)
    return outcomes


def require_archives(archives: DataFrame, months: Sequence[str]) -> dict[str, int]:
    """Return fingerprints by month, or raise `MissingArchivesError` listing all missing months."""
    fingerprints = compute_fingerprints(filter_archives_by_month(archives, months))
    if missing_months := [month for month in months if month not in fingerprints]:
        raise MissingArchivesError(missing_months)
    return fingerprints


def compute_fingerprints(files: DataFrame) -> dict[str, int]:
    """Return a hash of each month's file names, modification times and sizes."""
    return dict(
        files.groupBy("source_month")
        .agg(F.bit_xor(F.xxhash64(*FILE_COLUMNS)))
        .collect()
    )


def resolve_source_columns(
    snapshot: Snapshot, initial_files: DataFrame | None = None
) -> tuple[str, ...]:
    """Return the columns to load files into, taken from the raw table if it exists.

    A new table uses the 13 trip columns or, given `initial_files`, the header of the file whose
    name sorts first.
    """
    if snapshot.has(RAW):
        return tuple(
            name for name in snapshot.stored(RAW).schema.names if name != "source_month"
        )
    if initial_files is None:
        return TRIP_COLUMNS
    first_file_name = initial_files.agg(F.min("file_name")).first()[0]
    header = read_headers(
        initial_files.filter(F.col("file_name") == first_file_name)
    ).first()
    header_columns = dict.fromkeys(header and header.columns or ())
    return (
        tuple(name for name in header_columns if name not in _RESERVED_NAMES)
        or TRIP_COLUMNS
    )


def stage_archives(
    snapshot: Snapshot,
    archives: DataFrame,
    months: Sequence[str],
    columns_from_header: bool = False,
) -> StagedArchives:
    """Parse and stage the given months' archives without publishing, and flag invalid months."""
    warehouse = snapshot.warehouse
    files = filter_archives_by_month(archives, months)
    columns = resolve_source_columns(snapshot, files if columns_from_header else None)
    file_metadata = files.select(*FILE_COLUMNS).hint("rebalance", "source_month")
    staged_records, staged_files = run_concurrently(
        snapshot.spark,
        lambda: _stage_records(warehouse, files, columns),
        lambda: warehouse.stage(LOADED_FILES, file_metadata),
    )
    rejections = {}
    if staged_records.faulty.folders:
        errors = (
            staged_records.faulty.read(snapshot.spark)
            .groupBy("source_month")
            .agg(F.min(ERROR_COLUMN))
        )
        rejections = {month: ": ".join(error) for month, error in errors.collect()}
    return StagedArchives(staged_records.sound, staged_files.sound, rejections)


def _stage_records(
    warehouse: Warehouse, files: DataFrame, columns: tuple[str, ...]
) -> Staged:
    return warehouse.stage(RAW, with_faults(read_records(files, columns=columns)))
