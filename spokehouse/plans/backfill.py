"""Backfill a range of months, validating as much as possible before the first write."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.errors import HeaderDriftError, LoadError
from spokehouse.functions.months import month_range
from spokehouse.operators.audits import summarize_load
from spokehouse.operators.cleaning import TripRules
from spokehouse.operators.file_checks import header_drift
from spokehouse.plans import loading
from spokehouse.plans.checks import CheckResults, run_checks
from spokehouse.plans.refresh import full_refresh
from spokehouse.sources.csv_records import read_headers
from spokehouse.sources.deliveries import filter_archives_by_month
from spokehouse.warehouse import Snapshot, Warehouse
from spokehouse.warehouse.tables import RAW

log = logging.getLogger(__name__)

# Key in `notes` under which an unfinished backfill stores a checkpoint for each published month.
_CHECKPOINTS_KEY = "backfill_receipts"


@dataclass(frozen=True)
class BackfillReport:
    """Stored row counts per month, plus the check results if the models were built."""

    rows_per_month: DataFrame
    checks: CheckResults | None


def backfill(
    warehouse: Warehouse,
    archives: DataFrame,
    first_month: str,
    last_month: str,
    build: bool = False,
    months_per_write: int = 12,
    before_publish: Callable[[str], None] = lambda month: log.info(
        "publishing %s", month
    ),
    rules: TripRules | None = None,
    columns_from_header: bool = False,
) -> BackfillReport:
    """Overwrite every month in an inclusive range; with `build`, also rebuild and check all models.

    Nothing is written unless all months have archives and all headers match the raw table exactly.
    Up to `months_per_write` months are then parsed in one Spark job and published one by one,
    oldest first. The first month that fails aborts the backfill with a `LoadError`. A rerun skips
    the months that were already published, unless their archives or rows have changed since.

    Passing trip validation `rules` implies `build`, and they apply to all later builds. See
    `loading.resolve_source_columns` for `columns_from_header`.
    """
    months = month_range(first_month, last_month)
    fingerprints = loading.require_archives(archives, months)
    initial_snapshot = warehouse.snapshot()
    files = filter_archives_by_month(archives, months)
    columns = loading.resolve_source_columns(
        initial_snapshot, files if columns_from_header else None
    )
    _require_matching_headers(files, columns)

    checkpoints = initial_snapshot.notes.get(_CHECKPOINTS_KEY, {})
    pending_months = [
        m
        for m in months
        if checkpoints.get(m) != _build_checkpoint(initial_snapshot, m, fingerprints[m])
    ]
    for month_group in batched(pending_months, months_per_write):
        base_snapshot = warehouse.snapshot()
        staged = loading.stage_archives(
            base_snapshot, archives, month_group, columns_from_header
        )
        for month in month_group:
            staged.require_sound(month)
            try:
                before_publish(month)
                _publish_month(warehouse, staged, month, fingerprints[month])
            except Exception as error:
                raise LoadError(month, str(error)) from error
        staged.report(base_snapshot)
    if build := build or rules is not None:
        full_refresh(warehouse, rules=rules)

    with warehouse.draft() as draft:
        draft.notes.pop(_CHECKPOINTS_KEY)
    final_snapshot = warehouse.snapshot()
    return BackfillReport(
        summarize_load(final_snapshot.read(RAW)),
        run_checks(final_snapshot) if build else None,
    )


def _require_matching_headers(files: DataFrame, columns: Sequence[str]) -> None:
    """Raise on header drift, including missing columns, which a single load fills with nulls."""
    drift = header_drift(read_headers(files), columns)
    message = F.format_string(
        "%s has %s column '%s'", "file_name", "problem", "column_name"
    )
    examples = drift.groupBy("source_month", "problem").agg(
        F.min(message).alias("finding")
    )
    if messages := sorted(row.finding for row in examples.collect()):
        raise HeaderDriftError("; ".join(messages))


def _publish_month(
    warehouse: Warehouse, staged: loading.StagedArchives, month: str, fingerprint: int
) -> None:
    with warehouse.draft() as draft:
        staged.publish(draft, [month])
        draft.notes.setdefault(_CHECKPOINTS_KEY, {})[month] = _build_checkpoint(
            draft, month, fingerprint
        )


def _build_checkpoint(snapshot: Snapshot, month: str, fingerprint: int) -> dict:
    return {"archives": fingerprint, "folders": snapshot.folders(RAW).get(month, [])}
