"""Process a queue of triggered runs, each of which reloads one full month."""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.errors import InvalidMonthError, MalformedTextError
from spokehouse.operators import marts
from spokehouse.operators.cleaning import valid_trips
from spokehouse.plans import refresh
from spokehouse.plans.checks import run_checks
from spokehouse.plans.loading import to_raw_batch, replace_raw_month
from spokehouse.runtime import side_jobs
from spokehouse.warehouse import Draft, Snapshot, Warehouse
from spokehouse.warehouse.parquet import row_counts
from spokehouse.warehouse.tables import DAILY_MART, RAW, STATION_MART, TRIPS

log = logging.getLogger(__name__)

# Replaces the given batches (`None` for all) in its target tables, using their new raw rows.
ChangeFn = Callable[[Draft, DataFrame, Collection[str] | None], None]


@dataclass(frozen=True)
class Run:
    """A triggered run with its unvalidated month string and its raw rows."""

    run_id: int
    month: str
    full_refresh: bool
    rows: DataFrame


@dataclass(frozen=True)
class RunOutcome:
    """A run's status (`rejected`, `build_failed`, `tests_failed` or `ok`) and post-run counts."""

    run_id: int
    source_month: str
    status: str
    raw_rows: int
    total_trips: int
    daily_rows: int
    station_rows: int


def queued_runs(runs: DataFrame, reloads: DataFrame) -> Iterator[Run]:
    """Yield runs in `run_id` order. Only the queue (one row per run) is collected to the driver."""
    queue = runs.select("run_id", "source_month", "full_refresh").collect()
    for run_id, month, full_refresh in sorted(queue):
        rows = reloads.filter(F.col("run_id") == run_id).drop("run_id")
        yield Run(run_id, month, full_refresh, rows)


def replace_raw(draft: Draft, raw: DataFrame, months: Collection[str] | None) -> None:
    """Replace the given batches in the raw table only."""
    draft.replace(RAW, raw, months)


def replace_trips_and_dates(
    draft: Draft, raw: DataFrame, months: Collection[str] | None
) -> None:
    """Replace the given batches in the trips table and update the daily mart."""
    refresh.replace_trips(draft, raw, months)
    subtotals = marts.daily_subtotals(draft.read(TRIPS, months), "source_month")
    refresh.update_daily_mart(draft, subtotals, months)


def replace_stations(
    draft: Draft, raw: DataFrame, months: Collection[str] | None
) -> None:
    """Update the station subtotals and mart. Assumes `raw` contains no malformed values."""
    trips = valid_trips(raw, refresh.trip_rules(draft))
    refresh.update_station_mart(
        draft, marts.station_subtotals(trips, "source_month"), months
    )


def apply_runs(warehouse: Warehouse, runs: Iterable[Run], change_fn: ChangeFn) -> None:
    """Apply `change_fn` to each run's month in order and publish. Invalid runs change nothing."""
    for run in runs:
        try:
            with warehouse.draft() as draft:
                change_fn(draft, to_raw_batch(run.rows, run.month), [run.month])
        except (InvalidMonthError, MalformedTextError) as error:
            log.warning("run %s changes nothing: %s", run.run_id, error)


def run_sequence(warehouse: Warehouse, runs: Iterable[Run]) -> list[RunOutcome]:
    """Load, build and check each run in order on a built warehouse, continuing after failures.

    Each run's checks read the snapshot it published, so they can overlap with the next run's load.
    Counts are reused for unchanged data: the other raw batches and, after a failed load or build,
    the marts.
    """
    with side_jobs(warehouse.spark) as submit:
        pending, raw_versions, sizes_future = [], [], None
        for run in runs:
            failure = _load_and_build(warehouse, run)
            snapshot = warehouse.snapshot()
            if failure is None or sizes_future is None:
                sizes_future = submit(_mart_sizes, snapshot)
            pending.append(
                (run, submit(_resolve_run_status, failure, snapshot), sizes_future)
            )
            raw_versions.append(snapshot.stored(RAW))
        raw_counts = row_counts(warehouse.spark, raw_versions)
    return [
        RunOutcome(
            run.run_id,
            run.month,
            status_future.result(),
            raw_rows,
            *sizes_future.result()
        )
        for (run, status_future, sizes_future), raw_rows in zip(
            pending, raw_counts, strict=True
        )
    ]


def _load_and_build(warehouse: Warehouse, run: Run) -> str | None:
    """Execute a run and return its failure status, if any. Failed builds keep the new raw rows."""
    try:
        replace_raw_month(warehouse, run.month, run.rows)
        if run.full_refresh:
            refresh.full_refresh(warehouse)
        else:
            refresh.refresh_month(warehouse, run.month)
    except (InvalidMonthError, MalformedTextError) as error:
        log.warning("run %s failed: %s", run.run_id, error)
        return "rejected" if isinstance(error, InvalidMonthError) else "build_failed"
    return None


def _resolve_run_status(failure: str | None, after: Snapshot) -> str:
    return failure or ("ok" if run_checks(after).passed else "tests_failed")


def _mart_sizes(after: Snapshot) -> tuple[int, int, int]:
    """Return `total_trips`, `daily_rows` and `station_rows` for a `RunOutcome`."""
    summary = marts.summarize_marts(
        after.read(DAILY_MART), after.read(STATION_MART)
    ).first()
    return (
        summary.total_trips,
        summary.mart_trips_daily_rows,
        summary.mart_station_activity_rows,
    )
