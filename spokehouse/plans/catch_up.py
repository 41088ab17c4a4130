"""Sync a warehouse with all delivered archives, detecting new and changed months automatically."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.cleaning import audited_trips
from spokehouse.plans import loading, refresh
from spokehouse.plans.monthly import RunReport, check_and_summarize
from spokehouse.schemas import ERROR_COLUMN
from spokehouse.sources.deliveries import read_archives
from spokehouse.warehouse import Snapshot, Warehouse
from spokehouse.warehouse.tables import LOADED_FILES, RAW, TRIPS


@dataclass(frozen=True)
class CatchUpReport:
    """The load result for each new or changed month, plus the post-load checks and summary."""

    loads: list[loading.MonthLoad]
    run: RunReport


def catch_up_folder(warehouse: Warehouse, folder: str) -> CatchUpReport:
    """Run `catch_up` on a folder. Archives of unchanged months are listed but not read."""
    spark = warehouse.spark
    archives = read_archives(spark, folder)
    return catch_up(
        warehouse, archives, lambda months: read_archives(spark, folder, months)
    )


def catch_up(
    warehouse: Warehouse,
    archives: DataFrame,
    read_months: Callable[[Sequence[str]], DataFrame] | None = None,
) -> CatchUpReport:
    """Load new and changed months and refresh their models in one commit, then run the checks.

    A month with an invalid file or malformed values is rejected and left unchanged, so the next
    run retries it. `read_months` optionally provides a cheaper scan pruned to the given months.
    """
    base_snapshot = warehouse.snapshot()
    months = changed_months(base_snapshot, archives)
    source = read_months(months) if read_months and months else archives
    staged = loading.stage_archives(base_snapshot, source, months)
    audited = audited_trips(
        staged.rows.read(warehouse.spark), refresh.trip_rules(base_snapshot)
    )
    cleaned = warehouse.stage(TRIPS, audited)
    errors = (
        cleaned.faulty.read(warehouse.spark)
        .groupBy("source_month")
        .agg(F.min(ERROR_COLUMN))
    )
    staged = staged.refusing(dict(errors.collect()))

    with warehouse.draft() as draft:
        staged.publish(draft, staged.sound_months)
        if base_snapshot.has(TRIPS) or not base_snapshot.has(RAW):
            refresh.store_trips(
                draft, cleaned.sound.only(staged.sound_months), staged.sound_months
            )
        else:
            refresh.replace_trips(draft, draft.read(RAW), None)
        refresh.update_aggregates(draft)
    return CatchUpReport(
        staged.report(base_snapshot), check_and_summarize(warehouse.snapshot())
    )


def changed_months(snapshot: Snapshot, archives: DataFrame) -> list[str]:
    """Return the months whose file names, modification times or sizes differ from the last load."""
    loaded = (
        loading.compute_fingerprints(snapshot.read(LOADED_FILES))
        if snapshot.has(LOADED_FILES)
        else {}
    )
    delivered = loading.compute_fingerprints(
        archives.filter(F.col("source_month").isNotNull())
    )
    return sorted(
        month
        for month, fingerprint in delivered.items()
        if loaded.get(month) != fingerprint
    )
