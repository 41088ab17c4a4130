"""Recovery scenarios: inject a failure between writes, restart the job and report the stored state.

Each restart reopens the warehouse, so it sees only what the failed job had published.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spokehouse.errors import LoadError
from spokehouse.functions.months import month_range
from spokehouse.operators.audits import count_rows_per_batch
from spokehouse.plans import loading, refresh
from spokehouse.plans.backfill import backfill
from spokehouse.plans.monthly import run_month
from spokehouse.queries.builds import BACKFILL_YEAR, build_scratch_warehouse
from spokehouse.runtime import create_literal_df
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import RAW

log = logging.getLogger(__name__)


class SimulatedFailure(Exception):
    """Raised to deliberately abort a job."""


def fail_at(failure_point: str) -> Callable[[str], None]:
    """Return a progress callback that raises `SimulatedFailure` at `failure_point`."""

    def on_progress(current_point: str) -> None:
        if current_point == failure_point:
            raise SimulatedFailure(f"stopped at {failure_point}")

    return on_progress


def monthly_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the monthly job after its raw write, then after its trips write, then let it complete.

    Returns the model inventory, which matches that of an uninterrupted run.
    """
    root = build_scratch_warehouse(spark, data_dir).root
    archives = dataset.archives(spark, data_dir)
    for step in ("raw", "trips"):
        try:
            run_month(Warehouse(spark, root), archives, after_step=fail_at(step))
        except SimulatedFailure as error:
            log.info("monthly run %s", error)
    warehouse = Warehouse(spark, root)
    run_month(warehouse, archives)
    return refresh.model_inventory(warehouse.snapshot())


def range_backfill_resume(
    spark: SparkSession, data_dir: str, stop_month: str = "202501"
) -> DataFrame:
    """Interrupt a backfill of the populated raw table while it loads `stop_month`, then resume it.

    Returns row counts per month before the backfill, at the interruption and after completion.
    """
    warehouse = Warehouse.scratch(spark)
    archives = dataset.archives(spark, data_dir)
    loading.overwrite_raw_table(warehouse, dataset.raw_trips(spark, data_dir))
    raw_before = warehouse.read(RAW)
    try:
        backfill(
            warehouse, archives, *BACKFILL_YEAR, before_publish=fail_at(stop_month)
        )
    except LoadError as error:
        if not isinstance(error.__cause__, SimulatedFailure):
            raise
        log.info("backfill stopped: %s", error)

    warehouse = Warehouse(spark, warehouse.root)
    raw_at_stop = warehouse.read(RAW)
    backfill(warehouse, archives, *BACKFILL_YEAR)
    row_counts = count_rows_per_batch(
        rows_before=raw_before, rows_at_stop=raw_at_stop, rows_after=warehouse.read(RAW)
    )
    months = create_literal_df(
        spark, zip(month_range(*BACKFILL_YEAR)), "source_month string"
    )
    return months.join(row_counts, "source_month", "full").fillna(0)
