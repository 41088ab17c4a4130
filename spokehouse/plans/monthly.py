"""The monthly job: load a month, refresh the models, run data quality checks and summarize.

The job is safe to interrupt and rerun at any point. Each step publishes atomically, and the step
that overwrites trips also records which aggregates are stale.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from spokehouse.operators import marts
from spokehouse.operators.cleaning import TripRules
from spokehouse.plans import refresh
from spokehouse.plans.checks import CheckResults, run_checks
from spokehouse.plans.loading import MonthLoad, load_month
from spokehouse.runtime import run_concurrently
from spokehouse.warehouse import Snapshot, Warehouse
from spokehouse.warehouse.tables import DAILY_MART, STATION_MART

log = logging.getLogger(__name__)

DEFAULT_MONTH = "202506"


@dataclass(frozen=True)
class RunReport:
    """Load and check results, plus the mart summary and latest days if all checks passed."""

    checks: CheckResults
    summary: Row | None = None
    latest_days: list[Row] | None = None
    load: MonthLoad | None = None


def run_month(
    warehouse: Warehouse,
    archives: DataFrame,
    month: str = DEFAULT_MONTH,
    full_refresh: bool = False,
    after_step: Callable[[str], None] = lambda step: log.info("published %s", step),
    rules: TripRules | None = None,
) -> RunReport:
    """Run the job for one month. Failed checks skip the summary but do not roll back any writes.

    `after_step` is called with the name of each published step: `raw`, then `trips` and
    `aggregates` or, in a full refresh, `models`. Changing the trip validation `rules` forces a
    full refresh, and the new rules apply to all later runs.
    """
    load = load_month(warehouse, archives, month)
    after_step("raw")
    if full_refresh or rules not in (None, refresh.trip_rules(warehouse.snapshot())):
        refresh.full_refresh(warehouse, rules=rules)
        after_step("models")
    else:
        refresh.refresh_trips(warehouse, month)
        after_step("trips")
        refresh.refresh_aggregates(warehouse)
        after_step("aggregates")
    return replace(check_and_summarize(warehouse.snapshot()), load=load)


def check_and_summarize(snapshot: Snapshot) -> RunReport:
    check_results = run_checks(snapshot)
    if not check_results.passed:
        return RunReport(check_results)
    daily_mart = snapshot.read(DAILY_MART)
    summary, latest_days = run_concurrently(
        snapshot.spark,
        marts.summarize_marts(daily_mart, snapshot.read(STATION_MART)).first,
        marts.latest_days(daily_mart).collect,
    )
    log.info("marts: %s; latest days: %s", summary, latest_days)
    return RunReport(check_results, summary, latest_days)
