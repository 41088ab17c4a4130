"""Data quality checks that run against every build."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from spokehouse.errors import ChecksFailedError
from spokehouse.operators.quality import (
    AcceptedValues,
    Check,
    NotNull,
    Unique,
    check_report,
)
from spokehouse.runtime import create_literal_df
from spokehouse.schemas import RIDER_TYPES
from spokehouse.warehouse import Snapshot, Table
from spokehouse.warehouse.tables import (
    DAILY_MART,
    RAW,
    STATION_MART,
    STATION_MONTHLY,
    TRIPS,
)

log = logging.getLogger(__name__)

STANDARD_CHECKS = (
    NotNull(RAW.name, "source_month"),
    NotNull(RAW.name, "ride_id"),
    NotNull(RAW.name, "started_at"),
    NotNull(TRIPS.name, "ride_id"),
    NotNull(TRIPS.name, "started_at"),
    Unique(TRIPS.name, "ride_id"),
    AcceptedValues(TRIPS.name, "member_casual", RIDER_TYPES),
    NotNull(STATION_MONTHLY.name, "source_month"),
    NotNull(STATION_MONTHLY.name, "start_station_name"),
    NotNull(STATION_MONTHLY.name, "trip_starts"),
    Unique(STATION_MONTHLY.name, "source_month|start_station_name"),
    NotNull(DAILY_MART.name, "trip_date"),
    NotNull(DAILY_MART.name, "total_trips"),
    Unique(DAILY_MART.name, "trip_date"),
    NotNull(STATION_MART.name, "start_station_name"),
    NotNull(STATION_MART.name, "trip_starts"),
    Unique(STATION_MART.name, "start_station_name"),
)

_RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class CheckResults:
    """Data quality results, with one row per executed check."""

    rows: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [row for row in self.rows if not row.passed]

    @property
    def passed(self) -> bool:
        return not self.failed

    def describe_failures(self) -> str:
        return "; ".join(
            f"{row.check_name} of {row.table_name}.{row.column_name}: {row.failures}"
            for row in self.failed
        )

    def raise_if_failed(self) -> None:
        if self.failed:
            raise ChecksFailedError(f"failed checks: {self.describe_failures()}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return create_literal_df(spark, self.rows, _RESULT_SCHEMA)


def run_checks(
    snapshot: Snapshot,
    checks: Sequence[Check] = STANDARD_CHECKS,
    external: Mapping[str, DataFrame] | None = None,
) -> CheckResults:
    """Run all checks, even if some fail. `external` supplies tables that are stored elsewhere."""
    tables = dict(external or {})
    for name in {check.table for check in checks} - tables.keys():
        tables[name] = snapshot.read(Table(name))
    results = CheckResults(check_report(tables, checks).collect())
    if not results.passed:
        log.warning("failed checks: %s", results.describe_failures())
    return results


def get_failing_rows(
    snapshot: Snapshot, results: CheckResults, checks: Sequence[Check] = STANDARD_CHECKS
) -> dict[Check, DataFrame]:
    """Return the violating rows or values for each of the `checks` that failed."""
    failed_keys = {
        (row.table_name, row.column_name, row.check_name) for row in results.failed
    }
    return {
        check: check.offenders(snapshot.read(Table(check.table)))
        for check in checks
        if (check.table, check.column, check.name) in failed_keys
    }
