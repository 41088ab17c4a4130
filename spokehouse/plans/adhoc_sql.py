"""Run parameterized ad hoc SQL queries against the models."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import marts
from spokehouse.operators.cleaning import clean_trips, valid_trips
from spokehouse.plans.refresh import trip_rules
from spokehouse.runtime import checkpoint
from spokehouse.schemas import TRIP_COLUMNS
from spokehouse.warehouse import Snapshot
from spokehouse.warehouse.tables import (
    DAILY_MART,
    RAW,
    STATION_MART,
    STATION_MONTHLY,
    TRIPS,
)

# The raw table, cleaned at query time. It exposes a loaded batch before its models are built.
STAGING_VIEW = "staged_trips"


def stored_views(snapshot: Snapshot) -> dict[str, DataFrame]:
    """Return all warehouse tables by name, plus the staging view if raw has the trip columns."""
    views = {table.name: snapshot.read(table) for table in snapshot.tables()}
    if RAW.name in views and set(TRIP_COLUMNS) <= set(views[RAW.name].columns):
        views[STAGING_VIEW] = clean_trips(views[RAW.name], trip_rules(snapshot))
    return views


def derived_views(raw: DataFrame) -> dict[str, DataFrame]:
    """Return the raw rows, the staging view and the four models, for use without a warehouse."""
    trips = valid_trips(raw)
    station_monthly = checkpoint(marts.station_subtotals(trips, "source_month"))
    return {
        RAW.name: raw,
        STAGING_VIEW: clean_trips(raw),
        TRIPS.name: trips,
        STATION_MONTHLY.name: station_monthly,
        DAILY_MART.name: marts.build_daily_mart(marts.daily_subtotals(trips)),
        STATION_MART.name: marts.build_station_mart(station_monthly),
    }


def run_sql(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register `views` as temp views and run a statement with named parameter markers (`:name`).

    Spark binds the values as literals after parsing, so they are never interpreted as SQL.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters or {}))
