"""Queries that preview the impact of monthly reloads and apply them to the warehouse tables."""

from collections.abc import Iterator
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.months import MONTH_PATTERN
from spokehouse.operators import cleaning, reloads
from spokehouse.plans import refresh, reruns
from spokehouse.queries import trips
from spokehouse.queries.audits import HAS_MALFORMED_TIME_SQL
from spokehouse.queries.builds import build_scratch_warehouse
from spokehouse.queries.trips import IS_VALID_TRIP_SQL, coordinate_sql, time_sql
from spokehouse.runtime import create_literal_df
from spokehouse.schemas import COORDINATE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import DAILY_MART, RAW, STATION_MONTHLY, TRIPS

_COLUMNS = ", ".join(TRIP_COLUMNS)
_HAS_MALFORMED_COORDINATE_SQL = " OR ".join(
    f"{name} <> '' AND {coordinate_sql(name)} IS NULL" for name in COORDINATE_COLUMNS
)
IS_MALFORMED_SQL = f"""(
    {HAS_MALFORMED_TIME_SQL} OR {IS_VALID_TRIP_SQL} AND ({_HAS_MALFORMED_COORDINATE_SQL}))"""
_VALID_RUNS_SQL = f"""(
    SELECT * FROM month_runs WHERE regexp_full_match(source_month, '{MONTH_PATTERN}'))"""
_ACCEPTED_RUNS_SQL = f"""(
    SELECT * FROM {_VALID_RUNS_SQL} WHERE run_id NOT IN (
        SELECT run_id FROM trip_reloads WHERE {IS_MALFORMED_SQL}))"""


def _reloaded_raw_sql(runs_sql: str) -> str:
    """Build a subquery for each month's rows from its latest run, or its raw rows if it has no run."""
    return f"""(
    WITH last_runs AS (SELECT source_month, max(run_id) AS run_id FROM {runs_sql} GROUP BY ALL)
    SELECT source_month, {_COLUMNS} FROM last_runs JOIN trip_reloads USING (run_id)
    UNION ALL
    SELECT source_month, {_COLUMNS} FROM trips_raw ANTI JOIN last_runs USING (source_month))"""


def _old_and_new_sql(runs_sql: str) -> str:
    """Build a subquery for the rows each run replaces and inserts, distinguished by `is_new`."""
    return f"""(
    WITH r AS (
        SELECT run_id, source_month,
               lag(run_id) OVER (PARTITION BY source_month ORDER BY run_id) AS earlier
        FROM {runs_sql})
    SELECT run_id, source_month, true AS is_new, {_COLUMNS} FROM r JOIN trip_reloads USING (run_id)
    UNION ALL
    SELECT r.run_id, source_month, false, {_COLUMNS}
    FROM r JOIN trip_reloads ON trip_reloads.run_id = earlier
    UNION ALL
    SELECT run_id, source_month, false, {_COLUMNS}
    FROM r JOIN trips_raw USING (source_month) WHERE earlier IS NULL)"""


_RELOADED_TRIPS_SQL = trips.trips_sql(_reloaded_raw_sql(_ACCEPTED_RUNS_SQL))


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed values that would cause a reloaded batch to fail cleaning."""
    return cleaning.count_malformed_values(
        dataset.trip_reloads(spark, data_dir), "run_id"
    )


MALFORMED_VALUES_SQL = f"""
    SELECT run_id, column_name, raw_value, count(*) AS row_count
    FROM (SELECT run_id, unnest({list(TIME_COLUMNS + COORDINATE_COLUMNS)}) AS column_name,
                 unnest([{", ".join(TIME_COLUMNS + COORDINATE_COLUMNS)}]) AS raw_value
          FROM trip_reloads)
    WHERE raw_value <> '' AND if(column_name IN {TIME_COLUMNS}, {time_sql("raw_value")} IS NULL,
                                 {coordinate_sql("raw_value")} IS NULL)
    GROUP BY ALL"""


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unchanged, added and removed raw rows for each reload."""
    return reloads.reload_diff(
        dataset.raw_trips(spark, data_dir), *_read_run_tables(spark, data_dir)
    )


RELOAD_DIFF_SQL = f"""
    WITH sides AS {_old_and_new_sql(_VALID_RUNS_SQL)},
    old_rows AS (SELECT run_id, {_COLUMNS} FROM sides WHERE NOT is_new),
    new_rows AS (SELECT run_id, {_COLUMNS} FROM sides WHERE is_new),
    added AS (FROM new_rows EXCEPT ALL FROM old_rows),
    removed AS (FROM old_rows EXCEPT ALL FROM new_rows)
    SELECT run_id, source_month,
           (SELECT count(*) FROM old_rows WHERE run_id = r.run_id) AS rows_before,
           (SELECT count(*) FROM new_rows WHERE run_id = r.run_id) AS rows_after,
           (SELECT count(*) FROM (FROM old_rows INTERSECT ALL FROM new_rows)
            WHERE run_id = r.run_id) AS rows_unchanged,
           (SELECT count(*) FROM added WHERE run_id = r.run_id) AS rows_added,
           (SELECT count(*) FROM removed WHERE run_id = r.run_id) AS rows_removed,
           (SELECT count(DISTINCT ride_id) FROM added SEMI JOIN removed USING (run_id, ride_id)
            WHERE run_id = r.run_id AND ride_id <> '') AS rides_changed
    FROM {_VALID_RUNS_SQL} r"""


def touched_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mart dates to recompute for each reload, including dates it removes."""
    return reloads.get_affected_dates(
        dataset.raw_trips(spark, data_dir), *_read_run_tables(spark, data_dir)
    )


TOUCHED_DATES_SQL = f"""
    SELECT run_id, source_month, {time_sql("started_at")}::DATE AS trip_date,
           count(*) FILTER (NOT is_new) AS old_trips, count(*) FILTER (is_new) AS new_trips
    FROM {_old_and_new_sql(_ACCEPTED_RUNS_SQL)} WHERE {IS_VALID_TRIP_SQL} GROUP BY ALL"""


def replace_raw_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the reloaded months in the raw table and return the full table."""
    return build_incremental_warehouse(spark, data_dir, reruns.replace_raw).read(RAW)


RELOADED_RAW_SQL = f"SELECT * FROM {_reloaded_raw_sql(_VALID_RUNS_SQL)}"


def incremental_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and overwrite one batch per run, and return the full trips table."""
    return build_incremental_warehouse(spark, data_dir, refresh.replace_trips).read(
        TRIPS
    )


RELOADED_TRIPS_SQL = f"SELECT * FROM {_RELOADED_TRIPS_SQL}"


def incremental_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dates affected by each run and return the full daily mart."""
    return build_incremental_warehouse(
        spark, data_dir, reruns.replace_trips_and_dates
    ).read(DAILY_MART)


RELOADED_DAILY_MART_SQL = trips.daily_mart_sql(_RELOADED_TRIPS_SQL)


def incremental_station_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute one batch of station subtotals per run and return the full table."""
    warehouse = Warehouse.scratch(spark)
    runs_df, reloads_df = _read_run_tables(spark, data_dir)
    with warehouse.draft() as draft:
        reruns.replace_stations(draft, dataset.raw_trips(spark, data_dir), None)
    accepted_runs = reruns.queued_runs(
        reloads.accepted_runs(runs_df, reloads_df), reloads_df
    )
    reruns.apply_runs(warehouse, accepted_runs, reruns.replace_stations)
    return warehouse.read(STATION_MONTHLY)


RELOADED_STATION_MONTHLY_SQL = trips.station_monthly_sql(_RELOADED_TRIPS_SQL)


def monthly_run_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, build and validate each triggered run, and report its status and resulting counts."""
    outcomes = reruns.run_sequence(
        build_scratch_warehouse(spark, data_dir), queued_runs(spark, data_dir)
    )
    return create_literal_df(
        spark,
        map(astuple, outcomes),
        """run_id bigint, source_month string, status string, raw_rows bigint, total_trips bigint,
        daily_rows bigint, station_rows bigint""",
    )


def _read_run_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dataset.month_runs(spark, data_dir), dataset.trip_reloads(spark, data_dir)


def queued_runs(spark: SparkSession, data_dir: str) -> Iterator[reruns.Run]:
    return reruns.queued_runs(*_read_run_tables(spark, data_dir))


def build_incremental_warehouse(
    spark: SparkSession, data_dir: str, change_fn: reruns.ChangeFn
) -> Warehouse:
    """Build a scratch warehouse by applying `change_fn` to the full raw table, then to each run."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as draft:
        change_fn(draft, dataset.raw_trips(spark, data_dir), None)
    reruns.apply_runs(warehouse, queued_runs(spark, data_dir), change_fn)
    return warehouse
