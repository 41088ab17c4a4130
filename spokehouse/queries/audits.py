"""Data quality queries: check results, failing rows and raw batch audits."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import audits, cleaning
from spokehouse.plans import refresh
from spokehouse.plans.checks import STANDARD_CHECKS, run_checks
from spokehouse.queries import trips
from spokehouse.queries.trips import (
    ELAPSED_SQL,
    IS_VALID_TRIP_SQL,
    TRIPS_SQL,
    read_trips,
    time_sql,
)
from spokehouse.schemas import RIDER_TYPES, TRIP_COLUMNS
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import RAW


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the models and run the 17 standard checks on them and on the raw table."""
    warehouse = Warehouse.scratch(spark)
    raw = dataset.raw_trips(spark, data_dir)
    refresh.full_refresh(warehouse, raw)
    return run_checks(warehouse.snapshot(), external={RAW.name: raw}).to_frame(spark)


def _check_sql(table: str, column: str, check: str) -> str:
    key = column.replace("|", ", ")
    violation_sql = {
        "not_null": f"FROM {table} WHERE {column} IS NULL",
        "unique": f"SELECT {key} FROM {table} GROUP BY ALL HAVING count({key.split()[-1]}) > 1",
        "accepted_values": f"SELECT DISTINCT {key} FROM {table} WHERE {key} NOT IN {RIDER_TYPES}",
    }
    return f"SELECT '{table}', '{column}', '{check}', count(*) FROM ({violation_sql[check]})"


DATA_QUALITY_REPORT_SQL = f"""
    WITH trips AS {TRIPS_SQL},
    station_activity_monthly AS ({trips.STATION_ACTIVITY_MONTHLY_SQL}),
    trips_daily AS ({trips.TRIPS_DAILY_SQL}),
    station_activity AS ({trips.STATION_ACTIVITY_SQL}),
    report(table_name, column_name, check_name, failures) AS (
        {" UNION ALL ".join(_check_sql(c.table, c.column, c.name) for c in STANDARD_CHECKS)})
    SELECT *, failures = 0 AS passed FROM report"""


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per loaded batch, with a grand total."""
    return audits.summarize_load(dataset.raw_trips(spark, data_dir))


LOAD_SUMMARY_SQL = """
    SELECT coalesce(batch, 'total') AS source_month, count(*) AS raw_rows
    FROM (SELECT source_month AS batch FROM trips_raw)
    GROUP BY ROLLUP (batch) ORDER BY batch NULLS LAST"""


def duplicate_ride_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate ride IDs, distinguishing exact duplicates from conflicting records."""
    return audits.find_duplicate_rides(dataset.raw_trips(spark, data_dir))


DUPLICATE_RIDE_IDS_SQL = f"""
    SELECT ride_id, count(*) AS occurrences, count(DISTINCT source_month) AS batches,
           min(source_month) AS first_batch, max(source_month) AS last_batch,
           count(DISTINCT ({", ".join(TRIP_COLUMNS)})) AS versions
    FROM {TRIPS_SQL} WHERE ride_id IS NOT NULL GROUP BY ride_id HAVING count(*) > 1"""


def missing_value_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail not-null checks on raw and cleaned trips."""
    return audits.find_missing_value_rows(dataset.raw_trips(spark, data_dir))


MISSING_VALUE_ROWS_SQL = f"""
    SELECT * EXCLUDE (offends) FROM (
        SELECT unnest(['trips_raw', 'trips_raw', 'trips_raw', 'trips']) AS table_name,
               unnest(['source_month', 'ride_id', 'started_at', 'ride_id']) AS column_name,
               unnest([source_month IS NULL, ride_id IS NULL, started_at IS NULL,
                       coalesce(ride_id, '') = '' AND {IS_VALID_TRIP_SQL}]) AS offends,
               source_month, ride_id, started_at, ended_at
        FROM trips_raw)
    WHERE offends"""


def unknown_rider_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw rider types outside the accepted values, which cleaning treats as unknown."""
    return audits.find_unknown_rider_values(dataset.raw_trips(spark, data_dir))


UNKNOWN_RIDER_VALUES_SQL = """
    SELECT member_casual AS raw_value, count(*) AS row_count,
           min(source_month) AS first_batch, max(source_month) AS last_batch
    FROM trips_raw WHERE lower(member_casual) NOT IN ('member', 'casual') GROUP BY ALL"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column per batch to detect empty columns and format drift."""
    return audits.profile_columns(dataset.raw_trips(spark, data_dir))


RAW_COLUMN_PROFILE_SQL = f"""
    SELECT source_month, column_name, count(*) AS row_count,
           count(*) FILTER (cell IS NULL) AS null_values,
           count(*) FILTER (cell = '') AS empty_values,
           count(DISTINCT nullif(cell, '')) AS distinct_values,
           min(length(nullif(cell, '')))::INT AS min_length,
           max(length(nullif(cell, '')))::INT AS max_length
    FROM (SELECT source_month, unnest({list(TRIP_COLUMNS)}) AS column_name,
                 unnest([{", ".join(TRIP_COLUMNS)}]) AS cell
          FROM trips_raw)
    GROUP BY ALL"""


def rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row dropped during cleaning, with its rejection reason."""
    return cleaning.rejected_rows(dataset.raw_trips(spark, data_dir))


HAS_MALFORMED_TIME_SQL = f"""(
    started_at <> '' AND {time_sql("started_at")} IS NULL
    OR ended_at <> '' AND {time_sql("ended_at")} IS NULL)"""

REJECTED_TRIPS_SQL = f"""
    SELECT source_month, ride_id, started_at, ended_at,
           CASE WHEN {HAS_MALFORMED_TIME_SQL} THEN 'malformed_time'
                WHEN coalesce(started_at, '') = '' THEN 'no_start'
                WHEN coalesce(ended_at, '') = '' THEN 'no_end'
                WHEN {ELAPSED_SQL} <= 0 THEN 'not_after_start'
                WHEN {ELAPSED_SQL} < 60000000 THEN 'too_short'
                ELSE 'too_long' END AS reason
    FROM trips_raw WHERE NOT {IS_VALID_TRIP_SQL}"""


def spillover_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts, dates and mean durations per batch for trips that started before its month."""
    return audits.spillover(read_trips(spark, data_dir))


SPILLOVER_REPORT_SQL = f"""
    SELECT source_month, count(*) AS trips, count(*) FILTER (early) AS spillover_trips,
           count(DISTINCT started_date) FILTER (early) AS spillover_dates,
           min(started_date) FILTER (early) AS earliest_spillover_date,
           avg(duration_seconds) FILTER (early) / 60 AS avg_spillover_minutes,
           avg(duration_seconds) FILTER (NOT early) / 60 AS avg_other_minutes
    FROM (SELECT *, strftime(started_at, '%Y%m') < source_month AS early FROM {TRIPS_SQL})
    GROUP BY ALL"""


def month_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly counts across the raw table, station subtotals and daily mart."""
    return audits.reconcile_months(dataset.raw_trips(spark, data_dir))


MONTH_RECONCILIATION_SQL = f"""
    WITH t AS (SELECT *, strftime(started_at, '%Y%m') AS began FROM {TRIPS_SQL})
    SELECT m.month,
           (SELECT count(*) FROM trips_raw WHERE source_month = m.month) AS raw_rows,
           (SELECT count(*) FROM trips_raw WHERE source_month = m.month AND NOT {IS_VALID_TRIP_SQL})
               AS rejected_rows,
           (SELECT count(*) FROM t WHERE source_month = m.month) AS batch_trips,
           (SELECT count(start_station_name) FROM t WHERE source_month = m.month)
               AS station_trip_starts,
           (SELECT count(*) FROM t WHERE source_month = m.month AND began <> m.month) AS moved_out,
           (SELECT count(*) FROM t WHERE source_month <> m.month AND began = m.month) AS moved_in,
           (SELECT count(*) FROM t WHERE began = m.month) AS calendar_trips
    FROM (SELECT source_month AS month FROM trips_raw UNION SELECT began FROM t) m"""
