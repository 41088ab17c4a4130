"""End-to-end jobs, from archives or raw rows to materialized marts."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.plans import legacy, refresh
from spokehouse.plans.backfill import backfill
from spokehouse.plans.monthly import DEFAULT_MONTH, run_month
from spokehouse.plans.revisions import replay_batches
from spokehouse.queries import trips
from spokehouse.queries.trips import TRIPS_SQL, read_trips
from spokehouse.runtime import create_literal_df
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import DAILY_MART, RAW, STATION_MART

# First and last month (inclusive) of the default one-year backfill range.
BACKFILL_YEAR = ("202407", "202506")


def build_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse, load the dataset's raw table and build all models."""
    warehouse = Warehouse.scratch(spark)
    refresh.bootstrap(warehouse, dataset.raw_trips(spark, data_dir))
    return warehouse


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four models from the raw table and return their row and trip counts."""
    warehouse = Warehouse.scratch(spark)
    refresh.full_refresh(warehouse, dataset.raw_trips(spark, data_dir))
    return refresh.model_inventory(warehouse.snapshot())


MODEL_INVENTORY_SQL = f"""
    SELECT table_name, batch AS month, count(*) AS row_count, sum(stands_for)::BIGINT AS trips
    FROM (
        SELECT 'trips' AS table_name, source_month AS batch, 1 AS stands_for FROM {TRIPS_SQL}
        UNION ALL SELECT 'station_activity_monthly', source_month, trip_starts
                  FROM ({trips.STATION_ACTIVITY_MONTHLY_SQL})
        UNION ALL SELECT 'trips_daily', strftime(trip_date, '%Y%m'), total_trips
                  FROM ({trips.TRIPS_DAILY_SQL})
        UNION ALL SELECT 'station_activity', 'all', trip_starts FROM ({trips.STATION_ACTIVITY_SQL}))
    GROUP BY ALL"""


def legacy_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild the two legacy tables, and return the daily table."""
    warehouse = Warehouse.scratch(spark)
    legacy.build_legacy_tables(warehouse, dataset.raw_trips(spark, data_dir))
    return warehouse.read(legacy.LEGACY_DAILY)


LEGACY_DAILY_MART_SQL = f"""
    SELECT started_date, started_month, member_casual AS rider_type, count(*) AS trips,
           avg(duration_seconds) / 60 AS avg_trip_minutes
    FROM {TRIPS_SQL} GROUP BY ALL"""


def run_monthly_job(
    spark: SparkSession,
    data_dir: str,
    month: str = DEFAULT_MONTH,
    full_refresh: bool = False,
) -> DataFrame:
    """Run the monthly job on a populated warehouse and return the stored daily mart."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    run_month(warehouse, dataset.archives(spark, data_dir), month, full_refresh)
    return warehouse.read(DAILY_MART)


def run_initial_monthly_job(
    spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Run the monthly job on an empty warehouse and return its summary.

    The mart metrics are null if any check failed.
    """
    warehouse = Warehouse.scratch(spark)
    report = run_month(warehouse, dataset.archives(spark, data_dir), month)
    row = (
        warehouse.read(RAW).count(),
        len(report.checks.failed),
        *(report.summary or [None] * 6),
    )
    return create_literal_df(
        spark,
        [row],
        """raw_rows bigint, failed_checks int, mart_trips_daily_rows bigint, total_trips bigint,
        first_trip_date date, last_trip_date date, mart_station_activity_rows bigint,
        station_trip_starts bigint""",
    )


def range_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year of archives into an empty raw table and return row counts per month."""
    archives = dataset.archives(spark, data_dir)
    return backfill(Warehouse.scratch(spark), archives, *BACKFILL_YEAR).rows_per_month


def range_backfill_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a year, build and check all models, and return the stored station mart."""
    warehouse = Warehouse.scratch(spark)
    backfill(warehouse, dataset.archives(spark, data_dir), *BACKFILL_YEAR, build=True)
    return warehouse.read(STATION_MART)


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches into the daily mart in order and return the revisions per batch and date."""
    return replay_batches(Warehouse.scratch(spark), read_trips(spark, data_dir))


DAILY_REVISIONS_SQL = f"""
    WITH t AS {TRIPS_SQL}
    SELECT touched.source_month, started_date AS trip_date,
           count(*) FILTER (t.source_month < touched.source_month) AS previous_trips,
           {trips.DAILY_MEASURES_SQL}
    FROM (SELECT DISTINCT source_month, started_date FROM t) touched JOIN t USING (started_date)
    WHERE t.source_month <= touched.source_month GROUP BY 1, 2"""
