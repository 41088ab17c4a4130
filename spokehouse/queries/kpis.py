"""The six standard KPIs, as individual queries and as a combined published report."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import kpis
from spokehouse.plans import reports
from spokehouse.queries.trips import TRIPS_SQL, read_trips
from spokehouse.warehouse import Warehouse


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by the calendar month they started in, regardless of source batch."""
    return kpis.trips_by_month(kpis.counted(read_trips(spark, data_dir)))


TRIPS_BY_MONTH_SQL = f"""
    SELECT started_month, count(*) AS trips FROM {TRIPS_SQL} GROUP BY ALL ORDER BY started_month"""


def riders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by calendar month and rider type (member, casual or unknown)."""
    return kpis.riders_by_month(kpis.counted(read_trips(spark, data_dir)))


RIDERS_BY_MONTH_SQL = f"""
    SELECT started_month, member_casual AS rider_type, count(*) AS trips
    FROM {TRIPS_SQL} GROUP BY ALL ORDER BY started_month, rider_type NULLS LAST"""


def trips_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of the week."""
    return kpis.trips_by_weekday(kpis.counted(read_trips(spark, data_dir)))


TRIPS_BY_WEEKDAY_SQL = f"""
    SELECT isodow(started_at)::INT AS day_of_week_num, strftime(started_at, '%a') AS day_of_week,
           count(*) AS trips
    FROM {TRIPS_SQL} GROUP BY ALL ORDER BY day_of_week_num"""


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by start hour."""
    return kpis.trips_by_hour(kpis.counted(read_trips(spark, data_dir)))


TRIPS_BY_HOUR_SQL = f"""
    SELECT hour(started_at)::INT AS hour_of_day, count(*) AS trips
    FROM {TRIPS_SQL} GROUP BY ALL ORDER BY hour_of_day"""


def duration_by_rider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median trip duration per rider type."""
    return kpis.duration_by_rider(kpis.counted(read_trips(spark, data_dir)))


DURATION_BY_RIDER_SQL = f"""
    SELECT member_casual AS rider_type, avg(duration_seconds) / 60 AS avg_duration_minutes,
           median(duration_seconds) / 60 AS median_duration_minutes
    FROM {TRIPS_SQL} GROUP BY ALL ORDER BY rider_type NULLS LAST"""


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by trip starts."""
    return kpis.top_stations(kpis.counted(read_trips(spark, data_dir)))


TOP_STATIONS_SQL = f"""
    SELECT start_station_name, count(*) AS trips FROM {TRIPS_SQL}
    GROUP BY ALL HAVING start_station_name IS NOT NULL
    ORDER BY trips DESC, start_station_name LIMIT 20"""


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all six KPIs from a single scan and return the union of the stored tables."""
    warehouse = Warehouse.scratch(spark)
    reports.publish_kpis(warehouse, read_trips(spark, data_dir))
    return reports.kpi_overview(warehouse.snapshot())


KPI_REPORT_SQL = f"""
    SELECT kpi, place::INT AS position, label, rider_type, trips,
           avg_duration_minutes, median_duration_minutes
    FROM (
        SELECT 'month' AS kpi, row_number() OVER (ORDER BY started_month) AS place,
               started_month::VARCHAR AS label, trips
        FROM ({TRIPS_BY_MONTH_SQL})
        UNION ALL BY NAME
        SELECT 'month_rider' AS kpi,
               row_number() OVER (ORDER BY started_month, rider_type NULLS LAST) AS place,
               started_month::VARCHAR AS label, rider_type, trips
        FROM ({RIDERS_BY_MONTH_SQL})
        UNION ALL BY NAME
        SELECT 'weekday' AS kpi, row_number() OVER (ORDER BY day_of_week_num) AS place,
               day_of_week AS label, trips
        FROM ({TRIPS_BY_WEEKDAY_SQL})
        UNION ALL BY NAME
        SELECT 'hour' AS kpi, row_number() OVER (ORDER BY hour_of_day) AS place,
               hour_of_day::VARCHAR AS label, trips
        FROM ({TRIPS_BY_HOUR_SQL})
        UNION ALL BY NAME
        SELECT 'duration' AS kpi, row_number() OVER (ORDER BY rider_type NULLS LAST) AS place, *
        FROM ({DURATION_BY_RIDER_SQL})
        UNION ALL BY NAME
        SELECT 'top_stations' AS kpi,
               row_number() OVER (ORDER BY trips DESC, start_station_name) AS place,
               start_station_name AS label, trips
        FROM ({TOP_STATIONS_SQL}))"""
