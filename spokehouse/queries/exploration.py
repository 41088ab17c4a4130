"""Exploratory analysis of the models: standard chart data and ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.trends import ANALYSIS_WINDOW, trend_and_station_starts
from spokehouse.plans import adhoc_sql, reports
from spokehouse.queries import trends
from spokehouse.queries.stations import STATION_CONCENTRATION_SQL
from spokehouse.queries.trips import TRIPS_SQL, read_trips
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the volume, rider mix, duration and concentration charts and return their points."""
    warehouse = Warehouse.scratch(spark)
    trips = read_trips(spark, data_dir)
    reports.publish_exploration(warehouse, *trend_and_station_starts(trips))
    return reports.chart_points(warehouse.snapshot())


EXPLORATION_REPORT_SQL = f"""
    WITH wide AS (
        SELECT 'volume' AS chart, * FROM ({trends.RIDER_VOLUME_PIVOT_SQL})
        UNION ALL SELECT 'share', * FROM ({trends.RIDER_SHARE_SQL})
        UNION ALL SELECT 'duration', * FROM ({trends.RIDER_DURATION_PIVOT_SQL}))
    SELECT chart, unnest(['member', 'casual', 'unknown']) AS series,
           (row_number() OVER (PARTITION BY chart ORDER BY started_date))::INT AS position,
           started_date AS point_date, NULL::DOUBLE AS station_pct,
           unnest([member, casual, wide.unknown]) AS value
    FROM wide
    UNION ALL
    SELECT 'concentration', 'stations', station_rank, NULL, station_pct, cumulative_share
    FROM ({STATION_CONCENTRATION_SQL})"""

# Ad hoc Spark SQL query: one rider type's starts in a date range, as a share of a station's total.
STATION_WINDOW_STATEMENT = """
    WITH chosen AS (
        SELECT start_station_name, count(*) AS trips
        FROM trips
        WHERE member_casual = :rider AND started_date BETWEEN :start AND :end
        GROUP BY start_station_name)
    SELECT start_station_name, trip_starts, coalesce(chosen.trips, 0) AS window_trips,
           coalesce(chosen.trips, 0) / trip_starts AS window_share
    FROM station_activity LEFT JOIN chosen USING (start_station_name)"""


def sql_over_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query each station's casual trips in the analysis window using parameterized SQL."""
    views = adhoc_sql.derived_views(dataset.raw_trips(spark, data_dir))
    parameters = {
        "start": ANALYSIS_WINDOW.first,
        "end": ANALYSIS_WINDOW.last,
        "rider": "casual",
    }
    return adhoc_sql.run_sql(spark, views, STATION_WINDOW_STATEMENT, parameters)


STATION_WINDOW_SHARE_SQL = f"""
    SELECT start_station_name, count(*) AS trip_starts,
           count(*) FILTER (member_casual = 'casual' AND {trends.IN_WINDOW_SQL}) AS window_trips,
           window_trips / trip_starts AS window_share
    FROM {TRIPS_SQL} WHERE start_station_name IS NOT NULL GROUP BY 1"""
