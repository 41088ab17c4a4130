"""Queries that compute cleaned trips and their marts directly from the raw table."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import cleaning, marts
from spokehouse.runtime import checkpoint
from spokehouse.sources import dataset


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the dataset's valid trips, the input to all reports."""
    return cleaning.valid_trips(dataset.raw_trips(spark, data_dir))


def time_sql(column: str) -> str:
    """Build SQL that parses a string column as a timestamp, returning null if malformed."""
    pattern = r" *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})? *"
    is_well_formed = (
        f"regexp_full_match({column}, '{pattern}') AND trim({column}) >= '0001'"
    )
    return f"if({is_well_formed}, try_cast(trim({column}) AS TIMESTAMP), NULL)"


def coordinate_sql(column: str) -> str:
    """Build SQL that parses a string column as a double, returning null if malformed."""
    pattern = r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *"
    return f"if(regexp_full_match({column}, '{pattern}'), try_cast({column} AS DOUBLE), NULL)"


ELAPSED_SQL = f"(epoch_us({time_sql('ended_at')}) - epoch_us({time_sql('started_at')}))"
IS_VALID_TRIP_SQL = f"coalesce({ELAPSED_SQL} BETWEEN 60000000 AND 86400000000, false)"


def trips_sql(raw_relation: str) -> str:
    """Build a subquery that selects the valid trips from `raw_relation`."""
    return f"""(
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at) + 500000) // 1000000 AS duration_seconds,
           started_at::DATE AS started_date, date_trunc('month', started_at)::DATE AS started_month
    FROM (
        SELECT source_month, nullif(ride_id, '') AS ride_id,
               nullif(rideable_type, '') AS rideable_type,
               {time_sql("started_at")} AS started_at, {time_sql("ended_at")} AS ended_at,
               nullif(start_station_name, '') AS start_station_name,
               nullif(start_station_id, '') AS start_station_id,
               nullif(end_station_name, '') AS end_station_name,
               nullif(end_station_id, '') AS end_station_id,
               {coordinate_sql("start_lat")} AS start_lat,
               {coordinate_sql("start_lng")} AS start_lng,
               {coordinate_sql("end_lat")} AS end_lat,
               {coordinate_sql("end_lng")} AS end_lng,
               if(lower(member_casual) IN ('member', 'casual'), lower(member_casual), NULL)
                   AS member_casual
        FROM {raw_relation} WHERE {IS_VALID_TRIP_SQL}))"""


TRIPS_SQL = trips_sql("trips_raw")


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed trips lasting from one minute to one day. Malformed values fail the query."""
    return cleaning.clean_trips(dataset.raw_trips(spark, data_dir))


CLEAN_TRIPS_SQL = f"SELECT * FROM {TRIPS_SQL}"


def trips_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart: trip counts by rider type and mean duration for each start date."""
    return marts.build_daily_mart(marts.daily_subtotals(read_trips(spark, data_dir)))


DAILY_MEASURES_SQL = """
    count(*) AS total_trips,
    count(*) FILTER (member_casual = 'member') AS member_trips,
    count(*) FILTER (member_casual = 'casual') AS casual_trips,
    (((sum(epoch_us(ended_at) - epoch_us(started_at)) + count(*) * 300000)
        // (count(*) * 600000))::BIGINT * 0.01)::DECIMAL(10, 2) AS avg_trip_duration_minutes"""


def daily_mart_sql(trips_relation: str) -> str:
    return f"SELECT started_date AS trip_date, {DAILY_MEASURES_SQL} FROM {trips_relation} GROUP BY 1"


TRIPS_DAILY_SQL = daily_mart_sql(TRIPS_SQL)


def station_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip starts per batch and station. These subtotals feed the station mart."""
    return marts.station_subtotals(read_trips(spark, data_dir), "source_month")


def station_monthly_sql(trips_relation: str) -> str:
    return f"""
    SELECT source_month, start_station_name, count(*) AS trip_starts,
           count(*) FILTER (member_casual = 'member') AS member_trip_starts,
           count(*) FILTER (member_casual = 'casual') AS casual_trip_starts,
           min(started_at) AS first_trip_started_at, max(started_at) AS last_trip_started_at
    FROM {trips_relation} WHERE start_station_name IS NOT NULL GROUP BY 1, 2"""


STATION_ACTIVITY_MONTHLY_SQL = station_monthly_sql(TRIPS_SQL)


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station mart: starts, rider mix, percentage of all starts, first and last start."""
    return marts.build_station_mart(
        checkpoint(marts.station_subtotals(read_trips(spark, data_dir)))
    )


STATION_ACTIVITY_SQL = f"""
    SELECT start_station_name, count(*) AS trip_starts,
           count(*) FILTER (member_casual = 'member') AS member_trip_starts,
           count(*) FILTER (member_casual = 'casual') AS casual_trip_starts,
           (((2000000 * count(*) + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ()))::BIGINT
               * 0.0001)::DECIMAL(7, 4) AS pct_of_all_trip_starts,
           min(started_at) AS first_trip_started_at, max(started_at) AS last_trip_started_at
    FROM {TRIPS_SQL} WHERE start_station_name IS NOT NULL GROUP BY 1"""


def mart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size and date range of the daily and station marts in one row."""
    return marts.summarize_trips(read_trips(spark, data_dir))


MART_SUMMARY_SQL = f"""
    SELECT count(DISTINCT started_date) AS mart_trips_daily_rows, count(*) AS total_trips,
           min(started_date) AS first_trip_date, max(started_date) AS last_trip_date,
           count(DISTINCT start_station_name) AS mart_station_activity_rows,
           count(start_station_name) AS station_trip_starts
    FROM {TRIPS_SQL}"""


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent days in the daily mart."""
    return marts.latest_days(trips_daily(spark, data_dir))


LATEST_DAYS_SQL = f"{TRIPS_DAILY_SQL} ORDER BY trip_date DESC LIMIT 5"
