"""Trip time series reports. Date-bounded reports use the default analysis window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.operators import flows, trends
from spokehouse.queries.trips import TRIPS_SQL, read_trips

_FIRST = f"DATE '{trends.ANALYSIS_WINDOW.first}'"
_LAST = f"DATE '{trends.ANALYSIS_WINDOW.last}'"
IN_WINDOW_SQL = f"started_date BETWEEN {_FIRST} AND {_LAST}"
_WINDOW_DATES_SQL = f"""(
    SELECT unnest(generate_series({_FIRST}, {_LAST}, INTERVAL 1 DAY))::DATE AS started_date)"""


def rider_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily trip count and mean duration per rider type."""
    trend_df = trends.rider_trend(read_trips(spark, data_dir))
    return trend_df.orderBy("started_date", F.asc_nulls_last("rider_type"))


RIDER_TREND_SQL = f"""
    SELECT started_date, member_casual AS rider_type, count(*) AS trips,
           avg(duration_seconds) / 60 AS avg_trip_minutes
    FROM {TRIPS_SQL} WHERE {IN_WINDOW_SQL} GROUP BY ALL ORDER BY 1, 2 NULLS LAST"""


def rider_volume_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily trip counts by rider type."""
    return trends.volume_pivot(trends.rider_trend(read_trips(spark, data_dir)))


RIDER_VOLUME_PIVOT_SQL = f"""
    SELECT started_date, count(*) FILTER (member_casual = 'member') AS member,
           count(*) FILTER (member_casual = 'casual') AS casual,
           count(*) FILTER (member_casual IS NULL) AS unknown
    FROM {TRIPS_SQL} WHERE {IN_WINDOW_SQL} GROUP BY ALL"""


def rider_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rider type's share of daily trips."""
    return trends.share_pivot(trends.rider_trend(read_trips(spark, data_dir)))


RIDER_SHARE_SQL = f"""
    SELECT started_date, count(*) FILTER (member_casual = 'member') / count(*) AS member,
           count(*) FILTER (member_casual = 'casual') / count(*) AS casual,
           count(*) FILTER (member_casual IS NULL) / count(*) AS unknown
    FROM {TRIPS_SQL} WHERE {IN_WINDOW_SQL} GROUP BY ALL"""


def rider_duration_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the daily mean trip duration, in minutes, by rider type."""
    return trends.duration_pivot(trends.rider_trend(read_trips(spark, data_dir)))


RIDER_DURATION_PIVOT_SQL = f"""
    SELECT started_date, avg(duration_seconds) FILTER (member_casual = 'member') / 60 AS member,
           avg(duration_seconds) FILTER (member_casual = 'casual') / 60 AS casual,
           avg(duration_seconds) FILTER (member_casual IS NULL) / 60 AS unknown
    FROM {TRIPS_SQL} WHERE {IN_WINDOW_SQL} GROUP BY ALL"""


def daily_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 7-day volume and rider mix, and week-over-week change, filling date gaps."""
    return trends.rolling_trend(read_trips(spark, data_dir))


DAILY_ROLLING_TREND_SQL = f"""
    WITH days AS (
        SELECT started_date AS trip_date, count(started_at) AS trips,
               count(*) FILTER (member_casual = 'casual') AS casual
        FROM {_WINDOW_DATES_SQL} LEFT JOIN {TRIPS_SQL} USING (started_date) GROUP BY ALL)
    SELECT trip_date, trips, avg(trips) OVER seven AS avg_trips_7d,
           sum(casual) OVER seven / nullif(sum(trips) OVER seven, 0) AS casual_share_7d,
           trips - lag(trips, 7) OVER (ORDER BY trip_date) AS change_vs_last_week
    FROM days WINDOW seven AS (ORDER BY trip_date ROWS 6 PRECEDING)"""


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each date's volume as low, normal or high against the same weekday in nearby weeks."""
    return trends.volume_anomalies(read_trips(spark, data_dir))


DAILY_VOLUME_ANOMALIES_SQL = f"""
    WITH t AS {TRIPS_SQL},
    span AS (
        SELECT unnest(generate_series(min(started_date), max(started_date), INTERVAL 1 DAY))::DATE
               AS trip_date FROM t),
    days AS (
        SELECT trip_date, count(started_at) AS trips
        FROM span LEFT JOIN t ON started_date = trip_date GROUP BY ALL)
    SELECT *, CASE WHEN trips < baseline / 2 THEN 'low'
                   WHEN trips > baseline * 2 THEN 'high' ELSE 'normal' END AS flag
    FROM (
        SELECT d.trip_date, d.trips, median(other.trips) AS baseline
        FROM days d LEFT JOIN days other ON abs(d.trip_date - other.trip_date) IN (7, 14, 21, 28)
        GROUP BY ALL)"""


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average demand and trip counts by rider type for each weekday and hour."""
    return trends.weekday_hour_demand(read_trips(spark, data_dir))


WEEKDAY_HOUR_DEMAND_SQL = f"""
    SELECT isodow(h.started_date)::INT AS day_of_week_num, hour_of_day,
           count(started_at) AS total_trips,
           count(*) FILTER (member_casual = 'member') AS member_trips,
           count(*) FILTER (member_casual = 'casual') AS casual_trips,
           count(started_at) / count(DISTINCT h.started_date) AS avg_trips
    FROM (SELECT *, unnest(range(24))::INT AS hour_of_day FROM {_WINDOW_DATES_SQL}) h
    LEFT JOIN {TRIPS_SQL} t ON t.started_date = h.started_date AND hour(started_at) = hour_of_day
    GROUP BY 1, 2"""


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return flows.peak_in_progress(read_trips(spark, data_dir))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""
    WITH t AS {TRIPS_SQL},
    events AS (
        SELECT started_at AS instant, 1 AS step FROM t
        UNION ALL SELECT ended_at, -1 FROM t
        UNION ALL SELECT ended_at::DATE::TIMESTAMP, 0 FROM t),
    levels AS (
        SELECT instant, (sum(sum(step)) OVER (ORDER BY instant))::BIGINT AS riding
        FROM events GROUP BY instant)
    SELECT instant::DATE AS trip_date, riding AS peak_trips, instant AS peak_at
    FROM levels WHERE riding > 0
    QUALIFY row_number() OVER (PARTITION BY instant::DATE ORDER BY riding DESC, instant) = 1"""


def usable_position_sql(prefix: str) -> str:
    lat, lng = f"{prefix}_lat", f"{prefix}_lng"
    return f"(abs({lat}) <= 90 AND abs({lng}) <= 180 AND {lat} <> 0 AND {lng} <> 0)"


def haversine_km_sql(a: str, b: str) -> str:
    return f"""(2 * 6371 * asin(sqrt(least(1, greatest(0,
        sin(radians({b}_lat - {a}_lat) / 2) ** 2 + cos(radians({a}_lat)) * cos(radians({b}_lat))
            * sin(radians({b}_lng - {a}_lng) / 2) ** 2)))))"""


def bike_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip count, share, duration and distance by vehicle type and rider type."""
    return trends.vehicle_usage(read_trips(spark, data_dir))


BIKE_TYPE_USAGE_SQL = f"""
    SELECT started_month, rideable_type, member_casual AS rider_type, count(*) AS trips,
           count(*) / sum(count(*)) OVER (PARTITION BY started_month) AS share_of_month,
           avg(duration_seconds) / 60 AS avg_trip_minutes,
           avg(if({usable_position_sql("start")} AND {usable_position_sql("end")},
                  {haversine_km_sql("start", "end")}, NULL)) AS avg_distance_km
    FROM {TRIPS_SQL} GROUP BY 1, 2, 3"""
