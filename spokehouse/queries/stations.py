"""Station and route reports."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import concentration, flows, marts, proximity, stations
from spokehouse.queries.trends import haversine_km_sql, usable_position_sql
from spokehouse.queries.trips import TRIPS_SQL, read_trips

_TRIPS_WITH_START_STATION_SQL = (
    f"(SELECT * FROM {TRIPS_SQL} WHERE start_station_name IS NOT NULL)"
)
VISITS_SQL = f"""(
    SELECT * FROM (
        SELECT unnest([start_station_name, end_station_name]) AS station_name,
               unnest([start_station_id, end_station_id]) AS station_id,
               unnest([started_at, ended_at]) AS instant, unnest([true, false]) AS is_start
        FROM {TRIPS_SQL})
    WHERE station_name IS NOT NULL)"""


def station_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by trip starts and compute their cumulative share."""
    return concentration.concentration_curve(
        marts.station_subtotals(read_trips(spark, data_dir))
    )


STATION_CONCENTRATION_SQL = f"""
    SELECT start_station_name, trips, (row_number() OVER ranked)::INT AS station_rank,
           trips / sum(trips) OVER () AS trip_share,
           sum(trips) OVER ranked / sum(trips) OVER () AS cumulative_share,
           row_number() OVER ranked / count(*) OVER () AS station_pct
    FROM (SELECT start_station_name, count(*) AS trips FROM {_TRIPS_WITH_START_STATION_SQL} GROUP BY ALL)
    WINDOW ranked AS (ORDER BY trips DESC, start_station_name)"""


def station_top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of trip starts at the busiest 10% and 20% of stations."""
    return concentration.top_shares(station_concentration(spark, data_dir))


STATION_TOP_SHARE_SQL = f"""
    WITH curve AS ({STATION_CONCENTRATION_SQL}),
    cuts AS (
        SELECT top_percent, (top_percent * (SELECT count(*) FROM curve) + 99) // 100 AS stations
        FROM (VALUES (10), (20)) percents(top_percent))
    SELECT top_percent, stations, sum(trip_share) AS trip_share
    FROM cuts LEFT JOIN curve ON station_rank <= stations GROUP BY ALL"""


def station_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations within each calendar month and include the previous month's rank."""
    return concentration.monthly_ranking(read_trips(spark, data_dir))


STATION_MONTHLY_RANKING_SQL = f"""
    WITH ranks AS (
        SELECT *, (row_number() OVER ranked)::INT AS station_rank,
               sum(trips) OVER ranked / sum(trips) OVER (PARTITION BY started_month)
                   AS cumulative_share
        FROM (SELECT started_month, start_station_name, count(*) AS trips
              FROM {_TRIPS_WITH_START_STATION_SQL} GROUP BY ALL)
        WINDOW ranked AS (PARTITION BY started_month ORDER BY trips DESC, start_station_name))
    SELECT this.*, earlier.station_rank AS previous_rank
    FROM ranks this LEFT JOIN ranks earlier ON earlier.start_station_name = this.start_station_name
         AND earlier.started_month + INTERVAL 1 MONTH = this.started_month"""


def station_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and p90 trip duration per start station and rider type."""
    return stations.duration_percentiles(read_trips(spark, data_dir))


STATION_DURATION_PERCENTILES_SQL = f"""
    SELECT start_station_name, member_casual AS rider_type, count(*) AS trips,
           quantile_cont(duration_seconds, 0.5) / 60 AS median_minutes,
           quantile_cont(duration_seconds, 0.9) / 60 AS p90_minutes
    FROM {_TRIPS_WITH_START_STATION_SQL} GROUP BY ALL"""


def station_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station ID's name history, which shows why the mart splits a renamed station."""
    return stations.name_history(read_trips(spark, data_dir))


STATION_NAME_HISTORY_SQL = f"""
    WITH days AS (
        SELECT start_station_id, started_date, sum(trips) AS trips,
               first(start_station_name ORDER BY trips DESC, start_station_name) AS station_name
        FROM (SELECT start_station_id, started_date, start_station_name, count(*) AS trips
              FROM {_TRIPS_WITH_START_STATION_SQL} WHERE start_station_id IS NOT NULL GROUP BY ALL)
        GROUP BY 1, 2),
    openings AS (
        SELECT start_station_id, station_name, started_date AS valid_from FROM days
        QUALIFY station_name IS DISTINCT FROM
                lag(station_name) OVER (PARTITION BY start_station_id ORDER BY started_date)),
    versions AS (
        SELECT start_station_id, (row_number() OVER history)::INT AS version, station_name,
               valid_from, lead(valid_from) OVER history AS valid_to
        FROM openings WINDOW history AS (PARTITION BY start_station_id ORDER BY valid_from))
    SELECT v.*, sum(days.trips)::BIGINT AS trips
    FROM versions v JOIN days ON days.start_station_id = v.start_station_id
         AND started_date >= valid_from AND started_date < coalesce(valid_to, DATE 'infinity')
    GROUP BY ALL"""


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix: trip count, rider mix and duration per station pair."""
    return flows.route_matrix(read_trips(spark, data_dir))


ROUTE_MATRIX_SQL = f"""
    SELECT start_station_name, end_station_name, count(*) AS trips,
           count(*) FILTER (member_casual = 'member') AS member_trips,
           count(*) FILTER (member_casual = 'casual') AS casual_trips,
           avg(duration_seconds) / 60 AS avg_trip_minutes,
           count(*) / sum(count(*)) OVER (PARTITION BY start_station_name) AS share_of_origin
    FROM {_TRIPS_WITH_START_STATION_SQL} WHERE end_station_name IS NOT NULL GROUP BY 1, 2"""


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily trip starts, trip ends and bike shortfall per station, for rebalancing."""
    return flows.daily_flow(read_trips(spark, data_dir))


STATION_DAILY_FLOW_SQL = f"""
    SELECT station_name, instant::DATE AS flow_date, count(*) FILTER (is_start) AS trip_starts,
           count(*) FILTER (NOT is_start) AS trip_ends, trip_ends - trip_starts AS net_flow,
           greatest(max(shortfall), 0)::BIGINT AS bikes_needed
    FROM (SELECT *, sum(if(is_start, 1, -1))
                    OVER (PARTITION BY station_name, instant::DATE ORDER BY instant) AS shortfall
          FROM {VISITS_SQL})
    GROUP BY 1, 2"""


def station_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trip starts and ends per station and hour."""
    return flows.hourly_flow(flows.station_visits(read_trips(spark, data_dir)))


STATION_HOURLY_FLOW_SQL = f"""
    SELECT station_name, date_trunc('hour', instant) AS hour_start,
           count(*) FILTER (is_start) AS trip_starts, count(*) FILTER (NOT is_start) AS trip_ends
    FROM {VISITS_SQL} GROUP BY ALL"""


def station_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's trip starts, allowing gaps of up to 15 minutes within a session."""
    return flows.sessionize_starts(read_trips(spark, data_dir))


STATION_BUSY_SPELLS_SQL = f"""
    WITH pauses AS (
        SELECT start_station_name, started_at,
               started_at > lag(started_at) OVER in_order + INTERVAL 15 MINUTE AS opens
        FROM {_TRIPS_WITH_START_STATION_SQL}
        WINDOW in_order AS (PARTITION BY start_station_name ORDER BY started_at))
    SELECT start_station_name, min(started_at) AS first_started_at,
           max(started_at) AS last_started_at, count(*) AS trips
    FROM (SELECT *, count(*) FILTER (opens)
                    OVER (PARTITION BY start_station_name ORDER BY started_at) AS spell
          FROM pauses)
    GROUP BY start_station_name, spell"""


def nearest_station_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dockless trip starts by the nearest station within 500 metres."""
    return proximity.off_dock_starts(read_trips(spark, data_dir))


NEAREST_STATION_STARTS_SQL = f"""
    WITH located AS (SELECT * FROM {TRIPS_SQL} WHERE {usable_position_sql("start")}),
    stations AS (
        SELECT start_station_name AS station_name, quantile_disc(start_lat, 0.5) AS station_lat,
               quantile_disc(start_lng, 0.5) AS station_lng
        FROM located WHERE start_station_name IS NOT NULL GROUP BY ALL),
    points AS (
        SELECT start_lat, start_lng, count(*) AS starts
        FROM located WHERE start_station_name IS NULL GROUP BY ALL),
    nearest AS (
        SELECT start_lat, start_lng, station_name,
               1000 * {haversine_km_sql("start", "station")} AS metres
        FROM points JOIN stations ON abs(start_lat - station_lat) < 0.005 WHERE metres <= 500
        QUALIFY row_number() OVER (
            PARTITION BY start_lat, start_lng ORDER BY round(metres, 6), station_name) = 1)
    SELECT station_name, sum(starts)::BIGINT AS trips,
           sum(metres * starts) / sum(starts) AS avg_distance_m
    FROM points LEFT JOIN nearest USING (start_lat, start_lng) GROUP BY ALL"""
