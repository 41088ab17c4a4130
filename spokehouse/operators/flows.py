"""Trip flow metrics: routes, station net flow, demand sessions and concurrent trips."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.measures import mean_minutes, rider_counts
from spokehouse.functions.times import (
    MICROS_PER_SECOND,
    truncate_to_hour,
    micros_between,
    time_slot,
)
from spokehouse.operators.marts import filter_trips_with_start_station
from spokehouse.operators.running import daily_peaks
from spokehouse.runtime import checkpoint

ROUTE_COLUMNS = ("start_station_name", "end_station_name")
SESSION_GAP_SECONDS = 15 * 60


def filter_trips_with_route(trips: DataFrame) -> DataFrame:
    """Return the trips that both start and end at a named station."""
    return filter_trips_with_start_station(trips).filter(
        F.col("end_station_name").isNotNull()
    )


def route_matrix(trips: DataFrame) -> DataFrame:
    """Aggregate trips by origin-destination pair, with each pair's share of its origin's trips."""
    routes = checkpoint(
        filter_trips_with_route(trips)
        .groupBy(*ROUTE_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            *rider_counts("trips"),
            mean_minutes().alias("avg_trip_minutes"),
        )
    )
    origin_totals = routes.groupBy("start_station_name").agg(
        F.sum("trips").alias("origin_trips")
    )
    share = (F.col("trips") / F.col("origin_trips")).alias("share_of_origin")
    return routes.join(origin_totals, "start_station_name").select(
        *routes.columns, share
    )


def explode_trip_endpoints(trips: DataFrame) -> DataFrame:
    """Explode each trip into a start row and an end row.

    The output columns are `station_name`, `station_id`, `lat`, `lng`, `at` and `is_start`.
    """
    is_start = F.col("is_start")

    def select_endpoint(start_column: str, end_column: str) -> Column:
        return F.when(is_start, F.col(start_column)).otherwise(F.col(end_column))

    names = ("station_name", "station_id", "lat", "lng")
    return trips.withColumn("is_start", F.explode(F.lit([True, False]))).select(
        *[
            select_endpoint(f"start_{name}", f"end_{name}").alias(name)
            for name in names
        ],
        select_endpoint("started_at", "ended_at").alias("at"),
        is_start,
    )


def station_visits(trips: DataFrame) -> DataFrame:
    """Return the trip endpoints that have a station name."""
    return explode_trip_endpoints(trips).filter(F.col("station_name").isNotNull())


def daily_flow(trips: DataFrame) -> DataFrame:
    """Count trip starts and ends per station and date.

    `bikes_needed` is the minimum inventory at midnight for the station not to run out that day.
    """
    is_start = F.col("is_start").cast("int")
    events = station_visits(trips).withColumns({"up": is_start, "down": 1 - is_start})
    return daily_peaks(events, "station_name", slot_seconds=3600).select(
        "station_name",
        F.col("day").alias("flow_date"),
        F.col("up").alias("trip_starts"),
        F.col("down").alias("trip_ends"),
        (F.col("down") - F.col("up")).alias("net_flow"),
        F.greatest("peak", F.lit(0)).alias("bikes_needed"),
    )


def hourly_flow(visits: DataFrame) -> DataFrame:
    """Count trip starts and ends per station and hour from the output of `station_visits`."""
    return visits.groupBy(
        "station_name", truncate_to_hour("at").alias("hour_start")
    ).agg(
        F.count_if("is_start").alias("trip_starts"),
        F.count_if(~F.col("is_start")).alias("trip_ends"),
    )


def peak_in_progress(trips: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it is first reached.

    Trips that span midnight are split there, so each date can be computed independently.
    """
    midnight = F.col("day").cast("timestamp_ntz")
    end = F.col("ended_at")
    same_day_end = F.when(F.to_date(end) == F.col("day"), end)
    start_event = (F.greatest("started_at", midnight), F.lit(1), F.lit(0))
    end_event = (same_day_end, F.lit(0), F.lit(1))
    day_offsets = F.sequence(F.lit(0), F.datediff(F.to_date(end), "started_date"))
    events = (
        trips.withColumn("nights", F.explode(day_offsets))
        .withColumn("day", F.date_add("started_date", "nights"))
        .filter(midnight < end)
        .select(F.stack(F.lit(2), *start_event, *end_event).alias("at", "up", "down"))
        .filter(F.col("at").isNotNull())
    )
    return daily_peaks(events).select(
        F.col("day").alias("trip_date"), F.col("peak").alias("peak_trips"), "peak_at"
    )


def sessionize_starts(
    trips: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Group each station's trip starts into sessions, splitting on gaps over `gap_seconds`."""
    return merge_sessions(build_partial_sessions(trips, gap_seconds), gap_seconds)


def build_partial_sessions(
    trips: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate starts into one partial session per station and `gap_seconds` time slot.

    Starts in the same slot always belong to the same session. Even for the busiest station, the
    input to `merge_sessions` is therefore bounded by the number of slots, not the number of trips.
    """
    return (
        filter_trips_with_start_station(trips)
        .groupBy(
            "start_station_name",
            time_slot(F.col("started_at"), gap_seconds).alias("slot"),
        )
        .agg(
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
            F.count("*").alias("trips"),
        )
        .drop("slot")
    )


def merge_sessions(
    sessions: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge each station's sessions that overlap or are at most `gap_seconds` apart."""
    window = Window.partitionBy("start_station_name").orderBy("first_started_at")
    max_prior_end = F.max("last_started_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = micros_between(max_prior_end, F.col("first_started_at"))
    return (
        sessions.withColumn("opens", gap_micros > gap_seconds * MICROS_PER_SECOND)
        .withColumn("spell", F.count_if("opens").over(window))
        .groupBy("start_station_name", "spell")
        .agg(
            F.min("first_started_at").alias("first_started_at"),
            F.max("last_started_at").alias("last_started_at"),
            F.sum("trips").alias("trips"),
        )
        .drop("spell")
    )
