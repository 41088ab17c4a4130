"""The daily and station marts, and the per-batch subtotals they are rolled up from.

Subtotals are mergeable, so a mart can be refreshed incrementally by recomputing only the batch
that changed. Every aggregate uses map-side partial aggregation, so skew on a station or date adds
no extra cost.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spokehouse.functions.measures import (
    WIDE_INTEGER,
    rider_counts,
    rounded_ratio,
    total,
)
from spokehouse.functions.times import MICROS_PER_SECOND, micros_between
from spokehouse.runtime import built_once, union_all

_DAILY_COUNT_COLUMNS = ("total_trips", "member_trips", "casual_trips")
_STATION_COUNT_COLUMNS = ("trip_starts", "member_trip_starts", "casual_trip_starts")


def daily_subtotals(trips: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate trip counts and total duration by the `group_by` columns and start date.

    The exact duration is stored as rounded seconds plus a remainder in microseconds, because a
    single sum of microseconds would overflow a `bigint` on a large enough day.
    """
    return trips.groupBy(*group_by, F.col("started_date").alias("trip_date")).agg(
        *_daily_aggregates()
    )


def merge_daily_subtotals(subtotals: DataFrame, *group_by: str) -> DataFrame:
    """Roll up daily subtotals by the `group_by` columns and date."""
    sum_columns = (*_DAILY_COUNT_COLUMNS, "rounded_seconds", "leftover_micros")
    return subtotals.groupBy(*group_by, "trip_date").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )


def build_daily_mart(subtotals: DataFrame) -> DataFrame:
    """Build one row per start date with trips by rider type and mean exact duration in minutes."""
    return merge_daily_subtotals(subtotals).select(
        "trip_date", *_DAILY_COUNT_COLUMNS, _mean_minutes()
    )


def filter_trips_with_start_station(trips: DataFrame) -> DataFrame:
    """Return the trips with a non-null start station name."""
    return trips.filter(F.col("start_station_name").isNotNull())


def station_subtotals(trips: DataFrame, *group_by: str) -> DataFrame:
    """Aggregate start counts and first and last start times by `group_by` and station name."""
    return (
        filter_trips_with_start_station(trips)
        .groupBy(*group_by, "start_station_name")
        .agg(
            F.count("*").alias("trip_starts"),
            *rider_counts("trip_starts"),
            F.min("started_at").alias("first_trip_started_at"),
            F.max("started_at").alias("last_trip_started_at"),
        )
    )


def merge_station_subtotals(subtotals: DataFrame, *group_by: str) -> DataFrame:
    """Roll up station subtotals by the `group_by` columns and station name."""
    return subtotals.groupBy(*group_by, "start_station_name").agg(
        *[F.sum(name).alias(name) for name in _STATION_COUNT_COLUMNS],
        F.min("first_trip_started_at").alias("first_trip_started_at"),
        F.max("last_trip_started_at").alias("last_trip_started_at"),
    )


def build_station_mart(subtotals: DataFrame) -> DataFrame:
    """Build one all-time row per station, with its percentage of all starts at named stations.

    The grand total is a scalar subquery rather than a window, which would move every station to
    a single partition. `subtotals` is therefore read twice and should be materialized.
    """
    total_starts = subtotals.agg(F.sum("trip_starts")).scalar()
    percent = rounded_ratio(F.col("trip_starts") * 100, total_starts, DecimalType(7, 4))
    return merge_station_subtotals(subtotals).select(
        "start_station_name",
        *_STATION_COUNT_COLUMNS,
        percent.alias("pct_of_all_trip_starts"),
        "first_trip_started_at",
        "last_trip_started_at",
    )


def replace_rows_by_key(
    existing_rows: DataFrame, keys: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Drop the existing rows that match `keys` and append `new_rows`.

    A key with no replacement in `new_rows` is deleted.
    """
    return existing_rows.join(keys, keys.columns, "left_anti").unionByName(new_rows)


def summarize_marts(daily_mart: DataFrame, station_mart: DataFrame) -> DataFrame:
    """Return one row with the marts' counts and date range, or zeros and null dates if empty."""
    marts = [
        daily_mart.select("trip_date", "total_trips"),
        station_mart.select("trip_starts"),
    ]
    return _aggregate_summary(union_all(marts))


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Compute the `summarize_marts` result directly from `trips` in a single pass."""
    date = F.col("started_date")
    station = F.col("start_station_name")
    counts = trips.groupingSets([[date], [station]], date, station).count()
    return _aggregate_summary(
        counts.select(
            date.alias("trip_date"),
            F.when(date.isNotNull(), F.col("count")).alias("total_trips"),
            F.when(station.isNotNull(), F.col("count")).alias("trip_starts"),
        )
    )


def latest_days(daily_mart: DataFrame, days: int = 5) -> DataFrame:
    """Return the latest `days` rows of the daily mart in descending date order."""
    return daily_mart.orderBy(F.desc("trip_date")).limit(days)


def _aggregate_summary(mart_rows: DataFrame) -> DataFrame:
    return mart_rows.agg(
        F.count("total_trips").alias("mart_trips_daily_rows"),
        total("total_trips").alias("total_trips"),
        F.min("trip_date").alias("first_trip_date"),
        F.max("trip_date").alias("last_trip_date"),
        F.count("trip_starts").alias("mart_station_activity_rows"),
        total("trip_starts").alias("station_trip_starts"),
    )


@built_once
def _daily_aggregates() -> list[Column]:
    duration_micros = micros_between(F.col("started_at"), F.col("ended_at"))
    return [
        F.count("*").alias("total_trips"),
        *rider_counts("trips"),
        F.sum("duration_seconds").alias("rounded_seconds"),
        F.sum(duration_micros - F.col("duration_seconds") * MICROS_PER_SECOND).alias(
            "leftover_micros"
        ),
    ]


@built_once
def _mean_minutes() -> Column:
    seconds = F.col("rounded_seconds").cast(WIDE_INTEGER)
    micros = seconds * MICROS_PER_SECOND + F.col("leftover_micros")
    divisor = F.col("total_trips").cast(WIDE_INTEGER) * (60 * MICROS_PER_SECOND)
    return rounded_ratio(micros, divisor, DecimalType(10, 2)).alias(
        "avg_trip_duration_minutes"
    )
