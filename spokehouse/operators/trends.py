"""Trip time series: daily rider trends, pivots, rolling weekly metrics and volume anomalies.

Every function first aggregates trips to calendar grain, so the size of later steps is bounded by
the date range rather than by the number of trips.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import trip_distance_m
from spokehouse.functions.measures import mean_minutes, rider_counts, total
from spokehouse.functions.times import int_div, iso_weekday
from spokehouse.runtime import checkpoint
from spokehouse.schemas import RIDER_TYPES

UNKNOWN_RIDER = "unknown"
RIDER_SERIES = (*RIDER_TYPES, UNKNOWN_RIDER)


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of start dates."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the window {self.first} to {self.last} is reversed")

    @property
    def days(self) -> int:
        return (self.last - self.first).days + 1

    def trips_in(self, trips: DataFrame) -> DataFrame:
        return trips.filter(F.col("started_date").between(self.first, self.last))


# The first batch also contains a few long trips from the previous evening. The default window
# starts after that day, whose partial count and inflated duration would distort every chart.
ANALYSIS_WINDOW = DateWindow(date(2024, 7, 1), date(2025, 6, 30))


def rider_trend(trips: DataFrame, window: DateWindow = ANALYSIS_WINDOW) -> DataFrame:
    """Return the trip count and mean minutes per start date and rider type, including null."""
    return (
        window.trips_in(trips)
        .groupBy("started_date", F.col("member_casual").alias("rider_type"))
        .agg(F.count("*").alias("trips"), mean_minutes().alias("avg_trip_minutes"))
    )


def trend_and_station_starts(
    trips: DataFrame, window: DateWindow = ANALYSIS_WINDOW
) -> tuple[DataFrame, DataFrame]:
    """Compute the `rider_trend` and all-time `trip_starts` per station in one pass over trips."""
    day_keys = ["started_date", "member_casual"]
    station_keys = ["start_station_name"]
    grouped = trips.groupingSets([day_keys, station_keys], *day_keys, *station_keys)
    measures = F.count("*").alias("trips"), mean_minutes().alias("avg_trip_minutes")
    counts = checkpoint(grouped.agg(*measures))
    trend = window.trips_in(counts).withColumnRenamed("member_casual", "rider_type")
    stations = counts.dropna(subset=station_keys).withColumnRenamed(
        "trips", "trip_starts"
    )
    return trend.drop(*station_keys), stations.select(*station_keys, "trip_starts")


def volume_pivot(trend: DataFrame) -> DataFrame:
    """Pivot a rider trend's counts to one column per rider type, filling missing counts with 0."""
    return _pivot(trend, "trips").fillna(0)


def share_pivot(trend: DataFrame) -> DataFrame:
    """Return each rider type's share of daily trips. The denominator includes unknown riders."""
    day_total = sum(F.col(name) for name in RIDER_SERIES)
    return volume_pivot(trend).withColumns(
        {name: F.col(name) / day_total for name in RIDER_SERIES}
    )


def duration_pivot(trend: DataFrame) -> DataFrame:
    """Pivot a rider trend's mean minutes to one column per rider type, null if it has no trips."""
    return _pivot(trend, "avg_trip_minutes")


def rolling_trend(trips: DataFrame, window: DateWindow = ANALYSIS_WINDOW) -> DataFrame:
    """Return the 7-day mean, casual share and week-over-week change for each date in `window`."""
    daily_counts = (
        window.trips_in(trips)
        .groupBy("started_date")
        .agg(F.count("*").alias("all_trips"), *rider_counts("trips"))
    )
    date_spine = trips.sparkSession.range(window.days).select(
        F.date_add(F.lit(window.first), F.col("id").cast("int")).alias("trip_date")
    )
    shift = F.col("shift")
    day_number = F.datediff("trip_date", F.lit(window.first)) + 1
    day_trips = total(F.when(shift == 0, F.col("all_trips")))
    trips_week_ago = total(F.when(shift == 7, F.col("all_trips")))
    trips_7d = total(F.when(shift < 7, F.col("all_trips")))
    casual_trips_7d = total(F.when(shift < 7, F.col("casual_trips")))
    return (
        _shift_dates(daily_counts, range(8))
        .filter(F.col("trip_date") <= window.last)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("trip_date")
        .agg(
            day_trips.alias("trips"),
            (trips_7d / F.least(day_number, F.lit(7))).alias("avg_trips_7d"),
            F.try_divide(casual_trips_7d, trips_7d).alias("casual_share_7d"),
            F.when(day_number > 7, day_trips - trips_week_ago).alias(
                "change_vs_last_week"
            ),
        )
    )


def volume_anomalies(
    trips: DataFrame, weeks: int = 4, factor: float = 2.0
) -> DataFrame:
    """Flag every date from the first to the last trip as `low`, `normal` or `high` volume.

    A date's baseline is the median count for the same weekday over the `weeks` weeks before and
    after it. A date is anomalous if its count differs from the baseline by more than a factor of
    `factor`. Dates without trips count as 0.
    """
    daily_counts = trips.groupBy("started_date").agg(F.count("*").alias("day_trips"))
    shift = F.col("shift")
    count = F.col("trips")
    baseline = F.col("baseline")
    flag = F.when(count * factor < baseline, "low").when(
        count > baseline * factor, "high"
    )
    return (
        _shift_dates(
            _fill_missing_dates(daily_counts), range(-7 * weeks, 7 * weeks + 1, 7)
        )
        .groupBy("trip_date")
        .agg(
            F.max(F.when(shift == 0, F.col("day_trips"))).alias("trips"),
            F.median(F.when(shift != 0, F.col("day_trips"))).alias("baseline"),
        )
        .filter(count.isNotNull())
        .withColumn("flag", flag.otherwise("normal"))
    )


def weekday_hour_demand(
    trips: DataFrame, window: DateWindow = ANALYSIS_WINDOW
) -> DataFrame:
    """Return the total and mean trips in the window for each of the 168 hours of the week."""
    weekday = iso_weekday("started_date").alias("day_of_week_num")
    hourly_counts = (
        window.trips_in(trips)
        .groupBy(weekday, F.hour("started_at").alias("hour_of_day"))
        .agg(F.count("*").alias("total_trips"), *rider_counts("trips"))
    )
    hour_spine = trips.sparkSession.range(7 * 24).select(
        (int_div(F.col("id"), 24) + 1).cast("int").alias("day_of_week_num"),
        (F.col("id") % 24).cast("int").alias("hour_of_day"),
    )
    weekdays = [
        (window.first + timedelta(offset)).isoweekday() for offset in range(window.days)
    ]
    num_days = F.element_at(
        F.lit([weekdays.count(n) for n in range(1, 8)]), F.col("day_of_week_num")
    )
    return (
        hour_spine.join(hourly_counts, hour_spine.columns, "left")
        .fillna(0)
        .withColumn("avg_trips", F.try_divide("total_trips", num_days))
    )


def vehicle_usage(trips: DataFrame) -> DataFrame:
    """Return trips, share, duration and straight-line distance by month, vehicle and rider type."""
    usage = trips.groupBy(
        "started_month", "rideable_type", F.col("member_casual").alias("rider_type")
    ).agg(
        F.count("*").alias("trips"),
        mean_minutes().alias("avg_trip_minutes"),
        (F.avg(trip_distance_m()) / 1000).alias("avg_distance_km"),
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("started_month"))
    return usage.select(
        "started_month",
        "rideable_type",
        "rider_type",
        "trips",
        share.alias("share_of_month"),
        "avg_trip_minutes",
        "avg_distance_km",
    )


def _pivot(trend: DataFrame, measure: str) -> DataFrame:
    series = F.coalesce("rider_type", F.lit(UNKNOWN_RIDER))
    agg_exprs = [
        F.max(F.when(series == name, F.col(measure))).alias(name)
        for name in RIDER_SERIES
    ]
    return trend.groupBy("started_date").agg(*agg_exprs)


def _shift_dates(daily_counts: DataFrame, shifts: range) -> DataFrame:
    """Explode each daily row into one row per shift, with `trip_date` offset by `shift` days."""
    exploded = daily_counts.withColumn("shift", F.explode(F.lit(list(shifts))))
    return exploded.withColumn("trip_date", F.date_add("started_date", "shift"))


def _fill_missing_dates(counts: DataFrame) -> DataFrame:
    """Add a count of 0 for each missing date between the first and last dates."""
    day = F.col("started_date")
    spans = counts.withColumn(
        "until", F.coalesce(F.lead(day).over(Window.orderBy(day)) - 1, day)
    )
    filled = spans.withColumn("day", F.explode(F.sequence(day, "until")))
    count = F.when(F.col("day") == day, F.col("day_trips")).otherwise(0)
    return filled.select(F.col("day").alias("started_date"), count.alias("day_trips"))
