"""The six standard KPI result sets.

Each KPI takes weighted rows, where the `trips` column holds the number of trips a row represents.
The weight is 1 for individual trips (`counted`) and a trip count for the pre-aggregated rows of
`kpi_cube`, which lets all six KPIs be computed from a single scan.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.times import iso_weekday


def counted(trips: DataFrame) -> DataFrame:
    """Select the KPI dimensions and give each trip a weight of 1."""
    return trips.select(
        "started_date",
        F.hour("started_at").alias("hour_of_day"),
        F.col("member_casual").alias("rider_type"),
        "duration_seconds",
        "start_station_name",
        F.lit(1).alias("trips"),
    )


def kpi_cube(trips: DataFrame) -> DataFrame:
    """Count trips over three grouping sets. Columns outside a row's grouping set are null."""
    grouping_sets = [
        ["started_date", "hour_of_day", "rider_type"],
        ["duration_seconds", "rider_type"],
        ["start_station_name"],
    ]
    rows = counted(trips)
    dimensions = [name for name in rows.columns if name != "trips"]
    return rows.groupingSets(grouping_sets, *dimensions).agg(
        F.sum("trips").alias("trips")
    )


def trips_by_month(rows: DataFrame) -> DataFrame:
    """Count trips by the calendar month they started in."""
    month = F.trunc("started_date", "month").alias("started_month")
    return _count_non_null_by(rows, "started_date", month).orderBy("started_month")


def riders_by_month(rows: DataFrame) -> DataFrame:
    """Count trips by calendar month and rider type, sorting null rider types last."""
    month = F.trunc("started_date", "month").alias("started_month")
    counts = _count_non_null_by(rows, "started_date", month, "rider_type")
    return counts.orderBy("started_month", F.asc_nulls_last("rider_type"))


def trips_by_weekday(rows: DataFrame) -> DataFrame:
    """Count trips by day of the week, ordered Monday to Sunday."""
    daily_counts = _count_non_null_by(rows, "started_date", "started_date")
    day_number = iso_weekday("started_date").alias("day_of_week_num")
    day_name = F.dayname("started_date").alias("day_of_week")
    return _count_non_null_by(
        daily_counts, "started_date", day_number, day_name
    ).orderBy("day_of_week_num")


def trips_by_hour(rows: DataFrame) -> DataFrame:
    """Count trips by wall-clock start hour."""
    return _count_non_null_by(rows, "hour_of_day", "hour_of_day").orderBy("hour_of_day")


def duration_by_rider(rows: DataFrame) -> DataFrame:
    """Compute the mean and exact median duration per rider type, in minutes.

    The median is computed from a histogram with one-second bins, so memory use is bounded by the
    maximum valid duration rather than the number of trips.
    """
    histogram = _count_non_null_by(
        rows, "duration_seconds", "rider_type", "duration_seconds"
    )
    seconds = F.col("duration_seconds")
    trip_count = F.col("trips")
    return (
        histogram.groupBy("rider_type")
        .agg(
            (F.sum(seconds * trip_count) / (F.sum(trip_count) * 60)).alias(
                "avg_duration_minutes"
            ),
            (F.percentile(seconds, 0.5, trip_count) / 60).alias(
                "median_duration_minutes"
            ),
        )
        .orderBy(F.asc_nulls_last("rider_type"))
    )


def top_stations(rows: DataFrame, limit: int = 20) -> DataFrame:
    """Return the stations with the most trip starts, breaking ties by ascending name."""
    start_counts = _count_non_null_by(rows, "start_station_name", "start_station_name")
    return start_counts.orderBy(F.desc("trips"), "start_station_name").limit(limit)


def _count_non_null_by(
    rows: DataFrame, required_column: str, *keys: Column | str
) -> DataFrame:
    """Sum `trips` by `keys` over the rows where `required_column` is not null."""
    return (
        rows.filter(F.col(required_column).isNotNull())
        .groupBy(*keys)
        .agg(F.sum("trips").alias("trips"))
    )
