"""Per-station trip duration percentiles and name history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.marts import filter_trips_with_start_station


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median and p90 duration in minutes per start station and rider type.

    Percentiles are computed from a histogram with one-second bins, so even for the busiest station
    the rows per group are bounded by the maximum valid duration in seconds.
    """
    rider_type = F.col("member_casual").alias("rider_type")
    histogram = filter_trips_with_start_station(trips).groupBy(
        "start_station_name", rider_type, "duration_seconds"
    )
    return (
        histogram.count()
        .groupBy("start_station_name", "rider_type")
        .agg(
            F.sum("count").alias("trips"),
            F.percentile("duration_seconds", [0.5, 0.9], F.col("count")).alias(
                "seconds"
            ),
        )
        .select(
            "start_station_name",
            "rider_type",
            "trips",
            (F.col("seconds")[0] / 60).alias("median_minutes"),
            (F.col("seconds")[1] / 60).alias("p90_minutes"),
        )
    )


def name_history(trips: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history per start station id, with `valid_from` and `valid_to`.

    Each id takes its most frequent name on each date, so an occasional misspelling does not create
    a new version. The window functions run over one row per id and date.
    """
    most_frequent = F.min(
        F.struct((-F.col("count")).alias("rarity"), "start_station_name")
    )
    daily_names = (
        filter_trips_with_start_station(trips)
        .filter(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", "started_date", "start_station_name")
        .count()
        .groupBy("start_station_id", "started_date")
        .agg(
            most_frequent["start_station_name"].alias("station_name"),
            F.sum("count").alias("trips"),
        )
    )
    station_window = Window.partitionBy("start_station_id")
    date_window = station_window.orderBy("started_date")
    name_changed = ~F.col("station_name").eqNullSafe(
        F.lag("station_name").over(date_window)
    )
    return (
        daily_names.withColumn("renamed", name_changed)
        .withColumn("version", F.count_if("renamed").over(date_window).cast("int"))
        .groupBy("start_station_id", "version", "station_name")
        .agg(F.min("started_date").alias("valid_from"), F.sum("trips").alias("trips"))
        .withColumn(
            "valid_to", F.lead("valid_from").over(station_window.orderBy("version"))
        )
        .select(
            "start_station_id",
            "version",
            "station_name",
            "valid_from",
            "valid_to",
            "trips",
        )
    )
