"""Concentration metrics for the distribution of trip starts across stations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.marts import filter_trips_with_start_station
from spokehouse.operators.running import with_running_totals


def concentration_curve(stations: DataFrame) -> DataFrame:
    """Rank stations by `trip_starts` and compute cumulative shares of starts and of stations.

    Ties are broken by name. Shares are ratios of integers, so the curve ends at exactly 1.
    """
    counts = stations.select("start_station_name", F.col("trip_starts").alias("trips"))
    total_trips = F.col("group_weight")
    return _rank_stations(counts).select(
        "start_station_name",
        "trips",
        F.col("position").cast("int").alias("station_rank"),
        (F.col("trips") / total_trips).alias("trip_share"),
        (F.col("running_weight") / total_trips).alias("cumulative_share"),
        (F.col("position") / F.col("group_rows")).alias("station_pct"),
    )


def top_shares(curve: DataFrame, percents: Sequence[int] = (10, 20)) -> DataFrame:
    """Return the share of starts at the top `percents` of stations, rounding station counts up.

    The curve is monotonic, so `min` selects the first point at or above each threshold. An empty
    curve yields 0 stations and a null share.
    """
    points = []
    for percent in percents:
        meets_threshold = F.col("station_pct") >= percent / 100
        station_count = F.min(F.when(meets_threshold, F.col("station_rank")))
        points.append(
            F.struct(
                F.lit(percent).alias("top_percent"),
                F.coalesce(station_count, F.lit(0)).cast("bigint").alias("stations"),
                F.min(F.when(meets_threshold, F.col("cumulative_share"))).alias(
                    "trip_share"
                ),
            )
        )
    return curve.agg(F.array(*points).alias("points")).select(F.inline("points"))


def monthly_ranking(trips: DataFrame) -> DataFrame:
    """Rank stations within each calendar month and include their rank in the previous month."""
    counts = (
        filter_trips_with_start_station(trips)
        .groupBy("started_month", "start_station_name")
        .agg(F.count("*").alias("trips"))
    )
    rank = F.col("position").cast("int")
    window = Window.partitionBy("start_station_name").orderBy("started_month")
    is_consecutive_month = F.lag("started_month").over(window) == F.add_months(
        "started_month", -1
    )
    return _rank_stations(counts, "started_month").select(
        *counts.columns,
        rank.alias("station_rank"),
        (F.col("running_weight") / F.col("group_weight")).alias("cumulative_share"),
        F.when(is_consecutive_month, F.lag(rank).over(window)).alias("previous_rank"),
    )


def _rank_stations(counts: DataFrame, *partition_by: str) -> DataFrame:
    return with_running_totals(
        counts, partition_by, [F.desc("trips"), "start_station_name"], "trips"
    )
