"""Cluster stations by their hourly distribution of trip starts."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.marts import filter_trips_with_start_station
from spokehouse.runtime import run_concurrently, materialize_to_parquet


def build_hourly_profiles(trips: DataFrame, min_trips: int = 20) -> DataFrame:
    """Compute `peak_hour` and a `profile` of 24 hourly shares per station with enough trips."""
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    profile = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: F.coalesce(F.try_element_at("by_hour", hour), F.lit(0))
        / F.col("trips"),
    )
    peak_hour = F.array_position("profile", F.array_max("profile")).cast("int") - 1
    return (
        filter_trips_with_start_station(trips)
        .groupBy("start_station_name", F.hour("started_at").alias("hour"))
        .count()
        .groupBy("start_station_name")
        .agg(F.sum("count").alias("trips"), counts_by_hour.alias("by_hour"))
        .filter(F.col("trips") >= min_trips)
        .withColumn("profile", profile)
        .select("start_station_name", "trips", peak_hour.alias("peak_hour"), "profile")
    )


def rhythm_clusters(
    trips: DataFrame, clusters: int = 4, restarts: int = 4
) -> DataFrame:
    """Assign each station a `cluster` and the Euclidean `distance` of its profile to the centroid.

    K-means can converge to a poor local optimum, so it is fitted with several seeds and the model
    with the lowest training cost is used.
    """
    profiles = materialize_to_parquet(build_hourly_profiles(trips))
    stations = profiles.withColumn("features", array_to_vector("profile"))
    if profiles.isEmpty():
        assigned = stations.withColumn("cluster", F.lit(0))
    else:
        # Unlike the default solver, `row` handles fewer distinct profiles than clusters.
        kmeans = partial(
            KMeans, k=clusters, maxIter=100, solver="row", predictionCol="cluster"
        )
        estimators = [kmeans(seed=seed) for seed in range(restarts)]
        models = run_concurrently(
            trips.sparkSession, *[partial(est.fit, stations) for est in estimators]
        )
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            stations
        )

    mean = vector_to_array(Summarizer.mean(F.col("features")))
    centroids = assigned.groupBy("cluster").agg(mean.alias("centre"))
    squared_diffs = F.zip_with("profile", "centre", lambda x, y: (x - y) ** 2)
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    # The broadcast side has one row per cluster.
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "start_station_name",
        "trips",
        "peak_hour",
        "cluster",
        distance.alias("distance"),
    )
