"""ML queries that train on earlier trips and predict on later ones, or score all trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.learning import demand, rhythms, unusual
from spokehouse.learning.duration import DurationModel
from spokehouse.learning.rider_type import RiderTypeModel
from spokehouse.queries.trips import read_trips
from spokehouse.runtime import checkpoint

# Trips on or after these dates are held out for evaluation and never used for training.
TRIP_HOLDOUT = date(2025, 5, 1)
DEMAND_HOLDOUT = date(2025, 6, 3)


def rider_type_model(
    spark: SparkSession, data_dir: str, holdout: date = TRIP_HOLDOUT
) -> DataFrame:
    """Predict the casual rider probability for holdout trips and trips of unknown rider type."""
    trips = read_trips(spark, data_dir)
    is_training = (F.col("started_date") < holdout) & F.col("member_casual").isNotNull()
    scored = RiderTypeModel.fit(trips.filter(is_training)).score(
        trips.filter(~is_training)
    )
    rider_type = F.col("member_casual").alias("rider_type")
    return scored.select("ride_id", "started_at", rider_type, "casual_probability")


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout: date = TRIP_HOLDOUT
) -> DataFrame:
    """Return the predicted and actual duration of each holdout trip."""
    trips = read_trips(spark, data_dir)
    is_training = F.col("started_date") < holdout
    predictions = DurationModel.fit(trips.filter(is_training)).predict(
        trips.filter(~is_training)
    )
    return predictions.select(
        "ride_id", "started_at", "duration_seconds", "predicted_seconds"
    )


def station_demand_forecast(
    spark: SparkSession, data_dir: str, holdout: date = DEMAND_HOLDOUT
) -> DataFrame:
    """Return forecast and actual daily starts per station for the four-week holdout period."""
    daily_starts = checkpoint(demand.count_daily_starts(read_trips(spark, data_dir)))
    return demand.with_actuals(
        demand.forecast_starts(daily_starts, holdout), daily_starts
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by time-of-day usage profile, such as morning, midday, evening or night."""
    return rhythms.rhythm_clusters(read_trips(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip from its duration, speed and coordinates."""
    return unusual.unusual_trip_scores(read_trips(spark, data_dir))
