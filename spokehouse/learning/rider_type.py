"""Classify trips as casual or member."""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.geo import trip_distance_m
from spokehouse.functions.times import is_weekend
from spokehouse.runtime import built_once, cached, create_scratch_dir

# Feature hashing fixes the model size for any number of stations and needs no vocabulary.
_NUM_HASH_FEATURES = 1 << 14
# Longer distances indicate bad coordinates rather than real rides.
_MAX_DISTANCE_M = 50_000


@dataclass(frozen=True)
class RiderTypeModel:
    """A logistic regression on a trip's time, duration, distance, vehicle and stations."""

    regression: LogisticRegressionModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "RiderTypeModel":
        """Train on the trips whose rider type is known."""
        train = trips.filter(F.col("member_casual").isNotNull())
        if train.isEmpty():
            return cls(None)
        labelled = train.withColumn(
            "label", (F.col("member_casual") == "casual").cast("double")
        )
        estimator = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=30, tol=1e-3
        )
        # The estimator scans its input twice before caching it, and feature hashing is expensive.
        with cached(_with_features(labelled).select("label", "features")) as examples:
            model = _strip_training_summary(trips.sparkSession, estimator.fit(examples))
        return cls(model.setRawPredictionCol("").setPredictionCol(""))

    def score(self, trips: DataFrame) -> DataFrame:
        """Add `casual_probability`, which is 0.5 if the model had no training data."""
        if self.regression is None:
            return trips.withColumn("casual_probability", F.lit(0.5))
        scored = self.regression.transform(_with_features(trips))
        casual_probability = vector_to_array(F.col("probability"))[1]
        return scored.select(
            *trips.columns, casual_probability.alias("casual_probability")
        )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    Scoring sends the model to the executors. The summary references the session, which cannot be
    serialized once any of its jobs has used an `Observation`.
    """
    path = f"{create_scratch_dir(spark)}/model"
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)


def _with_features(trips: DataFrame) -> DataFrame:
    features = _feature_columns()
    hasher = FeatureHasher(
        numFeatures=_NUM_HASH_FEATURES, inputCols=list(features), outputCol="features"
    )
    return hasher.transform(trips.withColumns(features))


@built_once
def _feature_columns() -> dict[str, Column]:
    """Return the features to hash. Strings and booleans are categorical; nulls are ignored."""
    distance = trip_distance_m()
    has_moved = distance.between(100, _MAX_DISTANCE_M)
    season_angle = F.dayofyear("started_date") * (2 * math.pi / 365.25)
    return {
        "hour_of_week": F.concat_ws(
            "/", is_weekend("started_date"), F.hour("started_at")
        ),
        "season_sin": F.sin(season_angle),
        "season_cos": F.cos(season_angle),
        "log_ten_minutes": F.log(F.col("duration_seconds") / 600),
        "log_kilometres": F.when(has_moved, F.log(distance / 1000)),
        "moved": has_moved,
        "vehicle": F.col("rideable_type"),
        "origin": F.coalesce("start_station_name", F.lit("")),
        "destination": F.coalesce("end_station_name", F.lit("")),
    }
