"""Anomaly scoring for trips that are within the duration bounds but still implausible."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.fences import pushdown_barrier
from spokehouse.functions.geo import distance_m, is_valid_position
from spokehouse.learning.duration import DurationModel
from spokehouse.operators.flows import station_visits
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.proximity import station_locations
from spokehouse.runtime import run_concurrently
from spokehouse.schemas import COORDINATE_COLUMNS

# Floor on the standard deviation of the log duration, for trip groups with very low variance.
_MIN_LOG_SPREAD = 0.15
_OUTPUT_COLUMNS = (
    "source_month",
    "ride_id",
    "started_at",
    "start_station_name",
    "end_station_name",
    "rideable_type",
    "duration_seconds",
)


def unusual_trip_scores(
    trips: DataFrame,
    max_deviations: float = 4.0,
    max_speed_kmh: float = 45.0,
    max_offset_m: float = 1000.0,
) -> DataFrame:
    """Return one row per trip with an anomaly `score`, which is at least 1 if any check fails.

    - `faulty_position`: a position is invalid, or far from its station's usual location.
    - `too_fast`: the straight-line speed is too high for a bike.
    - `too_long` or `too_short`: the duration is many robust standard deviations from that of trips
      with the same distance, vehicle, rider type and day type, e.g. due to a badly docked bike.

    The score is the maximum of the three metrics, each divided by its threshold. `reason` is the
    first failed check in the order above, because a bad position also distorts the other two.
    """
    visits = station_visits(trips).filter(is_valid_position(F.col("lat"), F.col("lng")))
    positions = visits.withColumn("trips", F.lit(1))
    model, locations = run_concurrently(
        trips.sparkSession,
        lambda: DurationModel.fit(trips),
        lambda: LookupTable(station_locations(positions)),
    )
    required_columns = (
        *_OUTPUT_COLUMNS,
        *COORDINATE_COLUMNS,
        "distance_m",
        "predicted_seconds",
        "log_spread",
    )
    predictions = model.predict(trips).select(pushdown_barrier(*required_columns))
    with_offsets = _with_station_distance(
        _with_station_distance(predictions, locations, "start"), locations, "end"
    )
    log_ratio = F.log(F.col("duration_seconds") / F.col("predicted_seconds"))
    metrics = with_offsets.select(
        *_OUTPUT_COLUMNS,
        F.col("predicted_seconds").alias("expected_seconds"),
        (log_ratio / F.greatest("log_spread", F.lit(_MIN_LOG_SPREAD))).alias(
            "deviations"
        ),
        (3.6 * F.col("distance_m") / F.col("duration_seconds")).alias("speed_kmh"),
        F.greatest("start_offset_m", "end_offset_m").alias("station_offset_m"),
        (~(F.col("start_usable") & F.col("end_usable"))).alias("impossible"),
    )

    deviations = F.col("deviations")
    offset_ratio = F.col("station_offset_m") / max_offset_m
    component_scores = {
        "position_strain": F.greatest(offset_ratio, F.col("impossible").cast("double")),
        "speed_strain": F.col("speed_kmh") / max_speed_kmh,
        "duration_strain": F.abs(deviations) / max_deviations,
    }
    reason = (
        F.when(F.col("position_strain") >= 1, "faulty_position")
        .when(F.col("speed_strain") >= 1, "too_fast")
        .when(deviations >= max_deviations, "too_long")
        .when(deviations <= -max_deviations, "too_short")
    )
    score_columns = {"score": F.greatest(*component_scores), "reason": reason}
    return (
        metrics.withColumns(component_scores)
        .withColumns(score_columns)
        .drop("impossible", *component_scores)
    )


def _with_station_distance(
    trips: DataFrame, locations: LookupTable, side: str
) -> DataFrame:
    """Add a position validity flag (null if missing) and station distance for one end of a trip."""
    position = F.col(f"{side}_lat"), F.col(f"{side}_lng")
    join_keys = {"station_name": F.col(f"{side}_station_name")}
    usable_column = f"{side}_usable"
    offset = distance_m(*position, F.col("station_lat"), F.col("station_lng"))
    return (
        locations.join(trips, join_keys, "left", spread_by=["started_at"])
        .withColumn(usable_column, is_valid_position(*position))
        .select(
            *trips.columns,
            usable_column,
            F.when(F.col(usable_column), offset).alias(f"{side}_offset_m"),
        )
    )
