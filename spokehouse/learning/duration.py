"""Predict trip duration from the durations of similar trips."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.geo import trip_distance_m
from spokehouse.functions.times import is_weekend
from spokehouse.operators.cleaning import DEFAULT_RULES
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import built_once, materialize_to_parquet

# Duration histogram bins are 1% wide, giving fewer than 800 bins from a minute to a day.
_BINS_PER_LOG_UNIT = 100
# Distance bands start about 40 m wide and widen to 13% beyond a few hundred metres.
_BANDS_PER_LOG_UNIT = 8
_BAND_SCALE_M = 300
# Fallback when there is no training data: a median of ten minutes and a log-scale spread of 1.
_PRIOR = [600.0, 1.0]
# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


@dataclass(frozen=True)
class DurationModel:
    """Median and spread of trip duration per segment, at every rollup level.

    A segment (a row of `kinds`) is a distance band, vehicle type, rider type and day type. The
    prediction is the median of the most granular segment with enough trips: it minimizes absolute
    error and is robust to outliers such as bikes left undocked for hours. Fitting takes one pass.
    """

    kinds: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, min_trips: int = 20) -> "DurationModel":
        features = _feature_columns()
        duration_bin = F.floor(F.log("duration_seconds") * _BINS_PER_LOG_UNIT + 0.5)
        q1, q2, q3 = (
            F.col("quartiles")[index] / _BINS_PER_LOG_UNIT for index in range(3)
        )
        min_secs = F.lit(DEFAULT_RULES.min_seconds)
        max_secs = F.lit(DEFAULT_RULES.max_seconds)
        median = F.greatest(min_secs, F.least(F.exp(q2), max_secs))
        segments = (
            _with_features(trips)
            .groupBy(*features, duration_bin.alias("bin"))
            .count()
            .rollup(*features)
            .agg(
                (len(features) - F.bit_count(F.grouping_id())).alias("depth"),
                F.sum("count").alias("trips"),
                F.percentile("bin", [0.25, 0.5, 0.75], F.col("count")).alias(
                    "quartiles"
                ),
            )
            .filter((F.col("trips") >= min_trips) | (F.col("depth") == 0))
            .select(
                *features,
                "depth",
                F.array(median, (q3 - q1) / _NORMAL_IQR).alias("usual"),
            )
        )
        return cls(materialize_to_parquet(segments))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `distance_m`, `predicted_seconds` and `log_spread` (robust stddev of log duration).

        The trip's end time is not used. Fallbacks are resolved once per distinct segment, so the
        trips themselves are joined only once.
        """
        features = _feature_columns()
        featurized = _with_features(trips)
        matched = featurized.select(*features).distinct()
        fallback_cols = []
        for depth in range(len(features), 0, -1):
            join_keys = list(features)[:depth]
            stats_col = f"usual_{depth}"
            segments = self._at_depth(depth).select(
                *join_keys, F.col("usual").alias(stats_col)
            )
            matched = matched.join(segments, join_keys, "left")
            fallback_cols.append(stats_col)
        overall = self._at_depth(0).select("usual").scalar()
        resolved = matched.withColumn(
            "usual", F.coalesce(*fallback_cols, overall, F.lit(_PRIOR))
        )
        output_cols = {
            "predicted_seconds": F.get("usual", 0),
            "log_spread": F.get("usual", 1),
        }
        lookup = LookupTable(
            resolved.withColumns(output_cols).select(*features, *output_cols)
        )
        return lookup.join(featurized, list(features), spread_by=["started_at"]).drop(
            *features
        )

    def _at_depth(self, depth: int) -> DataFrame:
        return self.kinds.filter(F.col("depth") == depth)


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumn("distance_m", trip_distance_m()).withColumns(
        _feature_columns()
    )


@built_once
def _feature_columns() -> dict[str, Column]:
    """Return the segment features, most predictive first. They are join keys, so none is null."""
    band = F.floor(F.log1p(F.col("distance_m") / _BAND_SCALE_M) * _BANDS_PER_LOG_UNIT)
    is_round_trip = F.col("start_station_name") == F.col("end_station_name")
    return {
        "distance_band": F.when(is_round_trip, 0).otherwise(
            F.coalesce(band, F.lit(-1))
        ),
        "vehicle": F.coalesce("rideable_type", F.lit("")),
        "rider": F.coalesce("member_casual", F.lit("")),
        "weekend": is_weekend("started_date"),
    }
