"""Forecast daily trip starts per station.

Individual stations are too noisy to extrapolate, so the forecast is top-down: the system-wide
volume for a day of the week, times the station's recent share on that type of day, times the
probability that the station is still open.
"""

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.functions.times import is_weekend
from spokehouse.operators.marts import filter_trips_with_start_station
from spokehouse.runtime import create_literal_df

# Half-life of the exponential decay that weights each day in a station's share.
_HALF_LIFE_DAYS = 28
# Lookback windows for the system's level, trend and weekly seasonality. Trends reverse with the
# seasons, so the trend is damped by 10% per forecast day.
_LEVEL_DAYS = 21
_TREND_DAYS = 56
_SEASONALITY_WEEKS = 16
_TREND_DAMPING = 0.9
# Pseudo-count that shrinks a station's weekend share towards the system's.
_PRIOR_TRIPS = 20
# Prior probability that a station has closed, before accounting for its recent inactivity.
_PRIOR_CLOSED = 0.01


def count_daily_starts(trips: DataFrame) -> DataFrame:
    """Count trip starts per station and `trip_date`."""
    trip_date = F.col("started_date").alias("trip_date")
    station_days = filter_trips_with_start_station(trips).groupBy(
        "start_station_name", trip_date
    )
    return station_days.agg(F.count("*").alias("trips"))


def forecast_starts(starts: DataFrame, first_day: date, days: int = 28) -> DataFrame:
    """Predict `forecast_trips` per station and date from `first_day`, using earlier daily starts.

    `starts` is read twice and should be materialized. Only one system-wide total per day is
    collected to the driver.
    """
    age = F.datediff(F.lit(first_day), "trip_date")
    history = starts.filter(age >= 1).withColumn("age", age)
    totals = dict(history.groupBy("age").sum("trips").collect())
    volume = np.zeros(max([7, *totals]))
    for age_days, trip_count in totals.items():
        volume[age_days - 1] = trip_count

    weighted_trips = F.col("trips") * F.pow(0.5, F.col("age") / _HALF_LIFE_DAYS)
    stations = history.groupBy("start_station_name").agg(
        total(weighted_trips).alias("weight"),
        total(F.when(is_weekend("trip_date"), weighted_trips)).alias("weekend_weight"),
        F.max("age").alias("first_age"),
        F.min("age").alias("last_age"),
    )
    system_stats = _compute_system_exposure(
        starts.sparkSession, volume, first_day, list(totals)
    )
    exposure = system_stats.select(
        F.col("age").alias("first_age"), "exposure", "weekend_share"
    )
    inactivity = system_stats.select(F.col("age").alias("last_age"), "trips_since")

    system_trips = F.get(F.lit(_forecast_system_volume(volume, days).tolist()), "ahead")
    forecast = F.greatest(system_trips * _expected_share(), F.lit(0.0))
    return (
        stations.join(exposure, "first_age")
        .join(inactivity, "last_age")
        .withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("trip_date", F.date_add(F.lit(first_day), "ahead"))
        .select("start_station_name", "trip_date", forecast.alias("forecast_trips"))
    )


def with_actuals(forecast: DataFrame, starts: DataFrame) -> DataFrame:
    """Left join `actual_trips` onto the forecast, defaulting to 0."""
    join_keys = ["start_station_name", "trip_date"]
    actual = F.coalesce("trips", F.lit(0)).alias("actual_trips")
    return forecast.join(starts, join_keys, "left").select(
        *join_keys, actual, "forecast_trips"
    )


def _expected_share() -> Column:
    """Return a station's expected share of system-wide trips on `trip_date`."""
    share = F.coalesce(F.try_divide("weight", "exposure"), F.lit(0.0))
    prior = F.col("weekend_share")
    posterior = (F.col("weekend_weight") + _PRIOR_TRIPS * prior) / (
        F.col("weight") + _PRIOR_TRIPS
    )
    day_type_factor = F.when(
        is_weekend("trip_date"), F.try_divide(posterior, prior)
    ).otherwise(F.try_divide(1 - posterior, 1 - prior))
    p_open = _open_probability(missed_trips=share * F.col("trips_since"))
    return share * p_open * F.coalesce(day_type_factor, F.lit(1.0))


def _open_probability(missed_trips: Column) -> Column:
    """Return the probability that a station is open, given the trips expected since its last use.

    It starts at 1 and decays towards 0. Trips are bursty, so the likelihood of inactivity at an
    open station is modelled as a Poisson count of 0 at half its rate.
    """
    p_idle_if_open = F.exp(-missed_trips / 2)
    return p_idle_if_open / (p_idle_if_open + _PRIOR_CLOSED * (1 - p_idle_if_open))


def _compute_system_exposure(
    spark: SparkSession, volume: np.ndarray, first_day: date, observed_ages: list[int]
) -> DataFrame:
    """Compute cumulative system-wide trip totals for each observed `age` in days.

    `exposure` is the decay-weighted trip count from that day on, the denominator of the share of a
    station first seen then. It spans at least a week, so that a single trip yesterday is not
    extrapolated to one per day. `trips_since` is the unweighted trip count after that day.
    """
    ages = np.arange(1, len(volume) + 1)
    weekend = (first_day.weekday() - ages) % 7 >= 5
    weighted = volume * 0.5 ** (ages / _HALF_LIFE_DAYS)
    window_end = np.maximum(ages, 7) - 1
    exposure = weighted.cumsum()[window_end]
    weekend_share = (weighted * weekend).cumsum()[window_end] / np.where(
        exposure > 0, exposure, 1
    )
    columns = (ages, exposure, weekend_share, volume.cumsum() - volume)
    is_observed = np.isin(ages, observed_ages)
    return create_literal_df(
        spark,
        zip(*[column[is_observed].tolist() for column in columns], strict=True),
        "age int, exposure double, weekend_share double, trips_since double",
    )


def _forecast_system_volume(volume: np.ndarray, days: int) -> np.ndarray:
    """Forecast system-wide daily trips from historical daily volume, ordered newest first.

    Level, trend and seasonality use medians to be robust to outliers such as storms and festivals.
    """
    history = np.trim_zeros(volume, "b")
    if not len(history):
        return np.zeros(days)
    seasonality = _estimate_weekday_seasonality(history)
    deseasonalized = history / np.resize(seasonality, len(history))
    slope = _estimate_daily_trend(deseasonalized[:_TREND_DAYS])
    detrended = (deseasonalized + slope * np.arange(len(history)))[:_LEVEL_DAYS]
    level = np.median(detrended) or detrended.mean()
    trend = slope * np.cumsum(_TREND_DAMPING ** np.arange(1, days + 1))
    return (level + trend) * np.resize(seasonality[::-1], days)


def _estimate_weekday_seasonality(history: np.ndarray) -> np.ndarray:
    """Estimate day-of-week factors relative to the weekly mean. Skips weeks with a zero day."""
    weeks = history[: len(history) // 7 * 7].reshape(-1, 7)[:_SEASONALITY_WEEKS]
    weeks = weeks[weeks.all(axis=1)]
    if not len(weeks):
        return np.ones(7)
    return np.median(weeks / weeks.mean(axis=1, keepdims=True), axis=0)


def _estimate_daily_trend(history: np.ndarray) -> float:
    """Return the median slope between days half the period apart, or 0 for under two weeks."""
    half = len(history) // 2
    return (
        np.median(history[:half] - history[half : 2 * half]) / half
        if half >= 7
        else 0.0
    )
