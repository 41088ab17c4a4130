"""Tests for the ML models. Predictive models are evaluated on held-out trips."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse.learning import demand
from spokehouse.learning.rhythms import rhythm_clusters
from spokehouse.learning.rider_type import RiderTypeModel
from spokehouse.learning.unusual import unusual_trip_scores
from spokehouse.operators.joins import LookupTable
from spokehouse.queries import predictions
from spokehouse.queries.predictions import DEMAND_HOLDOUT, TRIP_HOLDOUT
from spokehouse.queries.trips import TRIPS_SQL, read_trips
from spokehouse.runtime import create_literal_df
from tests.builders import make_trip, make_trips_df, write_dataset
from tests.comparison import assert_matches_sql, assert_rows, sql_rows


@pytest.fixture(params=["data_dir", "large_data_dir"])
def sample(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def untrained_dir(tmp_path):
    """A dataset with no training data and one minimal trip to score."""
    return write_dataset(tmp_path, trips_raw=[make_trip("2025-06-10 08:00:00")])


@pytest.fixture(params=["malformed_dir", "empty_dir", "untrained_dir"])
def awkward(request):
    return request.getfixturevalue(request.param)


def as_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def test_rider_type_model_meets_minimum_auc(spark, sample):
    scored_pdf = as_pandas(predictions.rider_type_model(spark, sample)).dropna(
        subset="rider_type"
    )
    ranks = scored_pdf.casual_probability.rank()
    is_casual = scored_pdf.rider_type == "casual"
    roc_auc = (ranks[is_casual].mean() - (is_casual.sum() + 1) / 2) / (~is_casual).sum()
    assert roc_auc >= 0.75


def test_held_out_and_unlabeled_trips_get_valid_probabilities(spark, awkward):
    scored_df = predictions.rider_type_model(spark, awkward, holdout=date(2024, 11, 1))
    assert_matches_sql(
        scored_df.withColumn(
            "casual_probability", F.col("casual_probability").between(0, 1)
        ),
        awkward,
        f"""SELECT ride_id, started_at, member_casual AS rider_type, true AS casual_probability
            FROM {TRIPS_SQL} WHERE started_date >= '2024-11-01' OR member_casual IS NULL""",
    )


@pytest.mark.parametrize(("rider", "probability"), [("member", 0.0), ("casual", 1.0)])
def test_model_trained_on_single_class_predicts_that_class(spark, rider, probability):
    trips_df = make_trips_df(spark, [make_trip(member_casual=rider)] * 2)
    assert (
        RiderTypeModel.fit(trips_df).score(trips_df).first().casual_probability
        == probability
    )


def test_rider_type_scoring_works_after_sizing_lookup_table_in_same_session(spark):
    trips_df = make_trips_df(
        spark,
        [make_trip(member_casual="member")] * 3 + [make_trip(member_casual="casual")],
    )
    LookupTable(spark.range(1))
    scored_rows = RiderTypeModel.fit(trips_df).score(trips_df).collect()
    assert [row.casual_probability for row in scored_rows] == pytest.approx(
        [0.25] * 4, abs=0.01
    )


def test_duration_model_beats_median_baseline(spark, sample):
    predictions_pdf = as_pandas(predictions.trip_duration_model(spark, sample))
    sql = f"SELECT median(duration_seconds) FROM {TRIPS_SQL} WHERE started_date < '{TRIP_HOLDOUT}'"
    [(median,)] = sql_rows(sample, sql)
    mae = (
        (predictions_pdf.duration_seconds - predictions_pdf.predicted_seconds)
        .abs()
        .mean()
    )
    assert mae <= 0.7 * (predictions_pdf.duration_seconds - median).abs().mean()


def test_held_out_trips_get_predicted_durations_in_valid_range(spark, awkward):
    predictions_df = predictions.trip_duration_model(
        spark, awkward, holdout=date(2024, 11, 1)
    )
    assert_matches_sql(
        predictions_df.withColumn(
            "predicted_seconds", F.col("predicted_seconds").between(60, 86400)
        ),
        awkward,
        f"""SELECT ride_id, started_at, duration_seconds, true AS predicted_seconds
            FROM {TRIPS_SQL} WHERE started_date >= '2024-11-01'""",
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample):
    forecast_pdf = as_pandas(predictions.station_demand_forecast(spark, sample))
    sql = f"SELECT start_station_name, started_date, count(*) FROM {TRIPS_SQL} GROUP BY ALL"
    daily_starts = {(name, day): count for name, day, count in sql_rows(sample, sql)}
    keys = list(
        zip(forecast_pdf.start_station_name, forecast_pdf.trip_date, strict=True)
    )
    last_week_baseline = [
        daily_starts.get(
            (name, DEMAND_HOLDOUT + timedelta((day - DEMAND_HOLDOUT).days % 7 - 7)), 0
        )
        for name, day in keys
    ]
    assert forecast_pdf.actual_trips.tolist() == [
        daily_starts.get(key, 0) for key in keys
    ]
    error = np.linalg.norm(forecast_pdf.forecast_trips - forecast_pdf.actual_trips)
    assert error < 0.8 * np.linalg.norm(last_week_baseline - forecast_pdf.actual_trips)
    assert forecast_pdf.forecast_trips.sum() == pytest.approx(
        forecast_pdf.actual_trips.sum(), rel=0.25
    )


def test_every_known_station_gets_four_weeks_of_forecasts(spark, awkward):
    forecast_df = predictions.station_demand_forecast(spark, awkward)
    valid_count = F.count_if(F.col("forecast_trips").between(0, 1e6)).alias("forecasts")
    assert_matches_sql(
        forecast_df.groupBy("start_station_name").agg(valid_count),
        awkward,
        f"""SELECT DISTINCT start_station_name, 28::BIGINT AS forecasts FROM {TRIPS_SQL}
            WHERE start_station_name IS NOT NULL AND started_date < '{DEMAND_HOLDOUT}'""",
    )


def test_forecast_does_not_leak_holdout_data(spark, data_dir):
    starts_df = demand.count_daily_starts(read_trips(spark, data_dir))
    history_df = starts_df.where(F.col("trip_date") < DEMAND_HOLDOUT)
    assert_rows(
        *(demand.forecast_starts(df, DEMAND_HOLDOUT) for df in (starts_df, history_df))
    )


def test_forecast_handles_weekly_seasonality_and_renamed_station(spark):
    def get_trip_count(day):
        return 300 if day.weekday() == 5 else 100

    dates_by_age = {age: DEMAND_HOLDOUT - timedelta(age) for age in range(1, 71)}
    rows = [
        ("new" if age <= 14 else "old", day, get_trip_count(day))
        for age, day in dates_by_age.items()
    ]
    starts_df = create_literal_df(
        spark, rows, "start_station_name string, trip_date date, trips bigint"
    )
    for name, day, forecast in demand.forecast_starts(
        starts_df, DEMAND_HOLDOUT
    ).collect():
        assert forecast == pytest.approx(
            get_trip_count(day) if name == "new" else 0, abs=3
        )


def test_three_year_old_trips_have_nonzero_forecast_weight(spark):
    def forecast_inactive_station(oldest_trip_count):
        rows = [
            ("busy", DEMAND_HOLDOUT - timedelta(age), 100) for age in range(1, 1096)
        ]
        rows.append(("gone", DEMAND_HOLDOUT - timedelta(1095), oldest_trip_count))
        schema = "start_station_name string, trip_date date, trips bigint"
        starts_df = create_literal_df(spark, rows, schema)
        forecast_df = demand.forecast_starts(starts_df, DEMAND_HOLDOUT).where(
            "start_station_name = 'gone'"
        )
        return forecast_df.agg(F.sum("forecast_trips")).first()[0]

    assert 0 < forecast_inactive_station(10) < forecast_inactive_station(1000) < 1e-3


def test_clusters_are_compact_and_report_distance_to_centroid(spark, sample):
    clusters_pdf = as_pandas(predictions.station_usage_clusters(spark, sample))
    clusters_pdf = clusters_pdf.set_index("start_station_name").sort_index()
    sql = f"SELECT start_station_name, hour(started_at) FROM {TRIPS_SQL}"
    starts_pdf = pd.DataFrame(sql_rows(sample, sql))
    hourly_counts = pd.crosstab(starts_pdf[0], starts_pdf[1]).loc[
        lambda table: table.sum(axis=1) >= 20
    ]
    assert clusters_pdf.trips.to_dict() == hourly_counts.sum(axis=1).to_dict()
    assert clusters_pdf.peak_hour.to_dict() == hourly_counts.idxmax(axis=1).to_dict()

    profiles = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters_pdf.cluster).mean()
    distances = centroids.apply(
        lambda centroid: ((profiles - centroid) ** 2).sum(axis=1) ** 0.5, axis=1
    )
    expected_distances = [
        distances.loc[cluster, name] for name, cluster in clusters_pdf.cluster.items()
    ]
    assert set(clusters_pdf.cluster) <= {0, 1, 2, 3}
    assert clusters_pdf.distance.tolist() == pytest.approx(expected_distances)
    assert (distances.idxmin() == clusters_pdf.cluster).mean() >= 0.95
    assert (clusters_pdf.distance**2).sum() <= 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


@pytest.mark.parametrize("stations", ["", "a", "ab"])
def test_fewer_stations_than_clusters(spark, stations):
    rows = [make_trip(start_station_name=name) for name in stations * 20 + "z" * 19]
    clusters_df = rhythm_clusters(make_trips_df(spark, rows))
    assert_rows(clusters_df, [(name, 20, 8, 0, 0.0) for name in stations])


def test_flags_anomalous_trips(spark):
    def make_route_trip(ride_id, seconds, **overrides):
        route = {"start_station_name": "A", "start_lat": "46.40", "start_lng": "-33.7"}
        route |= {"end_station_name": "B", "end_lat": "46.42", "end_lng": "-33.7"}
        return make_trip(seconds=seconds, ride_id=ride_id, **route | overrides)

    normal_trips = [
        make_route_trip("usual", seconds) for seconds in range(600, 1000, 5)
    ]
    # These anomalies are synthetic.
    anomalous_trips = [
        make_route_trip("left undocked", 30_000),
        make_route_trip("in a van", 70),
        make_route_trip("sprint", 250),
        make_route_trip("adrift", 800, end_lat="46.9"),
        make_route_trip("no fix", 800, start_lat="0"),
        make_route_trip("lost", 800, end_station_name=None, end_lat=None, end_lng=None),
    ]
    scored_df = unusual_trip_scores(
        make_trips_df(spark, normal_trips + anomalous_trips)
    )
    assert_rows(
        scored_df.groupBy("ride_id", "reason", F.col("score") >= 1).count(),
        [
            ("usual", None, False, len(normal_trips)),
            ("left undocked", "too_long", True, 1),
            ("in a van", "too_fast", True, 1),
            ("sprint", "too_short", True, 1),
            ("adrift", "faulty_position", True, 1),
            ("no fix", "faulty_position", True, 1),
            ("lost", None, False, 1),
        ],
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, awkward):
    scored_df = predictions.unusual_trip_scores(spark, awkward)
    result_df = scored_df.select(
        "ride_id", "started_at", F.col("score").between(0, 1e9).alias("finite")
    )
    sql = f"SELECT ride_id, started_at, true AS finite FROM {TRIPS_SQL}"
    assert_matches_sql(result_df, awkward, sql)


def test_sample_dataset_has_low_anomaly_rate(spark, data_dir):
    scored_df = predictions.unusual_trip_scores(spark, data_dir)
    assert 0 < scored_df.agg(F.count("reason") / F.count("*")).first()[0] < 0.03
