"""Tests for marts and KPIs on the edge-case trips, using hand-computed expected values."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import concentration, kpis, marts, trends
from spokehouse.plans.legacy import legacy_daily_mart
from tests.builders import (
    EDGE_CASE_DAYS,
    EDGE_CASE_STATIONS,
    EDGE_CASES,
    make_trip,
    make_trips_df,
)
from tests.comparison import assert_rows


@pytest.fixture
def trips(spark):
    return make_trips_df(spark, EDGE_CASES)


def test_daily_mart_sums_subtotals_across_source_months(trips):
    assert_rows(
        marts.build_daily_mart(marts.daily_subtotals(trips, "source_month")),
        EDGE_CASE_DAYS,
    )


def test_station_mart_sums_subtotals_across_source_months(trips):
    subtotals_df = marts.station_subtotals(trips, "source_month")
    assert_rows(marts.build_station_mart(subtotals_df), EDGE_CASE_STATIONS)


def test_daily_mean_is_exact_for_a_trillion_trips_per_day(trips):
    subtotals_df = marts.daily_subtotals(trips)
    scaled_df = subtotals_df.withColumns(
        {name: F.col(name) * 10**12 for name in subtotals_df.columns[1:]}
    )
    means_df = marts.build_daily_mart(scaled_df).select(
        "trip_date", "avg_trip_duration_minutes"
    )
    assert_rows(means_df, [(row[0], row[4]) for row in EDGE_CASE_DAYS])


def test_only_legacy_mart_rounds_durations_before_averaging(spark):
    trips_df = make_trips_df(spark, [make_trip(seconds=60.4)])
    current_row = marts.build_daily_mart(marts.daily_subtotals(trips_df)).first()
    legacy_row = legacy_daily_mart(
        trips_df.withColumnRenamed("member_casual", "rider_type")
    ).first()
    assert (current_row.avg_trip_duration_minutes, legacy_row.avg_trip_minutes) == (
        Decimal("1.01"),
        1.0,
    )


@pytest.mark.parametrize("prepare", [kpis.counted, kpis.kpi_cube])
def test_kpis_from_trips_and_cube_match(trips, prepare):
    df = prepare(trips)
    weekdays = [(1, "Mon", 2), (3, "Wed", 2), (5, "Fri", 1), (7, "Sun", 2)]
    hours = [(8, 2), (9, 1), (12, 1), (17, 1), (23, 2)]
    durations = [
        ("casual", 1490 / 3, 30.0),
        ("member", 721 / 180, 61 / 60),
        (None, 61 / 60, 61 / 60),
    ]
    assert_rows(kpis.trips_by_weekday(df), weekdays, ordered=True)
    assert_rows(kpis.trips_by_hour(df), hours, ordered=True)
    assert_rows(kpis.duration_by_rider(df), durations, ordered=True)
    assert_rows(kpis.top_stations(df, limit=2), [("A", 3), ("B", 2)], ordered=True)


def test_concentration_curve_and_top_shares(trips):
    curve_df = concentration.concentration_curve(marts.station_subtotals(trips))
    assert_rows(
        curve_df,
        [
            ("A", 3, 1, 3 / 6, 3 / 6, 1 / 3),
            ("B", 2, 2, 2 / 6, 5 / 6, 2 / 3),
            ("C", 1, 3, 1 / 6, 1.0, 1.0),
        ],
    )
    shares_df = concentration.top_shares(curve_df, percents=(10, 50, 100))
    assert_rows(shares_df, [(10, 1, 1 / 2), (50, 2, 5 / 6), (100, 3, 1.0)])


def test_rider_shares_include_unknown_riders_and_window_bounds(trips):
    trend_df = trends.rider_trend(
        trips, trends.DateWindow(date(2024, 7, 31), date(2024, 8, 4))
    )
    assert_rows(
        trends.share_pivot(trend_df),
        [
            (date(2024, 7, 31), 0.5, 0.5, 0.0),
            (date(2024, 8, 2), 0.0, 1.0, 0.0),
            (date(2024, 8, 4), 0.0, 0.0, 1.0),
        ],
    )


def test_date_window_rejects_reversed_bounds():
    with pytest.raises(ValueError, match="reversed"):
        trends.DateWindow(date(2024, 8, 1), date(2024, 7, 31))
