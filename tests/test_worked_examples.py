"""Test reports on small synthetic trip datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal
from math import radians

import pytest

from spokehouse.queries import (
    audits,
    builds,
    exploration,
    kpis,
    reloads,
    stations,
    trends,
)
from tests.builders import EDGE_CASES, make_trip, write_dataset
from tests.comparison import assert_rows


@pytest.fixture
def report(spark, tmp_path):
    def run_query(query, trips_raw=(), **tables):
        return query(spark, write_dataset(tmp_path, trips_raw=trips_raw, **tables))

    return run_query


def july(day: int) -> date:
    return date(2024, 7, day)


def make_trip_on_day(
    day: date | str, seconds: float = 600, **columns: str | None
) -> dict:
    return make_trip(f"{day} 08:00:00", seconds, **columns)


def test_rolling_trend_includes_empty_days_and_excludes_trips_outside_reporting_window(
    report,
):
    rows = [
        make_trip_on_day("2024-06-30"),
        make_trip_on_day(july(1), member_casual="casual"),
        make_trip_on_day(july(1)),
        *[make_trip_on_day(july(8))] * 7,
    ]
    trend_rows = report(trends.daily_rolling_trend, rows).collect()
    assert len(trend_rows) == 365
    assert_rows(
        [row for row in trend_rows if row.trip_date in map(july, (1, 2, 7, 8, 15))],
        [
            (july(1), 2, 2.0, 0.5, None),
            (july(2), 0, 1.0, 0.5, None),
            (july(7), 0, 2 / 7, 0.5, None),
            (july(8), 7, 1.0, 0.0, 5),
            (july(15), 0, 0.0, None, -7),
        ],
    )


def test_daily_volume_at_exactly_half_or_twice_baseline_is_normal(report):
    trips_by_day = {1: 4, 8: 2, 15: 2, 2: 1, 9: 2, 3: 3}
    rows = [
        make_trip_on_day(july(day))
        for day, num_trips in trips_by_day.items()
        for _ in range(num_trips)
    ]
    volume_rows = report(trends.daily_volume_anomalies, rows).collect()
    assert len(volume_rows) == 15
    assert_rows(
        [row for row in volume_rows if row.trips or row.baseline],
        [
            (july(1), 4, 2.0, "normal"),
            (july(8), 2, 3.0, "normal"),
            (july(15), 2, 3.0, "normal"),
            (july(2), 1, 2.0, "normal"),
            (july(9), 2, 1.0, "normal"),
            (july(3), 3, 0.0, "high"),
            (july(10), 0, 3.0, "low"),
        ],
    )


def test_hourly_demand_averages_over_53_mondays_and_52_sundays(report):
    rows = [
        make_trip_on_day(july(1), member_casual="Member"),
        make_trip_on_day("2025-06-30"),
        make_trip_on_day("2025-07-07"),
    ]
    demand_rows = report(
        trends.weekday_hour_demand, [*rows, make_trip("2024-07-07 23:59:59")]
    ).collect()
    assert len(demand_rows) == 168
    nonzero_rows = [row for row in demand_rows if row.total_trips]
    assert_rows(nonzero_rows, [(1, 8, 2, 1, 0, 2 / 53), (7, 23, 1, 0, 0, 1 / 52)])


def test_distances_exclude_invalid_coordinates(report):
    common_columns = {
        "rideable_type": "e",
        "start_lat": "41",
        "start_lng": "-87",
        "end_lng": "-87",
    }
    end_lat_by_duration = {60.5: "42", 119: "41", 180: "0"}
    rows = [
        make_trip(seconds=seconds, end_lat=lat, **common_columns)
        for seconds, lat in end_lat_by_duration.items()
    ]
    assert_rows(
        report(
            trends.bike_type_usage,
            [*rows, make_trip(rideable_type="", member_casual="casual")],
        ),
        [
            (july(1), "e", None, 3, 0.75, 2.0, 6371 * radians(1) / 2),
            (july(1), None, "casual", 1, 0.25, 10.0, None),
        ],
    )


def test_ranking_breaks_ties_by_name_and_has_no_previous_rank_after_gap(report):
    stations_by_month = {7: "aBcc", 8: "ad", 10: "a"}
    rows = [
        make_trip_on_day(date(2024, month, 5), start_station_name=name)
        for month, names in stations_by_month.items()
        for name in names
    ]
    assert_rows(
        report(stations.station_monthly_ranking, [*rows, make_trip_on_day(july(5))]),
        [
            (july(1), "c", 2, 1, 0.5, None),
            (july(1), "B", 1, 2, 0.75, None),
            (july(1), "a", 1, 3, 1.0, None),
            (date(2024, 8, 1), "a", 1, 1, 0.5, 3),
            (date(2024, 8, 1), "d", 1, 2, 1.0, None),
            (date(2024, 10, 1), "a", 1, 1, 1.0, None),
        ],
    )


def test_percentiles_are_interpolated(report):
    rows = [
        make_trip(seconds=seconds, start_station_name="A")
        for seconds in (60, 60, 180, 780)
    ]
    rows.append(make_trip(seconds=89.5, start_station_name="A", member_casual="member"))
    expected = [("A", None, 4, 2.0, 10.0), ("A", "member", 1, 1.5, 1.5)]
    assert_rows(report(stations.station_duration_percentiles, rows), expected)


def test_name_history_adds_version_for_reverted_name_but_not_for_date_gap(report):
    names_by_day = {1: "B", 5: "BBA", 6: "BA", 9: "B"}
    rows = [
        make_trip_on_day(july(day), start_station_id="007", start_station_name=name)
        for day, names in names_by_day.items()
        for name in names
    ]
    assert_rows(
        report(
            stations.station_name_history,
            [*rows, make_trip_on_day(july(2), start_station_id="007")],
        ),
        [
            ("007", 1, "B", july(1), july(6), 4),
            ("007", 2, "A", july(6), july(9), 2),
            ("007", 3, "B", july(9), None, 1),
        ],
    )


def test_routes_are_directed_and_require_both_stations(report):
    def make_route_trip(start, end, seconds, rider_type=None):
        station_columns = {"start_station_name": start, "end_station_name": end}
        return make_trip(seconds=seconds, member_casual=rider_type, **station_columns)

    rows = [
        make_route_trip("A", "B", 60, "member"),
        make_route_trip("A", "B", 120),
        make_route_trip("A", "A", 60, "casual"),
    ]
    assert_rows(
        report(
            stations.route_matrix,
            [*rows, make_route_trip("B", "A", 300), make_route_trip("A", "", 60)],
        ),
        [
            ("A", "B", 2, 1, 0, 1.5, 2 / 3),
            ("A", "A", 1, 0, 1, 1.0, 1 / 3),
            ("B", "A", 1, 0, 0, 5.0, 1.0),
        ],
    )


def test_trip_ending_on_hour_boundary_counts_toward_new_hour(report):
    rows = [
        make_trip("2024-07-01 23:50:00", start_station_name="A", end_station_name="A"),
        make_trip("2024-07-01 23:49:59", end_station_name="A"),
    ]
    expected = [
        ("A", datetime(2024, 7, 1, 23), 1, 1),
        ("A", datetime(2024, 7, 2), 0, 1),
    ]
    assert_rows(report(stations.station_hourly_flow, rows), expected)


RELOAD_TABLES = {
    "trips_raw": [
        *[make_trip_on_day(july(1), ride_id="a")] * 3,
        make_trip_on_day(july(2), ride_id="b"),
    ],
    "month_runs": [
        {"run_id": run_id, "source_month": month, "full_refresh": False}
        for run_id, month in {
            1: "202407",
            2: "202413",
            3: "202407",
            7: "202407",
        }.items()
    ],
    "trip_reloads": [
        make_trip_on_day(july(1), ride_id="a", run_id=1),
        make_trip_on_day("2024-06-30", ride_id="b", run_id=1),
        make_trip_on_day(july(9), ride_id="c", run_id=2),
        make_trip_on_day(july(9), ride_id="c", ended_at="soon", run_id=3),
    ],
}


def test_reload_diff_compares_against_previous_load(report):
    assert_rows(
        report(reloads.reload_diff, **RELOAD_TABLES),
        [
            (1, "202407", 4, 2, 1, 1, 3, 1),
            (3, "202407", 2, 1, 0, 1, 2, 0),
            (7, "202407", 1, 0, 0, 0, 1, 0),
        ],
    )


def test_affected_dates_include_dropped_dates_and_skip_rejected_runs(report):
    assert_rows(
        report(reloads.touched_dates, **RELOAD_TABLES).drop("source_month"),
        [
            (1, date(2024, 6, 30), 0, 1),
            (1, july(1), 3, 1),
            (1, july(2), 1, 0),
            (7, date(2024, 6, 30), 1, 0),
            (7, july(1), 1, 0),
        ],
    )


def test_late_arriving_batch_updates_last_day_of_previous_month(report):
    assert_rows(
        report(builds.late_trip_merge, EDGE_CASES).filter("trip_date = '2024-07-31'"),
        [
            ("202407", july(31), 0, 1, 1, 0, Decimal("10.00")),
            ("202408", july(31), 1, 2, 1, 1, Decimal("15.00")),
        ],
    )


def test_distinguishes_exact_duplicates_from_conflicting_records(report):
    duplicate_rows = [
        make_trip(ride_id="a", member_casual="member"),
        make_trip(ride_id="a", member_casual="MEMBER"),
    ]
    conflicting_rows = [
        make_trip(ride_id="b", source_month=month) for month in ("202407", "202409")
    ]
    conflicting_rows.append(make_trip_on_day(july(2), ride_id="b"))
    other_rows = [
        make_trip(ride_id="c"),
        make_trip(ride_id="c", seconds=5),
        *[make_trip(ride_id="")] * 2,
    ]
    assert_rows(
        report(
            audits.duplicate_ride_ids, duplicate_rows + conflicting_rows + other_rows
        ),
        [("a", 2, 1, "202407", "202407", 1), ("b", 3, 2, "202407", "202409", 2)],
    )


def test_empty_ride_id_counts_as_missing_in_trips_but_not_in_raw(report):
    rows = [
        make_trip(ride_id=""),
        make_trip(ride_id=" "),
        make_trip(),
        make_trip(ride_id="x", started_at=None),
    ]
    assert_rows(
        report(audits.missing_value_rows, rows).select(
            "table_name", "column_name", "ride_id"
        ),
        [
            ("trips", "ride_id", ""),
            ("trips", "ride_id", None),
            ("trips_raw", "ride_id", None),
            ("trips_raw", "started_at", "x"),
        ],
    )


def test_padded_and_empty_rider_labels_are_unknown(report):
    rows = [make_trip(member_casual=label) for label in ("CASUAL", None, "", " member")]
    rows.append(make_trip_on_day("2025-01-01", 5, member_casual=" member"))
    expected = [("", 1, "202407", "202407"), (" member", 2, "202407", "202501")]
    assert_rows(report(audits.unknown_rider_values, rows), expected)


def test_column_profile_counts_code_points_and_distinguishes_empty_from_null(report):
    rows = [make_trip(ride_id=value) for value in (None, "", "🚲", "🚲", "ab", "AB")]
    profile_df = report(audits.raw_column_profile, rows).filter(
        "column_name IN ('ride_id', 'end_lat')"
    )
    expected = [
        ("202407", "ride_id", 6, 1, 1, 3, 1, 2),
        ("202407", "end_lat", 6, 6, 0, 0, None, None),
    ]
    assert_rows(profile_df, expected)


def test_batches_and_calendar_months_are_reconciled(report):
    assert_rows(
        report(audits.month_reconciliation, EDGE_CASES),
        [
            ("202406", 0, 0, 0, 0, 0, 1, 1),
            ("202407", 9, 5, 4, 4, 1, 1, 4),
            ("202408", 3, 0, 3, 2, 1, 0, 2),
        ],
    )


THREE_TRIPS = [
    make_trip(
        "2024-06-30 23:00:00", 60, start_station_name="B", member_casual="member"
    ),
    make_trip(
        "2024-07-01 08:00:00", 180, start_station_name="A", member_casual="member"
    ),
    make_trip("2024-07-01 08:30:00", 600),
]


def test_kpi_report_returns_six_sections_each_with_its_own_ordering(report):
    count_rows = [
        ("month", 1, "2024-06-01", None, 1),
        ("month", 2, "2024-07-01", None, 2),
        ("month_rider", 1, "2024-06-01", "member", 1),
        ("month_rider", 2, "2024-07-01", "member", 1),
        ("month_rider", 3, "2024-07-01", None, 1),
        ("weekday", 1, "Mon", None, 2),
        ("weekday", 2, "Sun", None, 1),
        ("hour", 1, "8", None, 2),
        ("hour", 2, "23", None, 1),
        ("top_stations", 1, "A", None, 1),
        ("top_stations", 2, "B", None, 1),
    ]
    duration_rows = [
        ("duration", 1, None, "member", None, 2.0, 2.0),
        ("duration", 2, None, None, None, 10.0, 10.0),
    ]
    expected = [(*row, None, None) for row in count_rows] + duration_rows
    assert_rows(report(kpis.kpi_report, THREE_TRIPS), expected)


def test_only_concentration_chart_includes_trips_outside_reporting_window(report):
    values_by_chart = {
        "volume": (1.0, 0.0, 1.0),
        "share": (0.5, 0.0, 0.5),
        "duration": (3.0, None, 10.0),
    }
    series_points = [
        (chart, series, 1, july(1), None, value)
        for chart, values in values_by_chart.items()
        for series, value in zip(("member", "casual", "unknown"), values, strict=True)
    ]
    concentration_points = [
        ("concentration", "stations", rank, None, rank / 2, rank / 2) for rank in (1, 2)
    ]
    assert_rows(
        report(exploration.exploration_report, THREE_TRIPS),
        series_points + concentration_points,
    )
