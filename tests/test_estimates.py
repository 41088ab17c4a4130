"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from spokehouse.operators import sketches
from spokehouse.plans.summaries import DISTINCT_SUMMARIES, refresh_summaries
from spokehouse.queries import estimates
from spokehouse.queries.trips import TRIPS_SQL
from tests.builders import EDGE_CASES, make_trip, make_trips_df
from tests.comparison import assert_rows, sql_rows


@pytest.fixture(params=["large_data_dir", "malformed_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_exact_measures_by_batch(data_dir, measures_sql):
    sql = f"""
        SELECT coalesce(batch, 'all'), {measures_sql}
        FROM (SELECT source_month AS batch, * FROM {TRIPS_SQL})
        GROUP BY ROLLUP (batch) HAVING count(*) > 0"""
    return {batch: values for batch, *values in sql_rows(data_dir, sql)}


def assert_frequent_routes_within_bounds(result_df, exact_counts, support):
    total_trips = sum(exact_counts.values())
    estimated_counts = {
        (start, end): count for start, end, count in result_df.collect()
    }
    assert {
        route for route, count in exact_counts.items() if count >= support * total_trips
    } <= set(estimated_counts)
    for route, count in estimated_counts.items():
        assert exact_counts[route] >= support / 2 * total_trips
        assert 0 <= exact_counts[route] - count <= support / 2 * total_trips


def test_quantile_rank_error_is_within_half_a_percentage_point(spark, folder):
    exact = compute_exact_measures_by_batch(
        folder, "list(duration_seconds ORDER BY duration_seconds)"
    )
    rows = estimates.approx_duration_quantiles(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows], [(batch, p) for batch in exact for p in (50, 90, 99)]
    )
    for batch, percentile, trip_count, seconds in rows:
        [durations] = exact[batch]
        assert trip_count == len(durations) and durations[0] <= seconds <= durations[-1]
        assert (
            bisect_left(durations, seconds) <= (percentile + 0.5) / 100 * trip_count + 1
        )
        assert (
            bisect_right(durations, seconds)
            >= (percentile - 0.5) / 100 * trip_count - 1
        )


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact = compute_exact_measures_by_batch(
        folder,
        """count(*), count(DISTINCT ride_id), count(DISTINCT start_station_name),
        count(DISTINCT (start_station_name, end_station_name))
            FILTER (start_station_name IS NOT NULL AND end_station_name IS NOT NULL)""",
    )
    rows = estimates.approx_distinct_counts(spark, folder).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(batch, counts[0]) for batch, counts in exact.items()],
    )
    for batch, *counts in rows:
        assert counts == pytest.approx(exact[batch], rel=0.05, abs=2)


def test_refreshing_one_month_summary_updates_overall_row(spark, warehouse):
    refresh_summaries(warehouse, DISTINCT_SUMMARIES, make_trips_df(spark, EDGE_CASES))
    august_df = make_trips_df(spark, [make_trip("2024-08-09 10:00:00", ride_id="r02")])
    refresh_summaries(warehouse, DISTINCT_SUMMARIES, august_df, ["202408"])
    assert_rows(
        sketches.distinct_counts(warehouse.read(DISTINCT_SUMMARIES)),
        [("202407", 4, 4, 2, 0), ("202408", 1, 1, 0, 0), ("all", 5, 4, 2, 0)],
    )


def test_frequent_routes(spark, folder):
    sql = f"SELECT start_station_name, end_station_name FROM {TRIPS_SQL}"
    exact = Counter(route for route in sql_rows(folder, sql) if None not in route)
    assert_frequent_routes_within_bounds(
        estimates.approx_frequent_routes(spark, folder), exact, support=0.001
    )


def test_detects_frequent_route_among_rare_routes_across_partitions(spark):
    exact = Counter({(f"s{index}", "x"): 1 for index in range(1800)})
    exact |= {
        ("on", "the limit"): 100,
        ("near", "the limit"): 60,
        ("well", "below"): 40,
    }
    rows = [
        make_trip(start_station_name=start, end_station_name=end)
        for start, end in exact.elements()
    ]
    trips_df = make_trips_df(spark, rows).repartition(5)
    assert_frequent_routes_within_bounds(
        sketches.frequent_routes(trips_df, support=0.05, error=0.025),
        exact,
        support=0.05,
    )
