"""Test the file ingestion jobs against a brute-force reference that reads the same files."""

from collections import Counter
from datetime import UTC

import pytest

from spokehouse.functions.months import month_range
from spokehouse.queries import builds, recovery, reloads, trips, upkeep
from tests import brute_force
from tests.builders import EDGE_CASES, filter_by_month, make_trip, write_dataset
from tests.comparison import assert_matches_sql, assert_rows, sql_rows


@pytest.fixture(scope="module")
def year(data_dir):
    return brute_force.archive_rows(data_dir, *builds.BACKFILL_YEAR)


@pytest.fixture(scope="module")
def raw(data_dir):
    return brute_force.read_table(data_dir, "trips_raw")


@pytest.fixture
def after_june(raw, year, tmp_path):
    """A dataset whose raw June rows are replaced with the June rows from the archives."""
    non_june_rows = [row for row in raw if row["source_month"] != "202506"]
    return write_dataset(
        tmp_path, trips_raw=non_june_rows + filter_by_month(year, "202506")
    )


def count_rows_by_month(rows):
    return Counter(row["source_month"] for row in rows)


def test_archive_catch_up(spark, data_dir):
    listing = brute_force.read_table(data_dir, "trip_archives")
    arrival_times = {
        row["file_name"]: row["modified_at"].replace(tzinfo=UTC) for row in listing
    }
    archives = [file for file in brute_force.archives(data_dir) if file.month]
    loaded_file_counts = {}
    stored_row_counts = Counter()
    expected = []
    for run_number, cutoff in enumerate(upkeep.CATCH_UP_TIMES, 1):
        available_files = [
            file for file in archives if not cutoff or arrival_times[file.name] < cutoff
        ]
        for month in {file.month for file in available_files}:
            month_files = [file for file in available_files if file.month == month]
            if not all(file.is_sound for file in month_files):
                expected.append(
                    (
                        run_number,
                        month,
                        "refused",
                        len(month_files),
                        0,
                        stored_row_counts[month],
                    )
                )
            elif loaded_file_counts.get(month) != len(month_files):
                row_count = sum(len(file.records) for file in month_files)
                expected.append(
                    (
                        run_number,
                        month,
                        "loaded",
                        len(month_files),
                        stored_row_counts[month],
                        row_count,
                    )
                )
                loaded_file_counts[month], stored_row_counts[month] = (
                    len(month_files),
                    row_count,
                )
    actual = upkeep.archive_catch_up(spark, data_dir).collect()
    assert_rows([row[:-2] for row in actual], expected)
    assert all((row.total_trips is None) == (row.failed_checks > 0) for row in actual)


def test_range_backfill(spark, data_dir, year):
    expected = [*sorted(count_rows_by_month(year).items()), ("total", len(year))]
    assert_rows(builds.range_backfill(spark, data_dir), expected, ordered=True)


def test_range_backfill_build(spark, data_dir, year, tmp_path):
    reference_dir = write_dataset(tmp_path, trips_raw=year)
    result_df = builds.range_backfill_build(spark, data_dir)
    assert_matches_sql(result_df, reference_dir, trips.STATION_ACTIVITY_SQL)


def test_range_backfill_resume(spark, data_dir, raw, year):
    old_counts = count_rows_by_month(raw)
    new_counts = count_rows_by_month(year)
    expected = [
        (
            month,
            old_counts[month],
            new_counts[month] if month < "202501" else old_counts[month],
            new_counts[month],
        )
        for month in month_range(*builds.BACKFILL_YEAR)
    ]
    assert_rows(recovery.range_backfill_resume(spark, data_dir), expected)


def test_monthly_run(spark, data_dir, after_june):
    assert_matches_sql(
        builds.run_monthly_job(spark, data_dir), after_june, trips.TRIPS_DAILY_SQL
    )


def test_monthly_run_restart(spark, data_dir, after_june):
    result_df = recovery.monthly_run_restart(spark, data_dir)
    assert_matches_sql(result_df, after_june, builds.MODEL_INVENTORY_SQL)


def test_initial_monthly_run(spark, data_dir, year, tmp_path):
    june_rows = filter_by_month(year, "202506")
    [summary] = sql_rows(
        write_dataset(tmp_path, trips_raw=june_rows), trips.MART_SUMMARY_SQL
    )
    assert_rows(
        builds.run_initial_monthly_job(spark, data_dir), [(len(june_rows), 0, *summary)]
    )


def test_monthly_run_sequence(spark, tmp_path):
    september_trip = make_trip(
        "2024-09-09 10:00:00", ride_id="r20", start_station_name="D"
    )
    # The malformed timestamp is synthetic.
    runs = [
        (1, "202413", False, [september_trip]),
        (2, "202408", False, [make_trip(ride_id="r21", started_at="junk")]),
        (4, "202409", False, [september_trip]),
        (5, "202409", True, []),
        (7, "202408", True, [make_trip(ride_id="r02")]),
        (9, "202408", False, []),
    ]
    dataset_dir = write_dataset(
        tmp_path,
        trips_raw=EDGE_CASES,
        month_runs=[
            {"run_id": run_id, "source_month": month, "full_refresh": full_refresh}
            for run_id, month, full_refresh, _ in reversed(runs)
        ],
        trip_reloads=[{**row, "run_id": run[0]} for run in runs for row in run[3]],
    )
    assert_rows(
        reloads.monthly_run_sequence(spark, dataset_dir),
        [
            (1, "202413", "rejected", 12, 7, 5, 3),
            (2, "202408", "build_failed", 10, 7, 5, 3),
            (4, "202409", "ok", 11, 8, 6, 4),
            (5, "202409", "build_failed", 10, 8, 6, 4),
            (7, "202408", "tests_failed", 10, 5, 3, 2),
            (9, "202408", "ok", 9, 4, 3, 2),
        ],
    )
