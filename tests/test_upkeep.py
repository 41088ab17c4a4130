"""Tests for the catch-up and repair jobs. The corrupt files and malformed rows are synthetic."""

from dataclasses import astuple

import pytest

from spokehouse.operators.cleaning import clean_trips
from spokehouse.plans import loading, refresh
from spokehouse.plans.catch_up import catch_up
from spokehouse.plans.repair import repair_stale_batches
from spokehouse.queries.upkeep import stale_batch_repair
from spokehouse.warehouse.tables import DAILY_MART, RAW, STATION_MART, TRIPS
from tests.builders import (
    EDGE_CASE_DAYS,
    EDGE_CASE_STATIONS,
    EDGE_CASES,
    make_archives_df,
    make_csv_text,
    make_monthly_zips,
    make_raw_df,
    make_trip,
    make_zip,
)
from tests.comparison import assert_rows


def test_catch_up_loads_new_and_corrected_months_and_retries_rejected_months(
    spark, warehouse
):
    def run_catch_up(files):
        return [
            astuple(load)
            for load in catch_up(warehouse, make_archives_df(spark, files)).loads
        ]

    assert run_catch_up({"notes.txt": b""}) == []
    initial_files = {
        "202407-trips.zip": make_zip(
            make_csv_text([make_trip("2024-07-20 08:00:00", ride_id="draft")])
        ),
        "202408-trips.zip": make_zip(make_csv_text([make_trip(end_lat="n/a")])),
        "202409-trips.zip": b"no zip",
    }
    assert run_catch_up(initial_files) == [
        ("202407", "loaded", 1, 0, 1, None),
        ("202408", "refused", 1, 0, 0, "malformed end_lat: n/a"),
        ("202409", "refused", 1, 0, 0, "202409-trips.zip: bad_zip"),
    ]
    corrected_files = make_monthly_zips(EDGE_CASES)
    assert run_catch_up(corrected_files) == [
        ("202407", "loaded", 1, 1, 9, None),
        ("202408", "loaded", 1, 0, 3, None),
    ]
    assert run_catch_up(corrected_files) == []
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)
    assert_rows(warehouse.read(STATION_MART), EDGE_CASE_STATIONS)


def test_repair_rebuilds_only_stale_batches(spark, warehouse):
    def make_trip_in_month(month, **columns):
        return make_trip(f"2024-0{month}-01 08:00:00", **columns)

    initial_rows = [
        make_trip_in_month(2, start_station_name="A"),
        *map(make_trip_in_month, (1, 3, 4, 5)),
    ]
    refresh.bootstrap(warehouse, make_raw_df(spark, initial_rows))
    updated_rows = [
        make_trip_in_month(2, start_station_id="A"),
        make_trip_in_month(4, end_lat="?"),
        *[make_trip_in_month(5)] * 3,
    ]
    loading.overwrite_raw_table(
        warehouse, make_raw_df(spark, [make_trip_in_month(1), *updated_rows])
    )
    folders_before = warehouse.snapshot().folders(TRIPS)

    assert list(map(astuple, repair_stale_batches(warehouse))) == [
        ("202401", "current", 0, 0),
        ("202402", "repaired", 1, 1),
        ("202403", "repaired", 0, 1),
        ("202404", "blocked", None, None),
        ("202405", "repaired", 2, 0),
    ]
    folders_after = warehouse.snapshot().folders(TRIPS)
    assert [
        month
        for month in folders_before
        if folders_before[month] == folders_after.get(month)
    ] == ["202401", "202404"]
    daily_df = warehouse.read(DAILY_MART).selectExpr("month(trip_date)", "total_trips")
    assert_rows(daily_df, [(1, 1), (2, 1), (4, 1), (5, 3)])
    assert warehouse.read(STATION_MART).isEmpty()
    assert "repaired" not in {batch.status for batch in repair_stale_batches(warehouse)}


def test_repair_diffs_written_trips_only_when_both_sides_are_non_empty(
    spark, warehouse, times_opened
):
    removed_trip, changed_trip, new_trip = (
        make_trip(f"2024-0{month}-01 08:00:00") for month in (1, 2, 3)
    )
    refresh.bootstrap(
        warehouse, make_raw_df(spark, [removed_trip, removed_trip, changed_trip])
    )
    loading.overwrite_raw_table(
        warehouse,
        make_raw_df(spark, [changed_trip, changed_trip, new_trip, new_trip, new_trip]),
    )
    opens_before = times_opened(TRIPS, "202401")
    assert list(map(astuple, repair_stale_batches(warehouse))) == [
        ("202401", "repaired", 0, 2),
        ("202402", "repaired", 1, 0),
        ("202403", "repaired", 3, 0),
    ]
    # Raw rows are read twice (checksum and rebuild); dropped trips are read only for the checksum.
    assert times_opened(RAW, "202402") == times_opened(RAW, "202403") == 2
    assert times_opened(TRIPS, "202401") == opens_before + 1


def test_repair_counts_exclude_rejected_rows_in_edge_case_batches(spark, warehouse):
    def make_trip_in_batch(month, **columns):
        return make_trip(source_month=month, **columns)

    unchanged_rows = [
        make_trip_in_batch("", end_lat="-0.0"),
        make_trip_in_batch("", end_lat="1e999"),
        make_trip_in_batch("", ride_id=""),
    ]
    initial_rows = [
        *unchanged_rows,
        make_trip_in_batch("", ride_id="a"),
        make_trip_in_batch("", ride_id="a"),
        make_trip_in_batch("202401"),
    ]
    refresh.bootstrap(warehouse, make_raw_df(spark, initial_rows))
    updated_rows = [
        *unchanged_rows,
        make_trip_in_batch("", ride_id="a"),
        make_trip_in_batch("", ride_id="A"),
        make_trip_in_batch("202401", seconds=5),
        make_trip_in_batch("202402"),
        make_trip_in_batch("202402", ended_at=None),
        make_trip_in_batch("202403"),
        make_trip_in_batch("202403", ended_at="soon"),
    ]
    loading.overwrite_raw_table(warehouse, make_raw_df(spark, updated_rows))
    assert list(map(astuple, repair_stale_batches(warehouse))) == [
        ("", "repaired", 1, 1),
        ("202401", "repaired", 0, 1),
        ("202402", "repaired", 1, 0),
        ("202403", "blocked", None, None),
    ]


def test_repair_report_does_not_read_station_mart(spark, odd_dir):
    input_files = stale_batch_repair(spark, odd_dir).inputFiles()
    assert input_files and not any(
        f"/{STATION_MART.name}/" in path for path in input_files
    )


def test_batch_with_only_rejected_rows_is_current(spark, warehouse):
    refresh.bootstrap(warehouse, make_raw_df(spark, [make_trip(seconds=5)]))
    assert list(map(astuple, repair_stale_batches(warehouse))) == [
        ("202407", "current", 0, 0)
    ]
