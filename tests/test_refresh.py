"""Tests that incremental refreshes and monthly runs produce the same tables as a full refresh."""

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark import TaskContext

from spokehouse.errors import ChecksFailedError, InvalidMonthError, MalformedTextError
from spokehouse.operators.cleaning import TripRules
from spokehouse.plans import loading, refresh
from spokehouse.plans.monthly import run_month
from spokehouse.queries.recovery import SimulatedFailure, fail_at
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import DAILY_MART, MODELS, RAW, STATION_MART, TRIPS
from tests.builders import (
    EDGE_CASE_DAYS,
    EDGE_CASE_STATIONS,
    EDGE_CASES,
    make_archives_df,
    make_monthly_zips,
    filter_by_month,
    make_raw_df,
    make_trip,
)
from tests.comparison import assert_rows

JULY_31_SINGLE_TRIP_ROW = (date(2024, 7, 31), 1, 1, 0, Decimal("10.00"))
CORRECTED_AUGUST_ROWS = [row for row in EDGE_CASES if row["ride_id"] == "r11"]


@pytest.fixture
def built(spark, warehouse):
    refresh.bootstrap(warehouse, make_raw_df(spark, EDGE_CASES))
    return warehouse


def reload_month(warehouse, month, rows):
    raw_df = make_raw_df(warehouse.spark, rows).drop("source_month")
    loading.replace_raw_month(warehouse, month, raw_df)
    refresh.refresh_month(warehouse, month)


def assert_equals_full_refresh(warehouse):
    rebuilt_warehouse = Warehouse.scratch(warehouse.spark)
    refresh.full_refresh(rebuilt_warehouse, warehouse.read(RAW))
    for model in MODELS:
        assert_rows(warehouse.read(model), rebuilt_warehouse.read(model))


@pytest.mark.parametrize(
    "months", [["202407", "202408"], ["202408", "202407", "202408"]]
)
def test_marts_are_independent_of_load_order(warehouse, months):
    for month in months:
        reload_month(warehouse, month, filter_by_month(EDGE_CASES, month))
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)
    assert_rows(warehouse.read(STATION_MART), EDGE_CASE_STATIONS)


def test_reload_recomputes_or_deletes_mart_rows_for_removed_trips(built):
    reload_month(built, "202408", CORRECTED_AUGUST_ROWS)
    assert_rows(
        built.read(DAILY_MART),
        [*EDGE_CASE_DAYS[:2], JULY_31_SINGLE_TRIP_ROW, EDGE_CASE_DAYS[3]],
    )
    assert_rows(built.read(STATION_MART).select("start_station_name"), ["A", "B"])
    reload_month(built, "202408", [])
    assert_rows(built.read(DAILY_MART), [*EDGE_CASE_DAYS[:2], JULY_31_SINGLE_TRIP_ROW])


def test_random_reloads_with_late_trips_match_full_refresh(built):
    rng = random.Random(3)
    for month in rng.choices(["202407", "202408", "202412"], k=4):
        reload_month(built, month, rng.choices(EDGE_CASES, k=rng.randrange(12)))
    assert_equals_full_refresh(built)


def test_refresh_does_not_read_raw_or_trip_files_of_other_months(built):
    # Deliberately corrupt the July files, so that reading any of them would fail the refresh.
    for table in (RAW, TRIPS):
        for path in Path(built.root, table.name).glob(
            "**/source_month=202407/*.parquet"
        ):
            path.write_bytes(b"no longer Parquet")
    reload_month(built, "202408", filter_by_month(EDGE_CASES, "202408"))
    assert_rows(built.read(DAILY_MART), EDGE_CASE_DAYS)


def test_task_retries_do_not_lose_or_duplicate_rows(spark, warehouse):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    raw_df = make_raw_df(spark, EDGE_CASES)
    refresh.bootstrap(
        warehouse, raw_df.mapInArrow(fail_on_first_attempt, raw_df.schema)
    )
    assert_rows(warehouse.read(RAW), raw_df)
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)


def test_malformed_text_lands_in_raw_but_leaves_models_unchanged(built):
    with pytest.raises(MalformedTextError, match="202408.*malformed started_at: junk"):
        reload_month(built, "202408", [make_trip(), make_trip(started_at="junk")])
    with pytest.raises(MalformedTextError):
        refresh.full_refresh(built)
    assert built.read(RAW, ["202408"]).count() == 2
    assert built.read(TRIPS).count() == 7
    assert_rows(built.read(DAILY_MART), EDGE_CASE_DAYS)


def test_incremental_refresh_reuses_rules_from_last_full_refresh(built):
    refresh.full_refresh(built, rules=TripRules(min_seconds=1000))
    reload_month(built, "202408", filter_by_month(EDGE_CASES, "202408"))
    assert_rows(built.read(TRIPS).select("ride_id"), [["r01"], ["r10"], ["r11"]])


def test_appended_rows_propagate_to_all_models_after_partial_refresh(spark, built):
    new_rows_df = make_raw_df(spark, filter_by_month(EDGE_CASES, "202408"))
    for append_fn in (
        refresh.extend_models,
        refresh.append_trips,
        refresh.extend_models,
    ):
        with built.draft() as draft:
            draft.append(RAW, new_rows_df)
            append_fn(draft, new_rows_df)
        if append_fn is refresh.extend_models:
            assert_equals_full_refresh(built)


def test_incremental_refresh_requires_month(warehouse):
    with pytest.raises(InvalidMonthError):
        refresh.refresh_month(warehouse, None)


def test_first_run_builds_all_stored_months_and_returns_summary(spark, warehouse):
    loading.overwrite_raw_table(
        warehouse, make_raw_df(spark, filter_by_month(EDGE_CASES, "202407"))
    )
    report = run_month(
        warehouse, make_archives_df(spark, make_monthly_zips(EDGE_CASES)), "202408"
    )
    assert tuple(report.summary) == (5, 7, date(2024, 6, 30), date(2024, 8, 4), 3, 6)
    assert_rows(report.latest_days, EDGE_CASE_DAYS[::-1], ordered=True)


@pytest.mark.parametrize("full_refresh", [False, True])
def test_failed_check_skips_summary_without_rollback(spark, built, full_refresh):
    archives_df = make_archives_df(
        spark, make_monthly_zips([make_trip("2024-08-09 10:00:00", ride_id="r02")])
    )
    report = run_month(built, archives_df, "202408", full_refresh)
    assert report.summary is None and report.latest_days is None
    with pytest.raises(ChecksFailedError, match="unique of trips.ride_id: 1"):
        report.checks.raise_if_failed()
    assert built.read(TRIPS).filter("ride_id = 'r02'").count() == 2


def test_next_run_completes_aggregates_of_interrupted_run(spark, built):
    september_rows = [make_trip("2024-09-09 10:00:00", ride_id="r20")]
    archives_df = make_archives_df(
        spark, make_monthly_zips(CORRECTED_AUGUST_ROWS + september_rows)
    )
    with pytest.raises(SimulatedFailure):
        run_month(built, archives_df, "202408", after_step=fail_at("trips"))
    assert built.read(TRIPS).count() == 5
    assert_rows(built.read(DAILY_MART), EDGE_CASE_DAYS)

    run_month(Warehouse(spark, built.root), archives_df, "202409")
    assert_equals_full_refresh(built)
