"""Tests for the outcomes a run sequence reports and the partitions it reads. All rows are synthetic."""

from dataclasses import astuple

from spokehouse.plans import refresh
from spokehouse.plans.reruns import Run, run_sequence
from spokehouse.warehouse.tables import RAW
from tests.builders import EDGE_CASES, make_raw_df, make_trip


def run_and_collect_outcomes(warehouse, *batches):
    runs = [
        Run(
            run_number,
            month,
            False,
            make_raw_df(warehouse.spark, rows).drop("source_month"),
        )
        for run_number, (month, rows) in enumerate(batches)
    ]
    return [astuple(outcome)[2:] for outcome in run_sequence(warehouse, runs)]


def test_unchanged_raw_partition_is_counted_once(spark, warehouse, times_opened):
    refresh.bootstrap(warehouse, make_raw_df(spark, EDGE_CASES))
    # The malformed timestamp is synthetic.
    malformed_rows = [make_trip(started_at="junk")]
    batches = [
        ("202413", []),
        ("202408", malformed_rows),
        ("202408", []),
        ("202409", malformed_rows * 2),
    ]
    assert run_and_collect_outcomes(warehouse, *batches) == [
        ("rejected", 12, 7, 5, 3),
        ("build_failed", 10, 7, 5, 3),
        ("ok", 9, 4, 3, 2),
        ("build_failed", 11, 4, 3, 2),
    ]
    # One read for the row count, and one for the quality checks of the only successful build.
    assert times_opened(RAW, "202407") == 2


def test_row_counts_include_duplicates_nulls_appends_and_unusual_partition_values(
    spark, warehouse
):
    months = ["", " ", "007", "7", "a/b=c", "50%25", "202407"]
    raw_df = make_raw_df(spark, [{"source_month": month} for month in months] * 2)
    refresh.bootstrap(warehouse, raw_df)
    with warehouse.draft() as draft:
        draft.append(RAW, raw_df)
    assert run_and_collect_outcomes(
        warehouse, (None, [make_trip()]), ("", []), ("202407", [make_trip()] * 3)
    ) == [
        ("rejected", 28, 0, 0, 0),
        ("rejected", 28, 0, 0, 0),
        ("tests_failed", 27, 3, 1, 0),
    ]


def test_run_sequence_handles_no_runs_and_empty_batches(spark, warehouse):
    refresh.bootstrap(warehouse, make_raw_df(spark, []))
    assert run_and_collect_outcomes(warehouse) == []
    assert run_and_collect_outcomes(warehouse, ("202407", [])) == [("ok", 0, 0, 0, 0)]
