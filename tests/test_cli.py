"""End-to-end CLI tests, from archive ingestion to printed reports."""

import pytest

from spokehouse.cli import main
from spokehouse.plans.legacy import LEGACY_DAILY
from spokehouse.streaming.archives import REJECTED_FILES
from spokehouse.warehouse.tables import DAILY_MART, RAW
from tests.builders import (
    EDGE_CASE_DAYS,
    EDGE_CASES,
    make_csv_text,
    make_monthly_zips,
    filter_by_month,
    make_trip,
    write_files,
    make_zip,
)
from tests.comparison import assert_rows


@pytest.fixture
def archives(tmp_path):
    return write_files(tmp_path / "archives", make_monthly_zips(EDGE_CASES))


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a command, asserts its exit status and returns its stdout."""

    def run_command(*args, status=0):
        assert main(["--warehouse", warehouse.root, *args]) == status
        return capsys.readouterr().out

    return run_command


def test_backfill_monthly_run_and_reports_end_to_end(run, archives, warehouse):
    assert "total" in run(
        "backfill", "--archives", archives, "202407", "202407", "--build"
    )
    assert "total_trips=7" in run(
        "monthly-run", "--archives", archives, "--month", "202408"
    )
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)
    assert "all 17 checks passed" in run("check")
    assert "median_duration_minutes" in run("kpis")
    assert "0.5" in run("explore", "--start", "2024-07-01", "--end", "2024-07-31")
    assert "trips_daily/write_id=" in run("obsolete")
    run("analyze", "spillover", "station_ranking")
    assert "2024-06-30" in run("sql", "SELECT * FROM spillover")
    run("legacy-build")
    assert warehouse.read(LEGACY_DAILY).count() == 6


def test_sql_parameters_are_bound_as_literals(spark, run, archives, tmp_path):
    run("load-month", "--archives", archives, "202407")
    run("refresh", "--full-refresh")
    statement = """
        SELECT count(*) FROM staged_trips JOIN trips_daily ON trip_date = started_date
        WHERE start_station_name = :name AND trip_date >= :since"""
    for index, (name, expected_count) in enumerate([("A", 2), ("A' OR '1' = '1", 0)]):
        output_path = str(tmp_path / f"result-{index}")
        parameters = ["--param", f"name={name}", "--param", "since=2024-07-01"]
        run("sql", statement, *parameters, "--output", output_path)
        assert_rows(spark.read.parquet(output_path), [(expected_count,)])


def test_watch_ingests_archive_directory(run, archives, warehouse):
    assert "ok" in run("inspect", "--archives", archives)
    run("watch", "--archives", archives, "--max-bytes", "1")
    run("compact")
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)


def test_watch_after_backfill_ingests_only_late_archives(
    run, archives, warehouse, tmp_path
):
    run("backfill", "--archives", archives, "202407", "202407", "--build")
    late_archive = make_zip(
        make_csv_text([make_trip("2024-07-15 08:00:00", ride_id="late")])
    )
    write_files(
        tmp_path / "archives",
        {"202407-late.zip": late_archive, "202407-empty.zip": b""},
    )
    run("watch", "--archives", archives)
    assert warehouse.read(RAW).count() == len(EDGE_CASES) + 1
    assert "total_trips=8" in run("check")
    assert_rows(
        warehouse.read(REJECTED_FILES), [("202407-empty.zip", "202407", "bad_zip")]
    )


def test_rules_persist_across_jobs(run, warehouse, tmp_path):
    rows = [
        make_trip(started_at="7/1/2024 9:05", ended_at="7/1/2024 9:15", ride_id="a"),
        make_trip(
            started_at="7/1/2024 9:05", ended_at="7/1/2024 9:07", ride_id="too short"
        ),
        make_trip("2024-08-01 09:00:00", started_at="2024-08-01 09:00", ride_id="b"),
    ]
    archive_dir = write_files(tmp_path / "spelled", make_monthly_zips(rows))
    format_args = [
        "--time-format",
        "M/d/yyyy H:mm",
        "--time-format",
        "yyyy-MM-dd HH:mm",
    ]
    run(
        "monthly-run",
        "--archives",
        archive_dir,
        "--month",
        "202407",
        *format_args,
        "--min-seconds",
        "300",
    )
    assert "total_trips=2" in run("catch-up", "--archives", archive_dir)
    run("refresh", "--month", "202408", "--min-seconds", "1", status=1)
    assert "repaired" not in run("repair")
    run("legacy-build")
    assert warehouse.read(LEGACY_DAILY).count() == 2


def test_output_option_writes_full_results(spark, run, tmp_path):
    rows = [make_trip(ride_id=f"r{index}") for index in range(300)] * 2
    archive_dir = write_files(tmp_path / "twice", make_monthly_zips(rows))
    run("inspect", "--archives", archive_dir, "--output", str(tmp_path / "files"))
    assert spark.read.parquet(str(tmp_path / "files")).first().records == 600
    stdout = run(
        "monthly-run", "--archives", archive_dir, "--month", "202407", status=1
    )
    assert "rows_stored=600" in stdout
    run("check", "--output", str(tmp_path / "offenders"), status=1)
    assert (
        spark.read.parquet(f"{tmp_path}/offenders/trips.ride_id.unique").count() == 300
    )
    assert "duplicate" in run("quarantine-build")
    run("check")


def test_rejected_input_and_failed_checks_exit_with_status_one(
    run, archives, warehouse, tmp_path
):
    run("monthly-run", "--archives", archives, "--month", "202413", status=1)
    run("monthly-run", "--archives", archives, status=1)
    duplicated_july_csv = make_csv_text(
        filter_by_month(EDGE_CASES, "202407") * 2
    ).encode()
    csv_dir = write_files(
        tmp_path / "csv", {"202407-a.csv": duplicated_july_csv, "202408-a.csv": b""}
    )
    run("load-csv", csv_dir, status=1)
    assert warehouse.read(RAW).count() == 18
    run("refresh", "--month", "202407")
    stdout = run("check", status=1)
    assert "r04" in stdout and "total_trips" not in stdout
