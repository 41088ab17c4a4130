"""Tests that streaming results match batch results regardless of arrival order or failures."""

import os
import random
import time
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from spokehouse.errors import MartOwnerError
from spokehouse.operators.cleaning import TripRules
from spokehouse.plans import refresh
from spokehouse.plans.checks import run_checks
from spokehouse.queries.stations import STATION_BUSY_SPELLS_SQL, STATION_HOURLY_FLOW_SQL
from spokehouse.queries.trips import (
    CLEAN_TRIPS_SQL,
    STATION_ACTIVITY_SQL,
    TRIPS_DAILY_SQL,
)
from spokehouse.sources.deliveries import read_archive_stream
from spokehouse.sources.streams import read_raw_trip_stream
from spokehouse.streaming import archives, duplicates, marts, stations, trips
from spokehouse.warehouse.tables import DAILY_MART, RAW, STATION_MART, TRIPS
from tests import brute_force
from tests.builders import (
    EDGE_CASE_DAYS,
    EDGE_CASE_STATIONS,
    EDGE_CASES,
    make_csv_text,
    make_monthly_zips,
    filter_by_month,
    make_raw_df,
    table,
    make_trip,
    write_files,
    make_zip,
)
from tests.comparison import assert_matches_sql, assert_rows

JOBS = {
    trips.stream_trips: (TRIPS, CLEAN_TRIPS_SQL),
    marts.stream_daily_mart: (DAILY_MART, TRIPS_DAILY_SQL),
    marts.stream_station_mart: (STATION_MART, STATION_ACTIVITY_SQL),
    stations.stream_station_hours: (stations.STATION_HOURS, STATION_HOURLY_FLOW_SQL),
    stations.stream_busy_spells: (stations.BUSY_SPELLS, STATION_BUSY_SPELLS_SQL),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Return a function that writes rows to the input directory and runs a stream until caught up."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def run(job, rows):
        pq.write_table(
            table("trips_raw", rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
        job(read_raw_trip_stream(spark, str(input_dir)), warehouse).awaitTermination()

    return run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like `deliver`, but the query fails after publishing and before Spark commits the micro-batch."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, publish):
        def publish_and_crash(batch_df, batch_id):
            publish(batch_df, batch_id)
            raise ConnectionError("made-up crash")

        return original_foreach_batch(writer, publish_and_crash)

    def run(job, rows):
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", foreach_batch_with_crash)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                deliver(job, rows)

    return run


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    job, deliver, deliver_and_crash, warehouse, odd_dir
):
    rows = brute_force.read_table(odd_dir, "trips_raw")
    random.Random(4).shuffle(rows)
    deliver(job, rows[:600])
    deliver_and_crash(job, rows[600:-20])
    deliver(job, rows[-20:])
    deliver(job, [])
    target_table, sql = JOBS[job]
    assert_matches_sql(warehouse.read(target_table).drop("week"), odd_dir, sql)


def test_emits_one_alert_per_duplicate_occurrence(
    deliver, deliver_and_crash, warehouse
):
    job = duplicates.stream_duplicate_alerts
    ignored_rows = [
        make_trip(ride_id=""),
        make_trip(ride_id=None),
        make_trip(ride_id="a", seconds=5),
    ] * 2
    deliver(job, [make_trip(ride_id=ride_id) for ride_id in "abb"] + ignored_rows)
    deliver_and_crash(job, [make_trip(ride_id=ride_id) for ride_id in "aAc"])
    deliver(
        job,
        [make_trip("2020-01-01 00:00:00", ride_id="a")]
        + [make_trip(ride_id="b")] * 25_000,
    )
    assert_rows(
        warehouse.read(duplicates.DUPLICATE_ALERTS),
        [("a", 2), ("a", 3)] + [("b", occurrence) for occurrence in range(2, 25_003)],
    )


def test_late_trip_merges_sessions_across_month_boundary(deliver, warehouse):
    start_times = [
        "2024-07-31 23:45:00",
        "2024-08-01 00:15:00",
        "2024-08-01 00:30:00.000001",
    ]
    deliver(
        stations.stream_busy_spells,
        [make_trip(ts, start_station_name="A") for ts in start_times],
    )
    assert warehouse.read(stations.BUSY_SPELLS).count() == 3

    deliver(
        stations.stream_busy_spells,
        [make_trip("2024-08-01 00:00:00", start_station_name="A")],
    )
    first, second, third = map(datetime.fromisoformat, start_times)
    sessions_df = warehouse.read(stations.BUSY_SPELLS).drop("week")
    assert_rows(sessions_df, [("A", first, second, 3), ("A", third, third, 1)])


@pytest.mark.parametrize(
    "job", [stations.stream_station_hours, stations.stream_busy_spells]
)
def test_late_trip_rewrites_only_its_week_partition(job, deliver, warehouse):
    days = ["2024-07-01", "2024-07-08", "2024-07-22", "2025-03-03"]
    rows = [
        make_trip(f"{day} 08:00:00", start_station_name=name)
        for day in days
        for name in "AB"
    ]
    deliver(job, rows)
    dirs_before = warehouse.snapshot().folders(JOBS[job][0])
    deliver(job, [make_trip("2024-07-01 08:05:00", start_station_name="A")])
    dirs_after = warehouse.snapshot().folders(JOBS[job][0])
    assert [day for day in days if dirs_before[day] != dirs_after[day]] == [
        "2024-07-01"
    ]
    assert warehouse.read(JOBS[job][0]).count() == 8


def test_late_trip_extends_multi_day_session(deliver, warehouse):
    start_times = [
        datetime(2024, 7, 1) + timedelta(minutes=15 * step) for step in range(400)
    ]
    deliver(
        stations.stream_busy_spells,
        [make_trip(str(ts), start_station_name="A") for ts in start_times],
    )
    deliver(
        stations.stream_busy_spells,
        [make_trip("2024-06-30 23:45:00", start_station_name="A")],
    )
    expected_session = ("A", datetime(2024, 6, 30, 23, 45), start_times[-1], 401)
    assert_rows(warehouse.read(stations.BUSY_SPELLS).drop("week"), [expected_session])


@pytest.mark.parametrize("job", [marts.stream_daily_mart, marts.stream_station_mart])
def test_stream_rejects_mart_owned_by_batch_job(spark, job, deliver, warehouse):
    refresh.bootstrap(
        warehouse, make_raw_df(spark, [make_trip(start_station_name="A")] * 50)
    )
    with pytest.raises(MartOwnerError):
        deliver(job, [make_trip(start_station_name="A")])
    assert warehouse.read(JOBS[job][0]).first()[1] == 50


def test_stream_applies_stored_cleaning_rules(spark, deliver, warehouse):
    rules = TripRules(time_formats=("M/d/yyyy H:mm",))
    refresh.full_refresh(warehouse, make_raw_df(spark, []), rules)
    custom_format_trip = make_trip(
        started_at="7/1/2024 9:05", ended_at="7/1/2024 9:15", start_station_name="A"
    )
    deliver(stations.stream_station_hours, [custom_format_trip])
    hourly_df = warehouse.read(stations.STATION_HOURS).drop("week")
    assert_rows(hourly_df, [("A", datetime(2024, 7, 1, 9), 1, 0)])


def test_malformed_text_fails_trips_stream_without_publishing(deliver, warehouse):
    deliver(trips.stream_trips, [make_trip()])
    with pytest.raises(StreamingQueryException, match="malformed started_at"):
        deliver(trips.stream_trips, [make_trip(), make_trip(started_at="junk")])
    assert warehouse.read(TRIPS).count() == 1


def test_lost_checkpoint_fails_stream_instead_of_skipping_rows(deliver, warehouse):
    with warehouse.draft() as draft:
        draft.notes["last_batch:trips"] = 5
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        deliver(trips.stream_trips, [make_trip()])


def test_archive_stream_ingests_files_regardless_of_mtime(spark, warehouse, tmp_path):
    input_dir = tmp_path / "archives"
    for days_old, (name, content) in zip(
        [0, 400], make_monthly_zips(EDGE_CASES).items(), strict=True
    ):
        write_files(input_dir, {name: content})
        mtime = time.time() - days_old * 86400
        os.utime(input_dir / name, (mtime, mtime))
        archives.stream_archives(
            read_archive_stream(spark, str(input_dir)), warehouse
        ).awaitTermination()
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)


def test_archives_are_validated_individually_and_ingested_exactly_once(
    spark, warehouse, tmp_path
):
    july_rows = filter_by_month(EDGE_CASES, "202407")
    august_rows = filter_by_month(EDGE_CASES, "202408")
    # The invalid archives are synthetic.
    file_batches = [
        {
            "202408-cut.zip": b"no zip",
            "latest-a.zip": make_zip(make_csv_text(july_rows)),
        },
        {
            "202408-a.zip": make_zip(make_csv_text(august_rows)),
            "202407-a.zip": make_zip(make_csv_text(july_rows[:2])),
            "202407-junk.zip": make_zip(
                make_csv_text([make_trip(), make_trip(end_lat="n/a")])
            ),
            "202407-b.zip.part": b"unfinished",
        },
        {
            "202407-b.zip": make_zip(make_csv_text(july_rows[2:])),
            "202407-ragged.zip": make_zip(make_csv_text(july_rows) + "a,b\n"),
        },
    ]
    for files in file_batches:
        stream_df = read_archive_stream(
            spark, write_files(tmp_path / "archives", files)
        )
        archives.stream_archives(stream_df, warehouse).awaitTermination()

    assert warehouse.read(RAW).count() == len(EDGE_CASES)
    assert_rows(warehouse.read(DAILY_MART), EDGE_CASE_DAYS)
    assert_rows(warehouse.read(STATION_MART), EDGE_CASE_STATIONS)
    assert run_checks(warehouse.snapshot()).passed
    assert_rows(
        warehouse.read(archives.REJECTED_FILES),
        [
            ("202408-cut.zip", "202408", "bad_zip"),
            ("latest-a.zip", None, "ignored"),
            ("202407-junk.zip", "202407", "malformed end_lat: n/a"),
            ("202407-ragged.zip", "202407", "ragged"),
        ],
    )
