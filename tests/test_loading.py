"""Tests for monthly loads and range backfills. The corrupt files are synthetic."""

from pathlib import Path

import pytest

from spokehouse.errors import (
    HeaderDriftError,
    InvalidMonthError,
    LoadError,
    MissingArchivesError,
    SchemaChangeError,
)
from spokehouse.functions.months import month_range
from spokehouse.plans import loading
from spokehouse.plans.backfill import backfill
from spokehouse.plans.loading import MonthLoad, MonthOutcome
from spokehouse.queries.recovery import fail_at
from spokehouse.runtime import create_literal_df
from spokehouse.sources import deliveries
from spokehouse.warehouse.tables import RAW
from tests.builders import (
    make_archives_df,
    make_csv_text,
    make_raw_df,
    write_files,
    make_zip,
)
from tests.comparison import assert_rows

MONTHS = ["202411", "202412", "202501"]
NEW_ARCHIVES = {
    f"{month}-a.zip": make_zip(make_csv_text([{"ride_id": "new"}])) for month in MONTHS
}


@pytest.fixture
def stored(spark, warehouse):
    rows = [{"source_month": month, "ride_id": "old"} for month in MONTHS]
    loading.overwrite_raw_table(warehouse, make_raw_df(spark, rows))
    return warehouse


def read_ride_ids(warehouse):
    """Return the ride IDs in the raw table, ordered by source month."""
    rows = warehouse.read(RAW).select("source_month", "ride_id").collect()
    return [ride_id for _, ride_id in sorted(rows)]


def test_load_month_reads_all_complete_archives(spark, stored, tmp_path):
    files = {
        **NEW_ARCHIVES,
        "202412-b c+5%.zip": make_zip("Member Casual,Ride ID\ncasual,other\n"),
        "202412-c.zip.part": b"unfinished",
    }
    input_dir = write_files(tmp_path / "in", files)
    archives_df = deliveries.read_archives(spark, input_dir, ["202412"])
    for _ in range(2):
        loading.load_month(stored, archives_df, "202412")
        assert read_ride_ids(stored) == ["old", "new", "other", "old"]


def test_header_only_file_empties_partition_and_reports_counts(spark, stored):
    archives_df = make_archives_df(spark, {"202412-a.zip": make_zip("ride_id")})
    result = loading.load_month(stored, archives_df, "202412")
    assert result == MonthLoad(
        "202412", "loaded", 1, rows_replaced=1, rows_stored=0, reason=None
    )
    assert read_ride_ids(stored) == ["old", "old"]


@pytest.mark.parametrize(
    ("month", "content", "error"),
    [
        ("202413", b"", InvalidMonthError),
        ("202502", b"", MissingArchivesError),
        ("202412", b"no zip", LoadError),
        ("202412", make_zip("ride_id\na\na,b\n"), LoadError),
        ("202412", make_zip("ride_id,bike_no\n"), LoadError),
    ],
    ids=["no_month", "no_archive", "bad_zip", "ragged", "unknown_column"],
)
def test_rejected_load_leaves_raw_table_unchanged(spark, stored, month, content, error):
    archives_df = make_archives_df(spark, {**NEW_ARCHIVES, "202412-b.zip": content})
    with pytest.raises(error, match=month):
        loading.load_month(stored, archives_df, month)
    assert read_ride_ids(stored) == ["old"] * 3


def test_replace_raw_month_aligns_columns_by_name(spark, stored):
    df = create_literal_df(
        spark, [("casual", "new")], "member_casual string, ride_id string"
    )
    loading.replace_raw_month(stored, "202411", df)
    assert_rows(
        stored.read(RAW, ["202411"]), [("202411", "new", *[None] * 11, "casual")]
    )
    with pytest.raises(SchemaChangeError, match="bike_no"):
        loading.replace_raw_month(stored, "202411", df.toDF("bike_no", "ride_id"))


def test_invalid_csv_rejects_only_its_own_month(spark, stored, tmp_path):
    valid_csv = b"ride_id\nnew\n"
    files = {
        "202411-a.csv": valid_csv,
        "source_month=202411/b.CSV": valid_csv,
        "202412-a.csv": valid_csv,
        "202412-empty.csv": b"",
        "202501-a.csv": b"ride_id\n",
        "202513-a.csv": valid_csv,
        "latest.csv": valid_csv,
        "202411-notes.txt": b"no,csv",
    }
    input_dir = write_files(tmp_path / "in", files)
    csv_files = deliveries.read_csv_files(spark, input_dir)
    assert loading.load_csv_files(stored, csv_files) == [
        MonthOutcome(None, "refused", files=1, faulty_files=0),
        MonthOutcome("202411", "replaced", files=2, faulty_files=0),
        MonthOutcome("202412", "refused", files=2, faulty_files=1),
        MonthOutcome("202501", "replaced", files=1, faulty_files=0),
        MonthOutcome("202513", "refused", files=1, faulty_files=0),
    ]
    assert read_ride_ids(stored) == ["new", "new", "old"]


def test_zero_byte_archive_on_disk_fails_month_load(spark, stored, tmp_path):
    input_dir = write_files(tmp_path / "in", {**NEW_ARCHIVES, "202412-b.zip": b""})
    with pytest.raises(LoadError, match="202412-b.zip: bad_zip"):
        loading.load_month(stored, deliveries.read_archives(spark, input_dir), "202412")


def test_month_range_spans_years_and_rejects_invalid_bounds():
    assert month_range("202411", "202501") == MONTHS
    for first, last in [
        ("202501", "202411"),
        ("202411", "202501 "),
        ("2024-11", "202501"),
    ]:
        with pytest.raises(InvalidMonthError):
            month_range(first, last)


def test_backfill_reports_all_missing_months_before_writing(spark, warehouse):
    with pytest.raises(MissingArchivesError) as exc_info:
        backfill(warehouse, make_archives_df(spark, NEW_ARCHIVES), "202410", "202502")
    assert exc_info.value.months == ["202410", "202502"]
    assert not Path(warehouse.root).exists()


def test_backfill_rejects_missing_column_before_writing(spark, warehouse):
    archives_df = make_archives_df(
        spark, {**NEW_ARCHIVES, "202501-b.zip": make_zip("ride_id\nx\n")}
    )
    with pytest.raises(HeaderDriftError, match="202501-b.zip has lacking column"):
        backfill(warehouse, archives_df, "202411", "202501")
    assert not Path(warehouse.root).exists()


@pytest.mark.parametrize("months_per_write", [1, 12])
def test_backfill_stops_at_first_failed_month(spark, stored, months_per_write):
    archives_df = make_archives_df(spark, {**NEW_ARCHIVES, "202412-b.zip": b"no zip"})
    with pytest.raises(LoadError) as exc_info:
        backfill(
            stored, archives_df, "202411", "202501", months_per_write=months_per_write
        )
    assert exc_info.value.month == "202412"
    assert read_ride_ids(stored) == ["new", "old", "old"]


def test_resumed_backfill_skips_unchanged_loaded_months(spark, stored):
    def backfill_and_get_published_months(files):
        months = []
        archives_df = make_archives_df(spark, files)
        backfill(stored, archives_df, "202411", "202501", before_publish=months.append)
        return months

    with pytest.raises(LoadError, match="202501"):
        archives_df = make_archives_df(spark, NEW_ARCHIVES)
        backfill(
            stored, archives_df, "202411", "202501", before_publish=fail_at("202501")
        )
    assert read_ride_ids(stored) == ["new", "new", "old"]

    with_late_file = {
        **NEW_ARCHIVES,
        "202412-b.zip": make_zip(make_csv_text([{"ride_id": "late"}])),
    }
    assert backfill_and_get_published_months(with_late_file) == ["202412", "202501"]
    assert backfill_and_get_published_months(with_late_file) == MONTHS
    assert read_ride_ids(stored) == ["new", "late", "new", "new"]


def test_corrected_archive_changes_fingerprint_despite_same_name_and_mtime(spark):
    corrected_files = {
        **NEW_ARCHIVES,
        "202412-a.zip": make_zip(make_csv_text([{"ride_id": "corrected"}])),
    }
    old_fingerprints = loading.compute_fingerprints(
        make_archives_df(spark, NEW_ARCHIVES)
    )
    new_fingerprints = loading.compute_fingerprints(
        make_archives_df(spark, corrected_files)
    )
    assert [
        month for month in MONTHS if old_fingerprints[month] != new_fingerprints[month]
    ] == ["202412"]


def test_first_loaded_month_can_define_schema(spark, warehouse):
    files = {
        "202401-a.zip": make_zip("Bike No,bike_no\n1,2\n"),
        "202402-a.zip": make_zip("Bike No,Fields\n007,x\n"),
        "202402-b.zip": make_zip("fields\ny\n"),
        "202403-a.zip": make_zip("ride_id\nr\n"),
        "202404-a.zip": make_zip('fields,bike_no\n"",8\n'),
    }
    months = month_range("202401", "202405")
    results = loading.load_months(
        warehouse, make_archives_df(spark, files), months, True
    )
    assert [(result.rows_stored, result.reason) for result in results] == [
        (0, "202401-a.zip: doubled_column"),
        (2, None),
        (0, "202403-a.zip: unknown_column"),
        (1, None),
    ]
    assert warehouse.read(RAW).columns == ["source_month", "bike_no", "fields"]
    expected = [("202402", "007", "x"), ("202402", None, "y"), ("202404", "8", "")]
    assert_rows(warehouse.read(RAW), expected)


def test_backfill_can_infer_columns_from_first_header(spark, warehouse):
    archives_df = make_archives_df(
        spark, {f"{month}-a.zip": make_zip("dock\n1\n") for month in MONTHS}
    )
    backfill(warehouse, archives_df, "202411", "202501", columns_from_header=True)
    assert_rows(warehouse.read(RAW), [(month, "1") for month in MONTHS])
