"""Builders for small test inputs. All trips and files are synthetic."""

import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators.cleaning import valid_trips
from spokehouse.schemas import RAW_COLUMNS, TRIP_COLUMNS
from spokehouse.sources import deliveries

DEFAULT_MODIFIED_AT = datetime(2025, 1, 1, tzinfo=UTC)

_TEXT = pa.string()
_FILE_FIELDS = {"file_name": _TEXT, "modified_at": pa.timestamp("us", "UTC")}
SCHEMAS = {
    "trips_raw": pa.schema(dict.fromkeys(RAW_COLUMNS, _TEXT)),
    "trip_reloads": pa.schema(
        {"run_id": pa.int64(), **dict.fromkeys(TRIP_COLUMNS, _TEXT)}
    ),
    "month_runs": pa.schema(
        {"run_id": pa.int64(), "source_month": _TEXT, "full_refresh": pa.bool_()}
    ),
    "backfill_requests": pa.schema(
        {"request_id": pa.int64(), "start_month": _TEXT, "end_month": _TEXT}
    ),
    "trip_archives": pa.schema({**_FILE_FIELDS, "file_bytes": pa.binary()}),
    "trip_csv_files": pa.schema(
        {**_FILE_FIELDS, "source_month": _TEXT, "file_text": _TEXT}
    ),
}


def make_trip(
    start: str = "2024-07-01 08:00:00", seconds: float = 600, **columns: str | None
) -> dict:
    """Build a raw trip row in the batch for its start month. Unspecified columns are null."""
    end = datetime.fromisoformat(start) + timedelta(seconds=seconds)
    month = start[:4] + start[5:7]
    return {"source_month": month, "started_at": start, "ended_at": str(end), **columns}


def _edge_case(month, ride_id, start, end, station, rider_type) -> dict:
    return {
        "source_month": month,
        "ride_id": ride_id,
        "started_at": start,
        "ended_at": end,
        "start_station_name": station,
        "member_casual": rider_type,
    }


# Seven valid trips and five rejected rows, covering the duration limits and a month boundary.
EDGE_CASES = [
    _edge_case(
        "202407", "r01", "2024-06-30 23:50:00", "2024-07-01 00:20:00", "A", "casual"
    ),
    _edge_case(
        "202407", "r02", "2024-07-01 08:00:00", "2024-07-01 08:01:00", "A", "member"
    ),
    _edge_case(
        "202407", "r03", "2024-07-01 08:00:00", "2024-07-01 08:01:00.600", "B", "MEMBER"
    ),
    _edge_case(
        "202407", "r04", "2024-07-31 09:00:00", "2024-07-31 09:10:00", "A", "member"
    ),
    _edge_case(
        "202407", "r05", "2024-07-02 10:00:00", "2024-07-02 10:00:59.999", "A", "member"
    ),
    _edge_case(
        "202407", "r06", "2024-07-02 10:00:00", "2024-07-03 10:00:00.001", "A", "member"
    ),
    _edge_case(
        "202407", "r07", "2024-07-02 10:00:00", "2024-07-02 09:55:00", "A", "member"
    ),
    _edge_case("202407", "r08", "2024-07-02 10:00:00", None, "A", "member"),
    _edge_case("202407", "r09", "", "2024-07-02 10:00:00", "A", "member"),
    _edge_case(
        "202408", "r10", "2024-07-31 23:55:00", "2024-08-01 00:15:00", "B", "Casual"
    ),
    _edge_case(
        "202408", "r11", "2024-08-02 12:00:00", "2024-08-03 12:00:00", "", "casual"
    ),
    _edge_case(
        "202408",
        "r12",
        "2024-08-04 17:00:00",
        "2024-08-04 17:01:00.500",
        "C",
        " member",
    ),
]

# Hand-computed daily and station marts for EDGE_CASES. The July 1 mean is exactly 1.005.
EDGE_CASE_DAYS = [
    (date(2024, 6, 30), 1, 0, 1, Decimal("30.00")),
    (date(2024, 7, 1), 2, 2, 0, Decimal("1.01")),
    (date(2024, 7, 31), 2, 1, 1, Decimal("15.00")),
    (date(2024, 8, 2), 1, 0, 1, Decimal("1440.00")),
    (date(2024, 8, 4), 1, 0, 0, Decimal("1.01")),
]
EDGE_CASE_STATIONS = [
    (
        "A",
        3,
        2,
        1,
        Decimal("50.0000"),
        datetime(2024, 6, 30, 23, 50),
        datetime(2024, 7, 31, 9),
    ),
    (
        "B",
        2,
        1,
        1,
        Decimal("33.3333"),
        datetime(2024, 7, 1, 8),
        datetime(2024, 7, 31, 23, 55),
    ),
    (
        "C",
        1,
        0,
        0,
        Decimal("16.6667"),
        datetime(2024, 8, 4, 17),
        datetime(2024, 8, 4, 17),
    ),
]


def filter_by_month(rows: Iterable[Mapping], month: str) -> list[Mapping]:
    return [row for row in rows if row["source_month"] == month]


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), SCHEMAS[name])


def make_raw_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(table("trips_raw", rows))


def make_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return valid_trips(make_raw_df(spark, rows))


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write each table as Parquet and return the dataset path. Unspecified tables are empty."""
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), folder / f"{name}.parquet")
    return str(folder)


def make_csv_text(
    rows: Iterable[Mapping],
    columns: Sequence[str] = TRIP_COLUMNS,
    line_terminator: str = "\n",
) -> str:
    """Serialize rows as CSV, writing nulls as empty fields and quoting only where needed."""

    def format_field(value: str | None) -> str:
        if value is not None and (value == "" or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return value or ""

    records = [
        columns,
        *([format_field(row.get(name)) for name in columns] for row in rows),
    ]
    return "".join(",".join(record) + line_terminator for record in records)


def make_zip(
    members: Mapping[str, str | bytes] | str, compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from a mapping of members or a single CSV string."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in (
            {"x.csv": members} if isinstance(members, str) else members
        ).items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_monthly_zips(rows: Sequence[Mapping]) -> dict[str, bytes]:
    """Build one ZIP archive per source month, keyed by file name."""
    months = sorted({row["source_month"] for row in rows})
    return {
        f"{month}-trips.zip": make_zip(make_csv_text(filter_by_month(rows, month)))
        for month in months
    }


def make_archives_df(spark: SparkSession, files: Mapping[str, bytes]) -> DataFrame:
    rows = [
        {"file_name": name, "modified_at": DEFAULT_MODIFIED_AT, "file_bytes": content}
        for name, content in files.items()
    ]
    return deliveries.as_archives(spark.createDataFrame(table("trip_archives", rows)))


def make_csv_files_df(spark: SparkSession, files: Mapping[str, str]) -> DataFrame:
    """Build a DataFrame of CSV files, using each name's first six characters as source_month."""
    rows = [
        {
            "file_name": name,
            "modified_at": DEFAULT_MODIFIED_AT,
            "source_month": name[:6],
            "file_text": text,
        }
        for name, text in files.items()
    ]
    return deliveries.as_csv_files(spark.createDataFrame(table("trip_csv_files", rows)))


def write_files(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)
