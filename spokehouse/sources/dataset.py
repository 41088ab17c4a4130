"""Readers for the input tables in a dataset directory, each stored as `<table>.parquet`.

Every table is read with an explicit schema, so query planning does not open any files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.schemas import RAW_SCHEMA
from spokehouse.sources import deliveries

ARCHIVE_TABLE_SCHEMA = "file_name string, modified_at timestamp, file_bytes binary"
CSV_TABLE_SCHEMA = (
    "file_name string, modified_at timestamp, source_month string, file_text string"
)


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trip records as strings, each tagged with its batch (`source_month`)."""
    return _read(spark, data_dir, "trips_raw", RAW_SCHEMA)


def month_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly runs triggered after the initial raw load."""
    schema = "run_id bigint, source_month string, full_refresh boolean"
    return _read(spark, data_dir, "month_runs", schema)


def trip_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full batch for each run, tagged with `run_id` instead of `source_month`."""
    schema = StructType([*StructType().add("run_id", "long"), *RAW_SCHEMA[1:]])
    return _read(spark, data_dir, "trip_reloads", schema)


def backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the month ranges requested for backfill, as unvalidated user input."""
    schema = "request_id bigint, start_month string, end_month string"
    return _read(spark, data_dir, "backfill_requests", schema)


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source zip archives."""
    return deliveries.as_archives(
        _read(spark, data_dir, "trip_archives", ARCHIVE_TABLE_SCHEMA)
    )


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncompressed source CSV files."""
    return deliveries.as_csv_files(
        _read(spark, data_dir, "trip_csv_files", CSV_TABLE_SCHEMA)
    )


def _read(
    spark: SparkSession, data_dir: str, table: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{table}.parquet")
