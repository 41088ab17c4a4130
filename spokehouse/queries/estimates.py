"""Approximate metrics computed from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import sketches
from spokehouse.plans.summaries import (
    DISTINCT_SUMMARIES,
    DURATION_SUMMARIES,
    refresh_summaries,
)
from spokehouse.queries.trips import read_trips
from spokehouse.warehouse import Table, Warehouse


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of trip duration, per batch and overall."""
    return sketches.duration_quantiles(
        _materialize_summaries(spark, data_dir, DURATION_SUMMARIES)
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct rides, stations and routes, per batch and overall."""
    return sketches.distinct_counts(
        _materialize_summaries(spark, data_dir, DISTINCT_SUMMARIES)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find routes that account for at least 0.1% of all station-to-station trips."""
    return sketches.frequent_routes(read_trips(spark, data_dir))


def _materialize_summaries(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh_summaries(warehouse, table, read_trips(spark, data_dir))
    return warehouse.read(table)
