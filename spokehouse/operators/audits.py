"""Profiling, data quality and reconciliation reports for the raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.functions.months import month_of
from spokehouse.functions.parsing import rider_type
from spokehouse.operators.cleaning import valid_trips, with_trip_date
from spokehouse.runtime import materialize_to_parquet, union_all
from spokehouse.schemas import TIME_COLUMNS, TRIP_COLUMNS

_REQUIRED_RAW_COLUMNS = ("source_month", "ride_id", "started_at")


def count_rows_per_batch(**tables: DataFrame) -> DataFrame:
    """Count rows per batch, with one column per table named after its keyword argument."""
    rows = union_all(
        table.select("source_month", F.lit(True).alias(name))
        for name, table in tables.items()
    )
    return rows.groupBy("source_month").agg(
        *[F.count(name).alias(name) for name in tables]
    )


def summarize_load(raw: DataFrame) -> DataFrame:
    """Return row counts in ascending batch order, then a `total` row even if the table is empty."""
    batch_counts = count_rows_per_batch(raw_rows=raw)
    grand_total = batch_counts.agg(total("raw_rows").alias("raw_rows"))
    return (
        batch_counts.unionByName(grand_total, allowMissingColumns=True)
        .orderBy(F.asc_nulls_last("source_month"))
        .fillna({"source_month": "total"})
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Compute null, empty and exact distinct counts and min/max lengths per batch and column."""
    columns = raw.drop("source_month").columns
    stack_args = [
        arg for index, name in enumerate(columns) for arg in (F.lit(index), name)
    ]
    stacked = F.stack(F.lit(len(columns)), *stack_args).alias("column_index", "value")
    value, row_count = F.col("value"), F.col("count")
    length = F.when(value != "", F.length(value))
    return (
        raw.select("source_month", stacked)
        .groupBy("source_month", "column_index", "value")
        .count()
        .groupBy("source_month", "column_index")
        .agg(
            F.get(F.lit(columns), "column_index").alias("column_name"),
            F.sum(row_count).alias("row_count"),
            total(F.when(value.isNull(), row_count)).alias("null_values"),
            total(F.when(value == "", row_count)).alias("empty_values"),
            F.count(length).alias("distinct_values"),
            F.min(length).alias("min_length"),
            F.max(length).alias("max_length"),
        )
        .drop("column_index")
    )


def find_unknown_rider_values(raw: DataFrame) -> DataFrame:
    """Find raw rider labels that cleaning silently maps to an unknown rider type."""
    label = F.col("raw_value")
    label_counts = raw.groupBy(
        F.col("member_casual").alias("raw_value"), "source_month"
    ).count()
    return (
        label_counts.filter(label.isNotNull() & rider_type(label).isNull())
        .groupBy("raw_value")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("source_month").alias("first_batch"),
            F.max("source_month").alias("last_batch"),
        )
    )


def find_missing_value_rows(raw: DataFrame) -> DataFrame:
    """Return the raw values for each not-null violation in the raw and trips tables."""
    missing_ride_id = F.coalesce("ride_id", F.lit("")) == ""
    null_checks = [
        ("trips_raw", name, F.col(name).isNull()) for name in _REQUIRED_RAW_COLUMNS
    ]
    null_checks.append(
        ("trips", "ride_id", missing_ride_id & F.col("trip_date").isNotNull())
    )
    stack_args = [F.lit(arg) for check in null_checks for arg in check]
    stacked = F.stack(F.lit(len(null_checks)), *stack_args).alias(
        "table_name", "column_name", "offends"
    )
    candidates = raw.filter(
        missing_ride_id | F.col("source_month").isNull() | F.col("started_at").isNull()
    )
    return (
        with_trip_date(candidates)
        .select(stacked, "source_month", "ride_id", *TIME_COLUMNS)
        .filter("offends")
        .drop("offends")
    )


def find_duplicate_rides(raw: DataFrame) -> DataFrame:
    """Find ride ids shared by multiple trips, with their batch and distinct version counts.

    Duplicate ids are detected from the raw `ride_id` column alone. Only their distinct rows are
    then cleaned and compared in full. Every step aggregates, so heavily skewed ids are safe.
    """
    id_counts = raw.filter(F.col("ride_id") != "").groupBy("ride_id").count()
    duplicate_ids = materialize_to_parquet(
        id_counts.filter(F.col("count") > 1).select("ride_id")
    )
    duplicate_rows = (
        raw.join(duplicate_ids, "ride_id", "semi").groupBy(*raw.columns).count()
    )
    return (
        valid_trips(duplicate_rows)
        .groupBy("ride_id")
        .agg(
            F.sum("count").alias("occurrences"),
            F.count_distinct("source_month").alias("batches"),
            F.min("source_month").alias("first_batch"),
            F.max("source_month").alias("last_batch"),
            F.count_distinct(F.struct(*TRIP_COLUMNS)).alias("versions"),
        )
        .filter(F.col("occurrences") > 1)
    )


def spillover(trips: DataFrame) -> DataFrame:
    """Summarize, per batch, the count, dates and duration of trips starting before its month."""
    daily_totals = trips.groupBy("source_month", "started_date").agg(
        F.count("*").alias("count"), F.sum("duration_seconds").alias("seconds")
    )
    is_spillover = month_of("started_date") < F.col("source_month")

    def mean_minutes_where(condition: Column) -> Column:
        seconds, count = (
            F.sum(F.when(condition, F.col(name))) for name in ("seconds", "count")
        )
        return seconds / (count * 60)

    return daily_totals.groupBy("source_month").agg(
        F.sum("count").alias("trips"),
        total(F.when(is_spillover, F.col("count"))).alias("spillover_trips"),
        F.count_if(is_spillover).alias("spillover_dates"),
        F.min(F.when(is_spillover, F.col("started_date"))).alias(
            "earliest_spillover_date"
        ),
        mean_minutes_where(is_spillover).alias("avg_spillover_minutes"),
        mean_minutes_where(~is_spillover).alias("avg_other_minutes"),
    )


def reconcile_months(raw: DataFrame) -> DataFrame:
    """Reconcile each month's raw row count with its calendar trip count, showing each adjustment.

    Station subtotals are grouped by batch and the daily mart by calendar date, so they differ by
    design. Each group of rows is counted twice: under its batch and under its start month.
    """
    counts = (
        with_trip_date(raw)
        .groupBy("source_month", F.trunc("trip_date", "month").alias("started_month"))
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("start_station_name") != "").alias("at_station"),
        )
        .withColumn("started_month", month_of("started_month"))
    )
    stacked_months = F.stack(
        F.lit(2), "source_month", F.lit(True), "started_month", F.lit(False)
    )
    by_batch = F.col("by_batch")
    count = F.col("count")
    is_valid_trip = F.col("started_month").isNotNull()
    is_month_mismatch = F.col("started_month") != F.col("source_month")
    return (
        counts.select("*", stacked_months.alias("month", "by_batch"))
        .filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            total(F.when(by_batch, count)).alias("raw_rows"),
            total(F.when(by_batch & ~is_valid_trip, count)).alias("rejected_rows"),
            total(F.when(by_batch & is_valid_trip, count)).alias("batch_trips"),
            total(F.when(by_batch & is_valid_trip, F.col("at_station"))).alias(
                "station_trip_starts"
            ),
            total(F.when(by_batch & is_month_mismatch, count)).alias("moved_out"),
            total(F.when(~by_batch & is_month_mismatch, count)).alias("moved_in"),
            total(F.when(~by_batch, count)).alias("calendar_trips"),
        )
    )
