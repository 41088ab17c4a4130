"""Dry-run analysis of the changes that reloading batches would make.

`runs` has a `run_id` and a `source_month` for each reload, and `reloads` has the incoming raw
rows of all runs, tagged with `run_id`. A run replaces the previous run of its month or, if it is
the first, that month's rows in `raw`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.functions.months import is_month
from spokehouse.operators.cleaning import audited_trips, valid_trips
from spokehouse.runtime import checkpoint, union_all
from spokehouse.schemas import ERROR_COLUMN, TRIP_COLUMNS


def runs_with_valid_month(runs: DataFrame) -> DataFrame:
    return runs.filter(is_month(F.col("source_month")))


def accepted_runs(runs: DataFrame, reloads: DataFrame) -> DataFrame:
    """Return the runs with a valid month and no row-level cleaning errors."""
    failed_runs = (
        audited_trips(reloads)
        .filter(F.col(ERROR_COLUMN).isNotNull())
        .select("run_id")
        .distinct()
    )
    return runs_with_valid_month(runs).join(failed_runs, "run_id", "left_anti")


def reload_diff(raw: DataFrame, runs: DataFrame, reloads: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows and the changed rides for each run.

    Rows are compared exactly and duplicates are counted. Grouping on the raw column values matches
    duplicates one-to-one, whereas a join would fan out.
    """
    runs = runs_with_valid_month(runs).select("run_id", "source_month")
    before, after = F.col("before"), F.col("after")
    changed_ride_id = F.when(
        (before != after) & (F.col("ride_id") != ""), F.col("ride_id")
    )
    counts = {
        "rows_before": before,
        "rows_after": after,
        "rows_unchanged": F.least(before, after),
        "rows_added": F.greatest(after - before, F.lit(0)),
        "rows_removed": F.greatest(before - after, F.lit(0)),
    }
    is_updated = (
        F.col("ride").isNotNull()
        & (F.col("rows_added") > 0)
        & (F.col("rows_removed") > 0)
    )
    changes = (
        _tag_old_and_new_rows(raw, runs, reloads)
        .groupBy("run_id", *TRIP_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .groupBy("run_id", changed_ride_id.alias("ride"))
        .agg(*[F.sum(count).alias(name) for name, count in counts.items()])
        .groupBy("run_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            F.count_if(is_updated).alias("rides_changed"),
        )
    )
    return runs.join(changes, "run_id", "left").fillna(0)


def get_affected_dates(
    raw: DataFrame, runs: DataFrame, reloads: DataFrame
) -> DataFrame:
    """Return the dates to recompute per accepted run: the start dates of its old and new trips."""
    incoming_counts = checkpoint(
        audited_trips(reloads)
        .groupBy("run_id", "started_date")
        .agg(F.count("*").alias("trips"), F.count(ERROR_COLUMN).alias("faults"))
    )
    failed_runs = incoming_counts.filter(F.col("faults") > 0)
    runs = runs_with_valid_month(runs).join(failed_runs, "run_id", "left_anti")
    existing_counts = (
        valid_trips(raw)
        .groupBy("source_month", "started_date")
        .agg(F.count("*").alias("trips"))
    )
    trip_count = F.col("trips")
    is_new = F.col("is_new")
    return (
        _tag_old_and_new_rows(existing_counts, runs, incoming_counts)
        .groupBy("run_id", "source_month", F.col("started_date").alias("trip_date"))
        .agg(
            total(F.when(~is_new, trip_count)).alias("old_trips"),
            total(F.when(is_new, trip_count)).alias("new_trips"),
        )
    )


def _tag_old_and_new_rows(
    existing_rows: DataFrame, runs: DataFrame, incoming_rows: DataFrame
) -> DataFrame:
    """Tag rows with `run_id` and `is_new` for each run that loads or replaces them.

    Incoming rows are new for their own run and old for the next run of the same month.
    """
    first_runs = runs.groupBy("source_month").agg(F.min("run_id").alias("run_id"))
    baseline_rows = existing_rows.join(first_runs, "source_month").withColumn(
        "is_new", F.lit(False)
    )

    next_run_id = F.lead("run_id").over(
        Window.partitionBy("source_month").orderBy("run_id")
    )
    runs_with_next = runs.select("run_id", "source_month", next_run_id.alias("next"))
    is_new = F.col("is_new")
    reload_rows = (
        incoming_rows.join(runs_with_next, "run_id")
        .withColumn("is_new", F.explode(F.lit([True, False])))
        .withColumn("run_id", F.when(is_new, F.col("run_id")).otherwise(F.col("next")))
        .filter(F.col("run_id").isNotNull())
    )
    return union_all([baseline_rows, reload_rows.drop("next")])
