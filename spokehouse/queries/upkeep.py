"""Maintenance jobs that detect pending work: archive catch-up, batch repair and quarantine."""

from dataclasses import astuple
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.plans import quarantine, refresh, repair, reruns
from spokehouse.plans.catch_up import catch_up
from spokehouse.queries import reloads, trips
from spokehouse.queries.builds import build_scratch_warehouse
from spokehouse.queries.trips import ELAPSED_SQL, IS_VALID_TRIP_SQL, TRIPS_SQL, time_sql
from spokehouse.runtime import create_literal_df
from spokehouse.sources import dataset
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import DAILY_MART, STATION_MONTHLY, TRIPS

# Archive modification time cutoffs, one per catch-up run; `None` means no cutoff.
CATCH_UP_TIMES = (
    datetime(2025, 1, 5, tzinfo=UTC),
    datetime(2025, 7, 5, tzinfo=UTC),
    None,
)


def archive_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three catch-ups on a new warehouse and report each run's loads, checks and trip count."""
    warehouse = Warehouse.scratch(spark)
    archives_df = dataset.archives(spark, data_dir)
    rows = []
    for run_no, cutoff in enumerate(CATCH_UP_TIMES, 1):
        available_df = (
            archives_df.filter(F.col("modified_at") < cutoff) if cutoff else archives_df
        )
        report = catch_up(warehouse, available_df)
        metrics = (
            len(report.run.checks.failed),
            report.run.summary and report.run.summary.total_trips,
        )
        rows += [(run_no, *astuple(load)[:-1], *metrics) for load in report.loads]
    return create_literal_df(
        spark,
        rows,
        """run_no int, source_month string, outcome string, files bigint, rows_replaced bigint,
        rows_stored bigint, failed_checks int, total_trips bigint""",
    )


def stale_batch_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload raw months without rebuilding, repair the stale models, and report on every batch."""
    warehouse = build_scratch_warehouse(spark, data_dir)
    reruns.apply_runs(
        warehouse, reloads.queued_runs(spark, data_dir), reruns.replace_raw
    )
    repairs_df = create_literal_df(
        spark,
        map(astuple, repair.repair_stale_batches(warehouse)),
        "source_month string, status string, missing_trips bigint, surplus_trips bigint",
    )
    count_columns = {
        TRIPS: "stored_trips",
        STATION_MONTHLY: "station_trip_starts",
        DAILY_MART: "calendar_trips",
    }
    table_names = [table.name for table in count_columns]
    counts_df = (
        refresh.model_inventory(warehouse.snapshot())
        .filter(F.col("table_name").isin(table_names))
        .groupBy("month")
        .pivot("table_name", table_names)
        .sum("trips")
        .toDF("source_month", *count_columns.values())
    )
    return repairs_df.join(counts_df, "source_month", "left").fillna(
        0, list(count_columns.values())
    )


BATCH_REPAIRS_SQL = f"""
    WITH raw AS ({reloads.RELOADED_RAW_SQL}),
    blocked AS (SELECT source_month FROM raw WHERE {reloads.IS_MALFORMED_SQL}),
    old_trips AS {TRIPS_SQL},
    new_trips AS (
        FROM {trips.trips_sql("raw")} WHERE source_month NOT IN (FROM blocked)
        UNION ALL FROM old_trips WHERE source_month IN (FROM blocked)),
    batches AS (
        SELECT source_month, source_month IN (FROM blocked) AS is_blocked,
               (SELECT count(*) FROM (FROM new_trips EXCEPT ALL FROM old_trips)
                WHERE source_month = b.source_month) AS missing,
               (SELECT count(*) FROM (FROM old_trips EXCEPT ALL FROM new_trips)
                WHERE source_month = b.source_month) AS surplus
        FROM (SELECT source_month FROM raw UNION SELECT source_month FROM old_trips) b)
    SELECT source_month,
           if(is_blocked, 'blocked', if(missing + surplus > 0, 'repaired', 'current')) AS status,
           if(is_blocked, NULL, missing) AS missing_trips,
           if(is_blocked, NULL, surplus) AS surplus_trips,
           (SELECT count(*) FROM new_trips WHERE source_month = b.source_month) AS stored_trips,
           (SELECT count(start_station_name) FROM new_trips
            WHERE source_month = b.source_month) AS station_trip_starts,
           (SELECT count(*) FROM new_trips
            WHERE strftime(started_date, '%Y%m') = b.source_month) AS calendar_trips
    FROM batches b"""


def quarantine_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build clean models from the reloaded raw table and count accepted and quarantined rows."""
    warehouse = reloads.build_incremental_warehouse(spark, data_dir, reruns.replace_raw)
    quarantine.quarantine_build(warehouse).raise_if_failed()
    return quarantine.outcome_counts(warehouse.snapshot())


QUARANTINE_OUTCOMES_SQL = f"""
    WITH judged AS (
        SELECT *, CASE WHEN {reloads.IS_MALFORMED_SQL} THEN 'malformed'
                       WHEN NOT {IS_VALID_TRIP_SQL} THEN 'invalid'
                       WHEN coalesce(ride_id, '') = '' THEN 'no_ride_id' END AS flaw
        FROM ({reloads.RELOADED_RAW_SQL})),
    ranked AS (
        SELECT *, row_number() OVER (PARTITION BY flaw, ride_id ORDER BY source_month,
                      {time_sql("started_at")}, {time_sql("ended_at")}) AS place
        FROM judged)
    SELECT source_month, coalesce(flaw, if(place = 1, 'kept', 'duplicate')) AS outcome,
           count(*) AS row_count,
           sum(if(flaw IN ('malformed', 'invalid'), NULL, ({ELAPSED_SQL} + 500000) // 1000000))
               ::BIGINT AS total_duration_seconds
    FROM ranked GROUP BY ALL"""
