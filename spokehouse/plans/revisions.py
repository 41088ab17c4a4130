"""Replay historical batches to show how late-arriving trips revised already published dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators import marts
from spokehouse.plans.refresh import update_daily_mart
from spokehouse.runtime import union_all
from spokehouse.warehouse import Warehouse
from spokehouse.warehouse.tables import DAILY_MART, DAILY_SUBTOTALS, TRIPS


def replay_batches(warehouse: Warehouse, trips: DataFrame) -> DataFrame:
    """Publish the batches of `trips` to an empty warehouse, oldest first, upserting the daily mart.

    Returns the mart row for each batch and affected date as of that batch, along with the date's
    `previous_trips`. Trips and subtotals are staged once for all batches; only publishing and the
    small upsert run per batch.
    """
    spark = warehouse.spark
    staged_trips = warehouse.stage(TRIPS, trips).sound
    batch_subtotals = marts.daily_subtotals(staged_trips.read(spark), "source_month")
    staged_subtotals = warehouse.stage(DAILY_SUBTOTALS, batch_subtotals).sound

    empty_mart = marts.build_daily_mart(staged_subtotals.only([]).read(spark))
    mart_versions = [empty_mart.withColumn("source_month", F.lit(""))]
    for month in sorted(staged_trips.folders):
        with warehouse.draft() as draft:
            draft.append(TRIPS, staged_trips.only([month]))
            update_daily_mart(draft, staged_subtotals.only([month]), [month])
        mart_versions.append(
            warehouse.read(DAILY_MART).withColumn("source_month", F.lit(month))
        )

    join_keys = ["source_month", "trip_date"]
    date_window = Window.partitionBy("trip_date").orderBy("source_month")
    previous_trips = (
        F.lag("total_trips", 1, 0).over(date_window).alias("previous_trips")
    )
    revisions = union_all(mart_versions).join(
        staged_subtotals.read(spark), join_keys, "semi"
    )
    return revisions.select(
        *join_keys, previous_trips, *empty_mart.drop("trip_date").columns
    )
