"""Legacy drop-and-rebuild tables, maintained separately from the models for existing consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import mean_minutes
from spokehouse.operators.cleaning import audited_trips
from spokehouse.plans.refresh import stage_trips, trip_rules
from spokehouse.warehouse import Table, Warehouse
from spokehouse.warehouse.tables import RAW

LEGACY_TRIPS = Table("legacy_trips", "source_month")
LEGACY_DAILY = Table("legacy_trips_daily")


def build_legacy_tables(warehouse: Warehouse, raw: DataFrame | None = None) -> None:
    """Overwrite both tables from the raw table or `raw`. Malformed values abort both writes."""
    with warehouse.draft() as draft:
        audited = audited_trips(
            draft.read(RAW) if raw is None else raw, trip_rules(draft)
        )
        trips = audited.withColumnRenamed("member_casual", "rider_type")
        draft.overwrite(LEGACY_TRIPS, stage_trips(warehouse, trips, LEGACY_TRIPS))
        draft.overwrite(LEGACY_DAILY, legacy_daily_mart(draft.read(LEGACY_TRIPS)))


def legacy_daily_mart(trips: DataFrame) -> DataFrame:
    """Aggregate by date and rider type, averaging whole-second durations unlike the daily mart."""
    return trips.groupBy("started_date", "started_month", "rider_type").agg(
        F.count("*").alias("trips"), mean_minutes().alias("avg_trip_minutes")
    )
