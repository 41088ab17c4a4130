"""Build the models from raw rows, either in full or incrementally by batch.

An incremental refresh reads one raw partition and one trips partition, regardless of how many
months are stored. Dates that span multiple batches are completed from the other batches' daily
subtotals, so there is no cutoff for late-arriving trips.

Functions that take a `Draft` do not publish anything. Jobs compose them into a single atomic
commit.
"""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.errors import MalformedTextError
from spokehouse.functions.months import month_of, require_month
from spokehouse.operators import marts
from spokehouse.operators.cleaning import TripRules, audited_trips
from spokehouse.runtime import run_concurrently, union_all
from spokehouse.schemas import ERROR_COLUMN
from spokehouse.warehouse import Draft, ParquetFolders, Snapshot, Table, Warehouse
from spokehouse.warehouse.tables import (
    DAILY_MART,
    DAILY_SUBTOTALS,
    RAW,
    STATION_MART,
    STATION_MONTHLY,
    TRIPS,
)

# Key in `notes` for the batches whose trips are newer than the aggregates.
_STALE_BATCHES_KEY = "stale_batches"
# Key in `notes` for the cleaning rules, if they override the defaults.
_TRIP_RULES_KEY = "trip_rules"

_BATCH_COLUMN = "source_month"
_AGGREGATES = (DAILY_SUBTOTALS, DAILY_MART, STATION_MONTHLY, STATION_MART)


def full_refresh(
    warehouse: Warehouse, raw: DataFrame | None = None, rules: TripRules | None = None
) -> None:
    """Rebuild all models from the raw table, or from `raw`, and publish them atomically.

    This is the only way to change the trip validation `rules`. The warehouse persists them for all
    later builds, so that every batch is cleaned consistently.
    """
    with warehouse.draft() as draft:
        if rules is not None:
            draft.notes[_TRIP_RULES_KEY] = asdict(rules)
        rebuild_models(draft, draft.read(RAW) if raw is None else raw)


def bootstrap(warehouse: Warehouse, raw: DataFrame) -> None:
    """Write externally ingested raw rows and build all models from them in one commit."""
    with warehouse.draft() as draft:
        run_concurrently(
            warehouse.spark,
            lambda: draft.overwrite(RAW, raw),
            lambda: rebuild_models(draft, raw),
        )


def refresh_month(warehouse: Warehouse, month: str | None) -> None:
    """Incrementally refresh all models from one raw batch. Missing models are built in full."""
    refresh_trips(warehouse, month)
    refresh_aggregates(warehouse)


def refresh_trips(warehouse: Warehouse, month: str | None) -> None:
    """Publish the trips for one raw batch, or for all batches if there is no trips table yet."""
    require_month(month)
    with warehouse.draft() as draft:
        months = [month] if draft.has(TRIPS) else None
        replace_trips(draft, draft.read(RAW, months), months)


def refresh_aggregates(warehouse: Warehouse) -> None:
    """Refresh stale subtotals and marts, including any left stale by an interrupted run."""
    with warehouse.draft() as draft:
        update_aggregates(draft)


def trip_rules(snapshot: Snapshot) -> TripRules:
    """Return the rules used to clean the warehouse's trips."""
    return TripRules(**snapshot.notes.get(_TRIP_RULES_KEY, {}))


def stage_trips(
    warehouse: Warehouse, audited: DataFrame, table: Table = TRIPS
) -> ParquetFolders:
    """Stage audited trips, and raise `MalformedTextError` if any row is malformed."""
    staged = warehouse.stage(table, audited)
    if staged.faulty.folders:
        error_count, example = (
            staged.faulty.read(warehouse.spark)
            .agg(F.count("*"), F.min(ERROR_COLUMN))
            .first()
        )
        batches = ", ".join(staged.faulty.folders)
        raise MalformedTextError(
            f"{error_count} rows of {batches} cannot be cleaned, such as: {example}"
        )
    return staged.sound


def rebuild_models(draft: Draft, raw: DataFrame, skip_malformed: bool = False) -> None:
    """Rebuild all four models from `raw`, overwriting their existing schemas.

    Jobs that quarantine malformed rows can set `skip_malformed` to drop them instead of failing.
    """
    draft.overwrite(TRIPS, _clean_and_stage_trips(draft, raw, skip_malformed))
    update_aggregates(draft, in_full=True)


def replace_trips(draft: Draft, raw: DataFrame, months: Collection[str] | None) -> None:
    """Overwrite the trips partitions for `months` (all if `None`) with their cleaned `raw` rows."""
    store_trips(draft, _clean_and_stage_trips(draft, raw), months)


def store_trips(
    draft: Draft, cleaned: ParquetFolders, months: Collection[str] | None
) -> None:
    """Like `replace_trips`, for trips that have already been cleaned and staged."""
    _mark_stale(
        draft, [*draft.folders(TRIPS), *cleaned.folders] if months is None else months
    )
    draft.replace(TRIPS, cleaned, months)


def append_trips(draft: Draft, raw: DataFrame) -> ParquetFolders:
    """Clean new raw rows, append them to their trips partitions and mark the aggregates stale."""
    new_trips = _clean_and_stage_trips(draft, raw)
    draft.append(TRIPS, new_trips)
    _mark_stale(draft, new_trips.folders)
    return new_trips


def extend_models(draft: Draft, raw: DataFrame) -> None:
    """Incrementally add new raw rows to all models without rescanning the stored trips."""
    is_up_to_date = _STALE_BATCHES_KEY not in draft.notes and all(
        map(draft.has, _AGGREGATES)
    )
    new_trips = append_trips(draft, raw)
    if not is_up_to_date:
        update_aggregates(draft)
        return
    months = draft.notes.pop(_STALE_BATCHES_KEY)
    trips = new_trips.read(draft.spark)
    daily_dfs = [
        draft.read(DAILY_SUBTOTALS, months),
        marts.daily_subtotals(trips, _BATCH_COLUMN),
    ]
    station_dfs = [
        draft.read(STATION_MONTHLY, months),
        marts.station_subtotals(trips, _BATCH_COLUMN),
    ]
    _update_marts(
        draft,
        marts.merge_daily_subtotals(union_all(daily_dfs), _BATCH_COLUMN),
        marts.merge_station_subtotals(union_all(station_dfs), _BATCH_COLUMN),
        months,
    )


def update_aggregates(draft: Draft, in_full: bool = False) -> None:
    """Recompute the subtotals for stale batches, or for all, and update the downstream marts."""
    stale_months = draft.notes.pop(_STALE_BATCHES_KEY, [])
    months = None if in_full or not all(map(draft.has, _AGGREGATES)) else stale_months
    trips = draft.read(TRIPS, months)
    _update_marts(
        draft,
        marts.daily_subtotals(trips, _BATCH_COLUMN),
        marts.station_subtotals(trips, _BATCH_COLUMN),
        months,
    )


def update_daily_mart(
    draft: Draft, subtotals: DataFrame | ParquetFolders, months: Collection[str] | None
) -> None:
    """Overwrite the daily subtotals for `months` (all if `None`) and recompute the affected dates.

    A date is affected if it appears in the old or the new subtotals. A date dropped from a
    corrected file is therefore also recomputed, and is deleted if no other batch has trips on it.
    """
    if months is None or not draft.has(DAILY_MART):
        draft.overwrite(DAILY_SUBTOTALS, subtotals)
        draft.overwrite(DAILY_MART, marts.build_daily_mart(draft.read(DAILY_SUBTOTALS)))
        return
    old_subtotals = draft.read(DAILY_SUBTOTALS, months)
    draft.replace(DAILY_SUBTOTALS, subtotals, months)
    affected_dates = old_subtotals.unionByName(
        draft.read(DAILY_SUBTOTALS, months)
    ).select("trip_date")
    recomputed = marts.build_daily_mart(
        draft.read(DAILY_SUBTOTALS).join(affected_dates, "trip_date", "semi")
    )
    draft.replace(
        DAILY_MART,
        marts.replace_rows_by_key(draft.read(DAILY_MART), affected_dates, recomputed),
    )


def update_station_mart(
    draft: Draft, subtotals: DataFrame, months: Collection[str] | None
) -> None:
    """Overwrite the station subtotals for `months` (all if `None`) and rebuild the entire mart.

    Each station's percentage depends on the grand total, so every row must be recomputed.
    """
    if months is None:
        draft.overwrite(STATION_MONTHLY, subtotals)
    else:
        draft.replace(STATION_MONTHLY, subtotals, months)
    draft.overwrite(STATION_MART, marts.build_station_mart(draft.read(STATION_MONTHLY)))


def model_inventory(snapshot: Snapshot) -> DataFrame:
    """Return the `row_count` and the number of `trips` represented, per stored model and month."""
    exprs_by_table = {
        TRIPS: (F.col("source_month"), F.lit(1).cast("bigint")),
        STATION_MONTHLY: (F.col("source_month"), F.col("trip_starts")),
        DAILY_MART: (month_of("trip_date"), F.col("total_trips")),
        STATION_MART: (F.lit("all"), F.col("trip_starts")),
    }
    model_rows = union_all(
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            month.alias("month"),
            trip_count.alias("trips"),
        )
        for table, (month, trip_count) in exprs_by_table.items()
    )
    return model_rows.groupBy("table_name", "month").agg(
        F.count("*").alias("row_count"), F.sum("trips").alias("trips")
    )


def _clean_and_stage_trips(
    draft: Draft, raw: DataFrame, skip_malformed: bool = False
) -> ParquetFolders:
    audited = audited_trips(raw, trip_rules(draft))
    if skip_malformed:
        audited = audited.filter(F.col(ERROR_COLUMN).isNull())
    return stage_trips(draft.warehouse, audited)


def _mark_stale(draft: Draft, months: Collection[str]) -> None:
    """Mark the aggregates for `months` as stale, in the same commit that updates their trips."""
    draft.notes[_STALE_BATCHES_KEY] = sorted(
        {*draft.notes.get(_STALE_BATCHES_KEY, []), *months}
    )


def _update_marts(
    draft: Draft,
    daily_subtotals: DataFrame,
    station_subtotals: DataFrame,
    months: list[str] | None,
) -> None:
    if months != []:
        run_concurrently(
            draft.spark,
            lambda: update_daily_mart(draft, daily_subtotals, months),
            lambda: update_station_mart(draft, station_subtotals, months),
        )
