"""Detect and rebuild batches whose stored trips are out of sync with the raw table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.operators.cleaning import audited_trips
from spokehouse.plans import refresh
from spokehouse.runtime import union_all
from spokehouse.schemas import ERROR_COLUMN
from spokehouse.warehouse import Draft, Warehouse
from spokehouse.warehouse.tables import RAW, TRIPS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchRepair:
    """Repair result for one batch: `current`, `repaired`, or `blocked` by malformed raw values."""

    source_month: str
    status: str
    missing_trips: int | None
    surplus_trips: int | None


def repair_stale_batches(warehouse: Warehouse) -> list[BatchRepair]:
    """Compare each batch's stored trips with its cleaned raw rows and replace stale batches.

    Per-batch checksums identify the batches that need a row-level diff without shuffling trip rows.
    Their trips, subtotals and marts are then published atomically.
    """
    with warehouse.draft() as draft:
        expected = audited_trips(draft.read(RAW), refresh.trip_rules(draft))
        checksums = _compute_checksums(
            _union_expected_and_stored(expected, draft.read(TRIPS))
        ).collect()
        blocked_months = {row.source_month for row in checksums if row.is_blocked}
        stale_batches = [row for row in checksums if row.differs and not row.is_blocked]
        months = sorted({*draft.folders(RAW), *draft.folders(TRIPS)})
        diff_counts = (
            _replace_and_compare(draft, stale_batches) if stale_batches else {}
        )
        refresh.update_aggregates(draft)

    repairs = []
    for month in months:
        is_blocked = month in blocked_months
        status = (
            "blocked"
            if is_blocked
            else "repaired" if month in diff_counts else "current"
        )
        differences = (None, None) if is_blocked else diff_counts.get(month, (0, 0))
        repairs.append(BatchRepair(month, status, *differences))
        log.log(logging.WARNING if is_blocked else logging.INFO, "%s", repairs[-1])
    return repairs


def _replace_and_compare(
    draft: Draft, stale_batches: list[Row]
) -> dict[str, tuple[int, int]]:
    """Replace the trips in stale batches and return (missing, surplus) counts per batch.

    Old trips are compared with the newly written ones to avoid cleaning the raw rows again. If one
    side is empty, every row on the other side is a difference, so the batch need not be read.
    """
    counts = {
        row.source_month: (row.wanted_trips, row.stored_trips) for row in stale_batches
    }
    months = sorted(counts)
    months_to_diff = [month for month in months if all(counts[month])]
    old_trips = draft.read(TRIPS, months_to_diff)
    refresh.replace_trips(draft, draft.read(RAW, months), months)
    diff_counts = _count_differences(
        _union_expected_and_stored(draft.read(TRIPS, months_to_diff), old_trips)
    )
    return counts | {row[0]: row[1:] for row in diff_counts.collect()}


def _union_expected_and_stored(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Union the expected trips (`sign` = 1) with the stored trips (`sign` = -1)."""
    trips_by_sign = {1: expected, -1: stored}
    return union_all(
        trips.withColumn("sign", F.lit(sign)) for sign, trips in trips_by_sign.items()
    )


def _compute_checksums(signed_trips: DataFrame) -> DataFrame:
    """Compare checksums per batch. Null flags are hashed too, because xxhash64 skips nulls."""
    columns = signed_trips.drop("sign", ERROR_COLUMN).columns
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
    return signed_trips.groupBy("source_month").agg(
        (F.sum(row_hash * F.col("sign")) != 0).alias("differs"),
        (F.count(ERROR_COLUMN) > 0).alias("is_blocked"),
        F.count_if(F.col("sign") > 0).alias("wanted_trips"),
        F.count_if(F.col("sign") < 0).alias("stored_trips"),
    )


def _count_differences(signed_trips: DataFrame) -> DataFrame:
    deltas = signed_trips.groupBy(*signed_trips.drop("sign", ERROR_COLUMN).columns).agg(
        F.sum("sign").alias("lack")
    )
    delta = F.col("lack")
    return deltas.groupBy("source_month").agg(
        total(F.when(delta > 0, delta)), total(F.when(delta < 0, -delta))
    )
