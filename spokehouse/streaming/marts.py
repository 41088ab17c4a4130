"""Incrementally update the daily and station marts directly from a raw trip stream.

Spark's state store holds one exact subtotal per date or station, and emits those updated by each
micro-batch. Means and percentages are recomputed from the subtotals each time, so they are rounded
only once.

The state covers only trips processed by the stream, so the stream fails, at startup or mid-run, if
a batch refresh has built its mart. Use `trips.stream_trips` to append rows to such a warehouse.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.errors import MartOwnerError
from spokehouse.operators import marts
from spokehouse.runtime import cached
from spokehouse.streaming.sink import start_publish_stream
from spokehouse.streaming.trips import clean_trip_stream
from spokehouse.warehouse import Draft, Snapshot, Table, Warehouse
from spokehouse.warehouse.tables import (
    DAILY_MART,
    DAILY_SUBTOTALS,
    STATION_MART,
    STATION_MONTHLY,
)

# Maps each mart to its subtotals table, which batch refreshes write but these streams do not.
_BATCH_SUBTOTALS = {DAILY_MART: DAILY_SUBTOTALS, STATION_MART: STATION_MONTHLY}


def stream_daily_mart(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the daily mart row for every trip date in a micro-batch, however old the date is."""
    _require_not_batch_built(warehouse.snapshot(), DAILY_MART)
    subtotals = marts.daily_subtotals(clean_trip_stream(raw, warehouse))
    return start_publish_stream(
        subtotals, warehouse, "daily_mart", _upsert_dates, every, "update"
    )


def stream_station_mart(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Republish the station mart on each micro-batch, recomputing percentages for all stations."""
    _require_not_batch_built(warehouse.snapshot(), STATION_MART)
    subtotals = marts.station_subtotals(clean_trip_stream(raw, warehouse))
    return start_publish_stream(
        subtotals, warehouse, "station_mart", _upsert_stations, every, "update"
    )


def _upsert_dates(draft: Draft, subtotals: DataFrame) -> None:
    with cached(marts.build_daily_mart(subtotals)) as updates:
        draft.replace(
            DAILY_MART, _merge_with_stored(draft, DAILY_MART, "trip_date", updates)
        )


def _upsert_stations(draft: Draft, subtotals: DataFrame) -> None:
    with cached(subtotals) as updates:
        merged_subtotals = _merge_with_stored(
            draft, STATION_MART, "start_station_name", updates
        )
        draft.replace(STATION_MART, marts.build_station_mart(merged_subtotals))


def _merge_with_stored(
    draft: Draft, table: Table, key_col: str, updates: DataFrame
) -> DataFrame:
    _require_not_batch_built(draft, table)
    if not draft.has(table):
        return updates
    existing_df = draft.read(table).select(*updates.columns)
    return marts.replace_rows_by_key(existing_df, updates.select(key_col), updates)


def _require_not_batch_built(snapshot: Snapshot, mart: Table) -> None:
    if snapshot.has(_BATCH_SUBTOTALS[mart]):
        raise MartOwnerError(
            f"batch refreshes build {mart.name}; a stream would undercount it"
        )
