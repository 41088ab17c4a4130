"""Stream raw rows into the typed trips table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.operators.cleaning import valid_trips
from spokehouse.plans.refresh import append_trips, trip_rules
from spokehouse.streaming.sink import start_publish_stream
from spokehouse.warehouse import Warehouse


def stream_trips(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append cleaned trips to their batches and mark those batches' aggregates as stale.

    A malformed value fails the stream before any row of its micro-batch is published.
    """
    return start_publish_stream(raw, warehouse, "trips", append_trips, every)


def clean_trip_stream(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the stream's valid trips, using the warehouse's cleaning rules as of stream start."""
    return valid_trips(raw, trip_rules(warehouse.snapshot()))
