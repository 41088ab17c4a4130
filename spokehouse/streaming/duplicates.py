"""Streaming detection of duplicate ride IDs."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.functions.measures import total
from spokehouse.operators.joins import LookupTable
from spokehouse.runtime import cached, session_settings
from spokehouse.streaming.sink import start_publish_stream
from spokehouse.streaming.trips import clean_trip_stream
from spokehouse.warehouse import Draft, Table, Warehouse

DUPLICATE_ALERTS = Table("duplicate_ride_alerts")

# Use RocksDB because the state holds a counter for every ID ever seen, far too many for the heap.
# Disable row count tracking for progress reports, as it costs an extra lookup per write.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_ALERTS_PER_CHUNK = 10_000
_ALERTS_PER_TASK = 1_000_000


def stream_duplicate_alerts(
    raw: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append an alert, numbered by `occurrence`, for each trip whose ride ID was seen before."""
    trips = clean_trip_stream(raw, warehouse).filter(F.col("ride_id").isNotNull())
    duplicates = (
        trips.groupBy("ride_id")
        .agg(F.count("*").alias("seen"))
        .filter(F.col("seen") > 1)
    )
    with session_settings(raw.sparkSession, _ROCKSDB_STATE_STORE_CONF):
        return start_publish_stream(
            duplicates, warehouse, "duplicates", _append_alerts, every, "update"
        )


def _append_alerts(draft: Draft, repeated: DataFrame) -> None:
    with cached(_with_last_alerted_occurrence(draft, repeated)) as pending_ranges:
        draft.append(DUPLICATE_ALERTS, _explode_occurrences(pending_ranges))


def _with_last_alerted_occurrence(draft: Draft, repeated: DataFrame) -> DataFrame:
    """Add `alerted`, the last occurrence reported for each ID, or 1 if it has no alerts yet.

    Existing alerts are filtered to the IDs in this micro-batch before aggregation.
    """
    if not draft.has(DUPLICATE_ALERTS):
        return repeated.withColumn("alerted", F.lit(1))
    duplicate_lookup = LookupTable(repeated)
    existing_alerts = duplicate_lookup.narrow(draft.read(DUPLICATE_ALERTS), ["ride_id"])
    last_alerted = existing_alerts.groupBy("ride_id").agg(
        F.max("occurrence").alias("alerted")
    )
    return duplicate_lookup.table.join(last_alerted, "ride_id", "left").fillna(
        {"alerted": 1}
    )


def _explode_occurrences(pending_ranges: DataFrame) -> DataFrame:
    """Return one row per occurrence from `alerted + 1` through `seen`.

    A placeholder ID can account for a large share of all trips. To avoid skew, each range is split
    into chunks, which are repartitioned according to the total number of alerts.
    """
    range_start = F.col("alerted") + 1
    range_end = F.col("seen")
    num_alerts = pending_ranges.agg(total(range_end - range_start + 1)).first()[0]
    chunk_start = F.explode(
        F.sequence(range_start, range_end, F.lit(_ALERTS_PER_CHUNK))
    )
    chunk_end = F.least(F.col("chunk") + (_ALERTS_PER_CHUNK - 1), range_end)
    return (
        pending_ranges.withColumn("chunk", chunk_start)
        .repartition(max(1, ceil(num_alerts / _ALERTS_PER_TASK)), "ride_id", "chunk")
        .select(
            "ride_id", F.explode(F.sequence("chunk", chunk_end)).alias("occurrence")
        )
    )
