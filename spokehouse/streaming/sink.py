"""Exactly-once `foreachBatch` sink for warehouse tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokehouse.errors import SpokehouseError
from spokehouse.runtime import session_settings
from spokehouse.warehouse import Draft, Warehouse

# Let AQE coalesce and split the partitions of cached DataFrames, as it does for uncached ones.
# A streaming query copies the session configuration when it starts.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def start_publish_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Draft, DataFrame], object],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs `process_batch(draft, batch_df)` and commits for each micro-batch.

    If `every` is a trigger interval (e.g. `5 minutes`), the query keeps running. If it is None, the
    query processes the available data and stops. The checkpoint is stored in the warehouse under
    `name`, so a restarted job resumes where it left off.

    Writes are idempotent: the batch ID is committed atomically with the data. If the query stops
    before Spark's own commit, Spark replays the batch and the stored ID prevents a second write. A
    batch ID lower than the stored one means the checkpoint was lost, and fails the query.
    """
    last_batch_key = f"last_batch:{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = warehouse.snapshot().notes.get(last_batch_key, -1)
        if batch_id < last_batch_id:
            raise SpokehouseError(
                f"the checkpoint of stream {name} is behind its tables"
            )
        if batch_id == last_batch_id:
            # Force evaluation: stateful operators write state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.draft() as draft:
            process_batch(draft, batch_df)
            draft.notes[last_batch_key] = batch_id

    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(publish_batch)
    )
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    with session_settings(stream.sparkSession, _CACHED_PLAN_AQE_CONF):
        return writer.trigger(**trigger).start()
