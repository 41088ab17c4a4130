"""Maintain per-batch sketches in the warehouse for approximate all-time metrics."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from spokehouse.operators import sketches
from spokehouse.warehouse import Table, Warehouse

DURATION_SUMMARIES = Table("duration_summaries", "source_month")
DISTINCT_SUMMARIES = Table("distinct_summaries", "source_month")

_SUMMARIZERS = {
    DURATION_SUMMARIES: sketches.duration_summaries,
    DISTINCT_SUMMARIES: sketches.distinct_summaries,
}


def refresh_summaries(
    warehouse: Warehouse,
    table: Table,
    trips: DataFrame,
    months: Collection[str] | None = None,
) -> None:
    """Rebuild the summaries of the given batches (`None` for all) from those batches' trips."""
    with warehouse.draft() as draft:
        draft.replace(table, _SUMMARIZERS[table](trips), months)
