"""Running totals that scale to groups of any size.

A plain window sorts a whole group in one task. These operators split each group into ordered
ranges, sum within the ranges in parallel, and then combine the per-range totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokehouse.functions.times import time_slot
from spokehouse.runtime import checkpoint


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_column: str,
) -> DataFrame:
    """Add `position` (1-based), `running_weight`, `group_rows` and `group_weight` to each row.

    The group columns must not be null, and `order_by` must order each group's rows without ties.
    Range partitioning keeps partitions evenly sized even when the group keys are skewed.
    """
    repartitioned_df = df.repartitionByRange(*group_by, *order_by)
    checkpointed_df = checkpoint(
        repartitioned_df.withColumn("slice", F.spark_partition_id())
    )
    partition_keys = [*group_by, "slice"]

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        checkpointed_df.groupBy(*partition_keys)
        .agg(
            F.count("*").alias("slice_rows"), F.sum(weight_column).alias("slice_weight")
        )
        .select(
            *partition_keys,
            F.coalesce(F.sum("slice_rows").over(preceding_window), F.lit(0)).alias(
                "position"
            ),
            F.coalesce(F.sum("slice_weight").over(preceding_window), F.lit(0)).alias(
                "running_weight"
            ),
            F.sum("slice_rows").over(group_window).alias("group_rows"),
            F.sum("slice_weight").over(group_window).alias("group_weight"),
        )
    )

    partition_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    totals = {
        "position": F.col("position") + F.row_number().over(partition_window),
        "running_weight": F.col("running_weight")
        + F.sum(weight_column).over(_cumulative_window(partition_window)),
    }
    return (
        checkpointed_df.join(offsets, partition_keys).withColumns(totals).drop("slice")
    )


def daily_peaks(events: DataFrame, *keys: str, slot_seconds: int = 900) -> DataFrame:
    """Compute the peak running total per key and `day`, resetting the total to 0 each day.

    Each event has a timestamp `at` and changes the total by `up - down`. Events with the same
    timestamp are applied together. Returns the sums of `up` and `down`, the `peak` total after any
    timestamp, and `peak_at`, the earliest timestamp at which that peak is reached.
    """
    timestamp_totals = events.groupBy(*keys, "at").agg(
        F.sum("up").alias("up"), F.sum("down").alias("down")
    )
    spans = timestamp_totals.withColumns(
        {
            "day": F.to_date("at"),
            "slot": time_slot(F.col("at"), slot_seconds),
            "peak": F.col("up") - F.col("down"),
            "peak_at": F.col("at"),
        }
    )
    return _merge_spans(_merge_spans(spans, "slot", *keys, "day"), *keys, "day")


def _merge_spans(spans: DataFrame, *group_by: str) -> DataFrame:
    """Merge consecutive time spans into one per group. A peak is relative to its span's start."""
    net_change = F.col("up") - F.col("down")
    running_total = F.sum(net_change).over(
        _cumulative_window(Window.partitionBy(*group_by).orderBy("peak_at"))
    )
    adjusted_peak = F.col("level") - net_change + F.col("peak")
    earliest_max_peak = F.min(
        F.struct((-adjusted_peak).alias("depth"), "peak_at")
    ).alias("top")
    return (
        spans.withColumn("level", running_total)
        .groupBy(*group_by)
        .agg(F.sum("up").alias("up"), F.sum("down").alias("down"), earliest_max_peak)
        .select(
            *group_by, "up", "down", (-F.col("top.depth")).alias("peak"), "top.peak_at"
        )
    )


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
