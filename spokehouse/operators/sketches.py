"""Approximate aggregates from mergeable, bounded-size sketches.

Sketches are stored per batch, so reloading a month replaces one small row and all-time metrics
never rescan the trips.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.flows import ROUTE_COLUMNS, filter_trips_with_route
from spokehouse.runtime import checkpoint

ALL_BATCHES = "all"

# A KLL sketch of this size has a rank error below 0.1 percentage points and takes about 100 kB.
_KLL_SIZE = 4096
# 2^14 HyperLogLog registers give a standard error of 0.8% and take 16 kB.
_HLL_LOG_REGISTERS = 14
_DISTINCT_MEASURES = ("rides", "stations", "routes")
_MERGE_BUCKETS = 256


def duration_summaries(trips: DataFrame) -> DataFrame:
    """Compute the trip count and a KLL quantile sketch of trip durations for each batch."""
    sketch = F.kll_sketch_agg_bigint("duration_seconds", _KLL_SIZE).alias("durations")
    return _aggregate_sketches_by_batch(trips, [sketch], _duration_merge_exprs())


def duration_quantiles(
    summaries: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate duration percentiles per batch and overall."""
    merged = _append_overall_summary(summaries, _duration_merge_exprs())
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.kll_sketch_get_quantile_bigint("durations", ranks)
    return merged.select("*", F.posexplode(estimates).alias("index", "seconds")).select(
        "source_month",
        F.get(F.lit(list(percentiles)), "index").alias("percent"),
        "trips",
        F.col("seconds").cast("double").alias("duration_seconds"),
    )


def distinct_summaries(trips: DataFrame) -> DataFrame:
    """Compute the trip count and HLL sketches of ride ids, start stations and routes per batch."""
    start_station, end_station = (F.col(name) for name in ROUTE_COLUMNS)
    route_hash = F.when(
        start_station.isNotNull() & end_station.isNotNull(),
        F.xxhash64(start_station, end_station),
    )
    measures = zip(
        _DISTINCT_MEASURES, (F.col("ride_id"), start_station, route_hash), strict=True
    )
    sketches = [
        F.hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(name)
        for name, value in measures
    ]
    return _aggregate_sketches_by_batch(trips, sketches, _distinct_merge_exprs())


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate the number of distinct rides, stations and routes per batch and overall."""
    estimates = {name: F.hll_sketch_estimate(name) for name in _DISTINCT_MEASURES}
    return _append_overall_summary(summaries, _distinct_merge_exprs()).withColumns(
        estimates
    )


def frequent_routes(
    trips: DataFrame, support: float = 0.001, error: float = 0.00025
) -> DataFrame:
    """Find routes with at least a `support` fraction of the trips that have a route, in one pass.

    Each task keeps a Misra-Gries summary of at most 1 / `error` routes instead of a count for
    every pair of stations. The merged summaries undercount a route by at most an `error` fraction
    of all routed trips, so there are no false negatives and no route with a share below
    `support - error` is reported.
    """
    if not 0 < error < support:
        raise ValueError("error must lie between 0 and support")
    routes = filter_trips_with_route(trips).select(*ROUTE_COLUMNS)
    schema = "start_station_name string, end_station_name string, counted bigint, seen bigint"
    summaries = checkpoint(
        routes.mapInArrow(_misra_gries(list(ROUTE_COLUMNS), ceil(1 / error)), schema)
    )
    routed_trip_count = summaries.agg(F.sum("seen")).scalar()
    return (
        summaries.groupBy(*ROUTE_COLUMNS)
        .agg(F.sum("counted").alias("estimated_trips"))
        .filter(F.col("estimated_trips") >= routed_trip_count * (support - error))
    )


def _duration_merge_exprs() -> list[Column]:
    merged = F.kll_merge_agg_bigint("durations", _KLL_SIZE)
    return [F.sum("trips").alias("trips"), merged.alias("durations")]


def _distinct_merge_exprs() -> list[Column]:
    unions = [F.hll_union_agg(name).alias(name) for name in _DISTINCT_MEASURES]
    return [F.sum("trips").alias("trips"), *unions]


def _aggregate_sketches_by_batch(
    trips: DataFrame, sketch_exprs: list[Column], merge_exprs: list[Column]
) -> DataFrame:
    """Aggregate in two stages so that no reducer receives a sketch from every map task of a batch."""
    bucket = (F.spark_partition_id() % _MERGE_BUCKETS).alias("lane")
    partial_sketches = trips.groupBy("source_month", bucket).agg(
        F.count("*").alias("trips"), *sketch_exprs
    )
    return partial_sketches.groupBy("source_month").agg(*merge_exprs)


def _append_overall_summary(
    summaries: DataFrame, merge_exprs: list[Column]
) -> DataFrame:
    overall = summaries.groupBy(F.lit(ALL_BATCHES).alias("source_month")).agg(
        *merge_exprs
    )
    return summaries.unionByName(overall)


def _misra_gries(keys: list[str], max_counters: int) -> Callable:
    """Build a `mapInArrow` function that computes a Misra-Gries summary of each partition.

    It yields the retained keys with their counts in `counted`, plus one row with the input row
    count in `seen`.
    """

    def compact(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        merged = grouped.aggregate([("counted", "sum")]).sort_by(
            [("counted_sum", "descending")]
        )
        decrement = (
            merged["counted_sum"][max_counters] if len(merged) > max_counters else 0
        )
        counts = pc.subtract(merged["counted_sum"], decrement)
        return (
            merged.select(keys)
            .append_column("counted", counts)
            .filter(pc.greater(counts, 0))
        )

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, row_count = [], 0
        for batch in batches:
            buffer.append(
                pa.table(batch).append_column("counted", pa.repeat(1, len(batch)))
            )
            row_count += len(batch)
            if sum(map(len, buffer)) > 32 * max_counters:
                buffer = [compact(buffer)]
        if row_count:
            output_tables = [compact(buffer), pa.table({"seen": [row_count]})]
            yield from pa.concat_tables(
                output_tables, promote_options="default"
            ).to_batches()

    return summarize_partition
