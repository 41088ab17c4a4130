"""Mix sources to target weights by upsampling or downsampling their documents.

Texts are never shuffled. One pass aggregates each source's size, sampling rates are computed on
that per-source table, and a second pass replicates each document according to its rate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.llm.columns import count_matches
from spokehouse.operators.joins import LookupTable
from spokehouse.operators.running import with_running_totals
from spokehouse.runtime import materialize_to_parquet

_DRAW_BITS = 53


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget_fraction: float = 1.0,
    max_repeats: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size` and `copies`, and its source's `source_size`, `target` and `rate`.

    `weights` is either a table of `source` and `weight`, where missing sources get weight 0, or a
    sequence assigned round-robin to the sources in code point order. A budget of `budget_fraction`
    times the total size is allocated by weight. Each target is capped at `max_repeats` times its
    source's size, and the excess is redistributed to the others. `size` defaults to the word count.

    A document gets floor(rate) copies, plus one with probability equal to the rate's fractional
    part. Sampling hashes `seed`, `doc_id` and `text`, so it is deterministic and duplicate rows get
    the same result. Null is treated as a separate source that sorts last. A null text has size 0,
    and a source of size 0 gets no copies. Input columns with the same names as the added columns
    are overwritten.
    """
    doc_size = (
        count_matches(F.col("text")) if size is None else F.coalesce(size, F.lit(0))
    )
    docs_with_size = docs.withColumn("size", doc_size.cast("long"))
    sources = docs_with_size.groupBy("source").agg(F.sum("size").alias("source_size"))
    rates = compute_sampling_rates(
        _with_weights(sources, weights), budget_fraction, max_repeats
    )

    # Wrap the key in a struct for a null-safe join: null struct fields compare equal.
    join_key = F.struct("source")
    docs_with_rate = LookupTable(rates.withColumn("source", join_key)).join(
        docs_with_size, {"source": join_key}, spread_by=["doc_id"]
    )
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
    )
    base_copies = F.floor("rate")
    has_extra_copy = hash_bits / float(1 << _DRAW_BITS) < F.col("rate") - base_copies
    return docs_with_rate.withColumn(
        "copies", base_copies + has_extra_copy.cast("long")
    )


def explode_copies(plan_df: DataFrame) -> DataFrame:
    """Replicate each `plan_mix` row `copies` times, adding a 1-based `copy` index."""
    sampled_df = plan_df.filter(F.col("copies") > 0)
    return sampled_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def compute_sampling_rates(
    sources: DataFrame, budget_fraction: float, max_repeats: float
) -> DataFrame:
    """Compute each `source`'s `target` size and sampling `rate` from its `source_size` and `weight`.

    Uses water-filling: each source gets `scale` times its weight, up to its cap. Each iteration
    raises `scale` to redistribute the excess from capped sources, until no more sources are capped.
    """
    staged_df = materialize_to_parquet(
        sources.select("source", "source_size", "weight")
    )
    size = F.col("source_size")
    weight = F.col("weight").cast("double")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * scale > size * max_repeats
        n_capped, remaining_budget, uncapped_weight = staged_df.agg(
            F.count_if(is_capped),
            total(size) * budget_fraction
            - total(F.when(is_capped, size)) * max_repeats,
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        scale = remaining_budget / uncapped_weight
        prev_n_capped = n_capped

    target = F.least(weight * scale, size * float(max_repeats))
    rate = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return staged_df.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        combined_df = sources.unionByName(
            weights.select("source", "weight"), allowMissingColumns=True
        )
        weight = F.greatest(F.sum("weight"), F.lit(0)).alias("weight")
        return combined_df.groupBy("source").agg(
            total("source_size").alias("source_size"), weight
        )
    ranked_df = with_running_totals(
        sources, [], [F.asc_nulls_last("source")], "source_size"
    )
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", F.get(F.lit([float(w) for w in weights]), weight_index)
    )
