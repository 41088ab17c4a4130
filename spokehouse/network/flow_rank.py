"""PageRank over station-to-station trips, estimating the long-run distribution of bikes.

Scores are proportional to the solution of `visits = 1 + damping * inflow(visits)`. Jumps from
dangling nodes (stations without departures) are uniform, like teleportation, so they only scale
the solution and the final normalization accounts for them.

Each iteration applies the equation once and costs one join and one shuffle. Plain iteration
converges slowly because a city's districts are only loosely connected, so each cycle of iterations
is combined into a much better estimate using reduced rank extrapolation (Sidi, 2008).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.operators.flows import ROUTE_COLUMNS, filter_trips_with_route
from spokehouse.runtime import materialize_to_parquet, union_all

# Columns holding a station's estimated visits at the start of a cycle and after each iteration.
_ESTIMATE_COLUMNS = [f"visits_{step}" for step in range(9)]


def flow_rank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 0.0009
) -> DataFrame:
    """Return each station's weighted PageRank `score` and its outbound and inbound trip counts.

    If every residual (the change in visits over one iteration) is between `low` and `high`, each
    estimate is between `1 - high` and `1 - low` times its limit. Iteration stops once this bound
    guarantees that every score is within the relative `tolerance`.
    """
    routes = materialize_to_parquet(
        filter_trips_with_route(trips).groupBy(*ROUTE_COLUMNS).count()
    ).toDF("origin", "to", "trips")
    departures = routes.select("origin", "trips").toDF("station", "trips_out")
    arrivals = routes.select("to", "trips").toDF("station", "trips_in")
    stations = materialize_to_parquet(
        union_all([departures, arrivals])
        .groupBy("station")
        .agg(total("trips_out").alias("trips_out"), total("trips_in").alias("trips_in"))
    )
    transitions = _build_transitions(routes, stations, damping)

    visits = stations.select("station", F.lit(1 / (1 - damping)).alias("visits"))
    converged = stations.isEmpty()
    while not converged:
        visits, low, high = _select_best_estimate(
            materialize_to_parquet(_run_iteration_cycle(transitions, visits))
        )
        converged = max(high, 0) - min(low, 0) <= tolerance * (1 - max(high, 0))
    score = (F.col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    return stations.join(visits, "station").select(
        F.col("station").alias("station_name"), score, "trips_out", "trips_in"
    )


def _build_transitions(
    routes: DataFrame, stations: DataFrame, damping: float
) -> DataFrame:
    """Build damped transition probabilities, plus a null-probability self-loop per station.

    The self-loops keep stations without arrivals in the result and carry earlier estimates forward.
    """
    probability = (damping * F.col("trips") / F.col("trips_out")).alias("chance")
    edges = routes.join(stations, F.col("origin") == F.col("station"))
    self_loops = stations.select("station", F.col("station").alias("to"))
    return materialize_to_parquet(
        union_all([edges.select("station", "to", probability), self_loops])
    )


def _run_iteration_cycle(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    """Run a cycle of iterations in one query, storing each result in a separate column."""
    estimates = visits.toDF("station", _ESTIMATE_COLUMNS[0])
    prior_estimates = []
    for before, after in pairwise(_ESTIMATE_COLUMNS):
        prior_estimates.append(
            F.expr(f"max({before}) FILTER (WHERE chance IS NULL) AS {before}")
        )
        next_estimate = F.expr(f"1 + coalesce(sum({before} * chance), 0) AS {after}")
        inflows = transitions.join(estimates.hint("shuffle_hash"), "station")
        estimates = (
            inflows.groupBy("to")
            .agg(*prior_estimates, next_estimate)
            .withColumnRenamed("to", "station")
        )
    return estimates


def _select_best_estimate(estimates: DataFrame) -> tuple[DataFrame, float, float]:
    """Return the best estimate and the minimum and maximum residual of the step that produced it.

    To avoid stalling, the extrapolated estimate is used only if its L1 residual is smaller than
    that of the last iteration.
    """
    residuals = [
        f"({after} - {before})" for before, after in pairwise(_ESTIMATE_COLUMNS)
    ]
    dot_products = F.expr(
        f"array({', '.join(f'sum({a} * {b})' for a in residuals for b in residuals)})"
    )
    gram = np.reshape(
        estimates.agg(dot_products).first()[0], (len(residuals), len(residuals))
    )
    candidate_weights = [np.eye(len(residuals))[-1], _least_squares_weights(gram)]

    candidate_residuals = [
        _weighted_sum(weights, residuals) for weights in candidate_weights
    ]
    aggregates = [
        F.array(F.sum(F.abs(r)), F.min(r), F.max(r)) for r in candidate_residuals
    ]
    residual_stats = estimates.agg(*aggregates).first()
    best_index = residual_stats.index(min(residual_stats))
    visits = _weighted_sum(candidate_weights[best_index], _ESTIMATE_COLUMNS[1:]).alias(
        "visits"
    )
    return estimates.select("station", visits), *residual_stats[best_index][1:]


def _least_squares_weights(gram: np.ndarray) -> np.ndarray:
    """Given a Gram matrix, return the weights (summing to 1) of the minimum-norm combination."""
    norms = np.sqrt(np.diag(gram)) + 1e-100
    cosines = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(gram))
    weights = np.linalg.solve(cosines, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum(weights: np.ndarray, terms: Sequence[str]) -> Column:
    return F.expr(
        " + ".join(f"{w:.17e} * {term}" for w, term in zip(weights, terms, strict=True))
    )
