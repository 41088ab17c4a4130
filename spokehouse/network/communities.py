"""Community detection for service areas: groups of stations whose trips are mostly internal.

Uses the parallel variant (Lu, Halappanavar and Kalyanaraman, 2015) of the Louvain method (Blondel
et al., 2008). In each sweep, all nodes simultaneously move to the neighbouring community with the
highest modularity gain. Sweeps alternate between allowing moves to smaller and to larger labels,
which prevents two nodes from swapping communities. On convergence, each community is contracted
into one node. Weights are integers and ties are broken by hash, so the result is deterministic
regardless of partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.operators.flows import ROUTE_COLUMNS
from spokehouse.runtime import built_once, materialize_to_parquet


def communities(trips: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Return `community` and `linked_trips` for each station connected to another station.

    Each community is labelled with its minimum station name. Iteration stops when the modularity
    gain falls below `min_gain`.
    """
    start, end = (F.col(name) for name in ROUTE_COLUMNS)
    routes = trips.filter(start != end).groupBy(*ROUTE_COLUMNS).count()
    symmetric_pairs = F.stack(F.lit(2), start, end, end, start).alias(
        "station_name", "other"
    )
    edges = materialize_to_parquet(
        routes.select(symmetric_pairs, "count").select(
            "station_name",
            F.xxhash64("station_name").alias("node"),
            F.xxhash64("other").alias("neighbour"),
            F.col("count").alias("weight"),
        )
    )
    members = edges.groupBy("station_name", "node").agg(
        F.sum("weight").alias("linked_trips")
    )

    graph = edges.drop("station_name")
    all_weight = graph.agg(total("weight")).first()[0]
    while all_weight:
        labels, gain = _run_local_moves(graph, all_weight, min_gain)
        members = (
            members.join(labels, "node")
            .drop("node")
            .withColumnRenamed("community", "node")
        )
        if gain < min_gain:
            break
        graph = _contract_graph(graph, labels)

    community_names = members.groupBy("node").agg(
        F.min("station_name").alias("community")
    )
    return members.join(community_names, "node").select(
        "station_name", "community", "linked_trips"
    )


def _run_local_moves(
    graph: DataFrame, all_weight: int, min_gain: float
) -> tuple[DataFrame, float]:
    """Run sweeps from singleton communities and return the best labels and their modularity gain.

    Stops when no node has an improving move, or when the last two sweeps (one in each direction)
    gain less than `min_gain`.
    """
    degrees = graph.groupBy("node").agg(F.sum("weight").alias("degree"))
    labels = degrees.withColumn("community", F.col("node"))
    convergence_metrics = [F.sum("surplus") / all_weight, F.bool_or("wants_to_move")]
    scores, label_history = [], []
    while True:
        sweep_result = materialize_to_parquet(
            _sweep(graph, labels, all_weight, downwards=len(scores) % 2 == 0)
        )
        modularity, can_improve = sweep_result.agg(*convergence_metrics).first()
        scores.append(round(modularity, 9))
        label_history.append(sweep_result.select("node", "community"))
        if not can_improve or (
            len(scores) > 2 and max(scores[-2:]) - max(scores[:-2]) < min_gain
        ):
            return label_history[scores.index(max(scores))], max(scores) - scores[0]
        labels = sweep_result.select(
            "node", "degree", F.col("choice").alias("community")
        )


def _sweep(
    graph: DataFrame, labels: DataFrame, all_weight: int, downwards: bool
) -> DataFrame:
    """Return each node's current `community`, its `surplus` and its next community (`choice`).

    `surplus` is the node's intra-community edge weight minus that expected under the null model.
    """
    candidate_labels = labels.withColumnRenamed("community", "option")
    community_degrees = candidate_labels.groupBy("option").agg(
        F.sum("degree").alias("size")
    )
    memberships = candidate_labels.drop("degree")
    self_loop_weight = F.when(F.col("node") == F.col("neighbour"), F.col("weight"))
    return (
        graph.join(memberships.toDF("neighbour", "option"), "neighbour")
        .unionByName(memberships, allowMissingColumns=True)
        .groupBy("node", "option")
        .agg(total("weight").alias("ties"), total(self_loop_weight).alias("loop"))
        .join(community_degrees, "option")
        .join(labels, "node")
        .groupBy("node", "degree", "community")
        .agg(*_gain_and_best_community(all_weight, downwards))
    )


@built_once
def _gain_and_best_community(all_weight: int, downwards: bool) -> list[Column]:
    """Build aggregates that score a node's candidate communities and pick the best allowed one.

    Each candidate has an edge weight to the node (`ties`) and a total degree (`size`). On equal
    gain, the current community is preferred, then the smaller label.
    """
    degree = F.col("degree")
    candidate = F.col("option")
    community = F.col("community")
    is_current = candidate == community
    is_allowed = candidate <= community if downwards else candidate >= community
    surplus = F.col("ties") - degree * (F.col("size") / all_weight)
    self_loop_surplus = F.col("loop") - degree * (degree / all_weight)
    gain = F.round(
        F.when(is_current, surplus - self_loop_surplus).otherwise(surplus), 9
    )
    best = F.max(
        F.when(
            is_allowed, F.struct(gain, is_current, F.bitwise_not(candidate), candidate)
        )
    )
    return [
        F.max(F.when(is_current, surplus)).alias("surplus"),
        best["option"].alias("choice"),
        (F.max(gain) > F.max(F.when(is_current, gain))).alias("wants_to_move"),
    ]


def _contract_graph(graph: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into one node. Intra-community edges become a self-loop."""
    return materialize_to_parquet(
        graph.join(labels, "node")
        .join(labels.toDF("neighbour", "other"), "neighbour")
        .groupBy("community", "other")
        .sum("weight")
        .toDF("node", "neighbour", "weight")
    )
