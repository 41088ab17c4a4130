"""Entity resolution for stations that appear under multiple names and ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.measures import total
from spokehouse.operators.flows import station_visits
from spokehouse.runtime import materialize_to_parquet, union_all


def identity_groups(trips: DataFrame) -> DataFrame:
    """Group station names transitively linked by shared ids, labelled with the minimum name.

    Each name is linked only to the minimum name for each of its ids. This yields the same
    components as linking all pairs, but needs only one edge per name and id.
    """
    name_id_pairs = materialize_to_parquet(
        station_visits(trips)
        .groupBy("station_name", "station_id")
        .agg(F.count_if("is_start").alias("starts"))
    )
    names_with_id = name_id_pairs.filter(F.col("station_id").isNotNull())
    canonical_names = names_with_id.groupBy("station_id").agg(
        F.min("station_name").alias("owner")
    )
    edges = names_with_id.join(canonical_names, "station_id").select(
        "station_name", "owner"
    )
    components = connected_components(edges).withColumnRenamed("node", "station_name")

    id_counts = canonical_names.select(
        F.col("owner").alias("station_name"), F.lit(1).alias("ids")
    )
    names = (
        union_all([name_id_pairs, id_counts])
        .groupBy("station_name")
        .agg(total("starts").alias("starts"), total("ids").alias("ids"))
        .join(components, "station_name", "left")
        .withColumn("component", F.coalesce("component", "station_name"))
    )
    groups = names.groupBy("component").agg(
        F.min("station_name").alias("group_name"),
        F.count("*").alias("group_names"),
        F.sum("ids").alias("group_ids"),
        F.sum("starts").alias("group_trip_starts"),
    )
    return (
        names.select("station_name", "component")
        .join(groups, "component")
        .drop("component")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to each non-isolated `node` in a two-column edge list.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours, until no edges remain. Each iteration
    shrinks the graph by a constant factor, so a chain of n nodes takes O(log n) iterations, not n.
    """
    pairs = edges.toDF("node", "neighbour")
    graph = _to_simple_graph(pairs.union(pairs.select("neighbour", "node")))
    contractions = []
    while not graph.isEmpty():
        candidates = [
            F.struct(
                F.xxhash64(F.lit(len(contractions)), endpoint).alias("hash"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in graph.columns
        ]
        leader = F.min(F.least(*candidates))["name"].alias("leader")
        leaders = materialize_to_parquet(graph.groupBy("node").agg(leader))
        contractions.append(leaders)
        relabelled = graph.join(leaders, "node").join(
            leaders.toDF("neighbour", "other"), "neighbour"
        )
        graph = _to_simple_graph(relabelled.select("leader", "other"))

    labels = graph.toDF("node", "component")
    for leaders in reversed(contractions):
        propagated = leaders.join(labels.toDF("leader", "later"), "leader", "left")
        labels = propagated.select(
            "node", F.coalesce("later", "leader").alias("component")
        )
    return labels


def _to_simple_graph(edges: DataFrame) -> DataFrame:
    pairs = edges.toDF("node", "neighbour")
    return materialize_to_parquet(
        pairs.filter(F.col("node") != F.col("neighbour")).distinct()
    )
