"""Tests for graph algorithms, using dense linear algebra and graphs of known structure."""

from collections import Counter
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from spokehouse.network.communities import communities
from spokehouse.network.flow_rank import flow_rank
from spokehouse.network.identity import identity_groups
from spokehouse.queries import network
from spokehouse.queries.trips import TRIPS_SQL
from spokehouse.runtime import session_settings
from tests.builders import make_trip, make_trips_df
from tests.comparison import assert_rows, sql_rows


def read_routes(data_dir):
    sql = f"SELECT start_station_name, end_station_name FROM {TRIPS_SQL}"
    return [route for route in sql_rows(data_dir, sql) if None not in route]


def create_trips_from_routes(spark, routes):
    return make_trips_df(
        spark, [make_trip(start_station_name=a, end_station_name=b) for a, b in routes]
    )


def assert_is_page_rank(result_df, routes):
    names = sorted({name for route in routes for name in route})
    index = {name: position for position, name in enumerate(names)}
    adjacency = np.zeros((len(names), len(names)))
    for start, end in routes:
        adjacency[index[start], index[end]] += 1
    weights = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(names)) - damped_transitions.T,
        np.full(len(names), 0.15 / len(names)),
    )

    rows = sorted(result_df.collect())
    assert [row.score for row in rows] == pytest.approx(expected.tolist(), rel=0.001)
    assert sum(row.score for row in rows) == pytest.approx(1, abs=1e-9)
    counts = [(row.station_name, row.trips_out, row.trips_in) for row in rows]
    assert counts == list(
        zip(names, adjacency.sum(axis=1), adjacency.sum(axis=0), strict=True)
    )


def validate_and_compute_modularity(rows, routes):
    """Validate community labels and station degrees, then return the modularity."""
    edges = [(start, end) for start, end in routes if start != end]
    degrees = Counter(name for edge in edges for name in edge)
    assert {row.station_name: row.linked_trips for row in rows} == degrees
    labels = {row.station_name: row.community for row in rows}
    assert all(
        label <= name and labels[label] == label for name, label in labels.items()
    )
    volumes = Counter(labels[name] for name in degrees.elements())
    internal_edge_count = sum(labels[start] == labels[end] for start, end in edges)
    return internal_edge_count / len(edges) - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def test_flow_rank_matches_pagerank_on_sample_dataset(spark, data_dir):
    assert_is_page_rank(
        network.station_flow_rank(spark, data_dir), read_routes(data_dir)
    )


def test_flow_rank_handles_dangling_nodes_cycles_and_disconnected_components(spark):
    routes = ["ab", "ab", "ac", "bd", "ee", "fg", "gf", "hf", "hf", "ha"]
    assert_is_page_rank(
        flow_rank(create_trips_from_routes(spark, [*routes, ("z", None), ("", "z")])),
        routes,
    )


def test_communities_have_high_modularity_on_sample_dataset(spark, data_dir):
    rows = network.station_communities(spark, data_dir).collect()
    assert validate_and_compute_modularity(rows, read_routes(data_dir)) >= 0.6


def test_communities_separate_cliques_and_disconnected_components(spark):
    routes = [*combinations("abcde", 2), *combinations("vwxyz", 2), "av", "mn", "qq"]
    result_df = communities(create_trips_from_routes(spark, routes)).select(
        "station_name", "community"
    )
    assert_rows(
        result_df,
        [(name, group[0]) for group in ("abcde", "vwxyz", "mn") for name in group],
    )


def make_clique_edges(num_cliques, clique_size):
    pairs = product(range(num_cliques), combinations(range(clique_size), 2))
    return [((group, a), (group, b)) for group, (a, b) in pairs]


EQUAL_WEIGHT_GRAPHS = {
    "cliques_of_30": make_clique_edges(4, 30),
    "cliques_of_200": make_clique_edges(3, 200),
    "ring_of_cliques": make_clique_edges(8, 5)
    + [((group, 0), ((group + 1) % 8, 1)) for group in range(8)],
    "grid": [
        ((x, y), (x + d, y + 1 - d)) for x, y, d in product(range(9), range(9), (0, 1))
    ],
    "joined_stars": [
        ((hub, 0), (hub, leaf)) for hub in range(3) for leaf in range(1, 60)
    ]
    + [((0, 0), (1, 0)), ((1, 0), (2, 0))],
}


@pytest.mark.parametrize("graph", EQUAL_WEIGHT_GRAPHS)
def test_community_detection_does_not_stall_on_equal_weights(spark, graph):
    routes = [(str(start), str(end)) for start, end in EQUAL_WEIGHT_GRAPHS[graph]]
    assert (
        validate_and_compute_modularity(
            communities(create_trips_from_routes(spark, routes)).collect(), routes
        )
        >= 0.5
    )


def test_path_graph_communities_have_high_modularity_and_are_partition_invariant(spark):
    path_edges = pairwise(f"s{i:02d}" for i in range(40))
    routes = [edge for weight, edge in enumerate(path_edges, 10) for _ in range(weight)]
    trips_df = create_trips_from_routes(spark, routes)
    rows = communities(trips_df).collect()
    assert validate_and_compute_modularity(rows, routes) >= 0.6
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_rows(communities(trips_df.repartition(5)), rows)


def test_identity_groups_resolve_long_chain_of_shared_ids(spark):
    chained_trips = [
        make_trip(
            start_station_name=f"n{i:03d}",
            start_station_id=f"i{i}",
            end_station_name=f"n{i + 1:03d}",
            end_station_id=f"i{i}",
        )
        for i in range(200)
    ]
    name_id_collision_trip = make_trip(end_station_name="i5")
    assert_rows(
        identity_groups(make_trips_df(spark, [*chained_trips, name_id_collision_trip])),
        [(f"n{i:03d}", "n000", 201, 200, 200) for i in range(201)]
        + [("i5", "i5", 1, 0, 0)],
    )


@pytest.mark.parametrize(
    "query", [network.station_flow_rank, network.station_communities]
)
def test_empty_input_returns_no_stations(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
