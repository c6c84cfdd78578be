"""Test graph algorithms against brute-force references on worst-case topologies."""

import random
from collections import defaultdict

import pytest

from bankstrata.operators import graph
from bankstrata.operators.graph import (
    connected_components,
    propagate_scores,
    shortest_hops,
)
from bankstrata.session import small_frame
from tests.support import assert_rows_equal

EDGES_SCHEMA = "source long, target long"


def build_path_edges(nodes) -> list[tuple[int, int]]:
    return list(zip(nodes, nodes[1:]))


def search(edges, origins) -> dict[int, tuple[int, int]]:
    """Return (hops, nearest origin) per reachable node using BFS; ties go to the lowest origin."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    queue = sorted(origins)
    visited = {origin: (0, origin) for origin in queue}
    for node in queue:
        hops, origin = visited[node]
        for target in adjacency[node]:
            if target not in visited:
                visited[target] = (hops + 1, origin)
                queue.append(target)
    return visited


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = (
        build_path_edges(range(2000))
        + [(5000, leaf) for leaf in range(3000, 4000)]
        + [(9, 9), (-1, -1)]
    )
    edges += [
        (rng.randrange(6000, 6600), rng.randrange(6000, 6600)) for _ in range(350)
    ]
    undirected_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    expected = []
    unvisited = {node for node, _ in undirected_edges}
    while unvisited:
        component = search(undirected_edges, [min(unvisited)])
        expected += [
            (node, origin, len(component)) for node, (_, origin) in component.items()
        ]
        unvisited -= set(component)
    assert_rows_equal(
        connected_components(small_frame(spark, edges, EDGES_SCHEMA)), expected
    )


def test_shortest_hops_with_paths_shortcuts_and_cycles(spark):
    edges = (
        build_path_edges(range(600))
        + build_path_edges([0, *range(1000, 1100), 300])
        + build_path_edges([7000, 7001, 2])
    )
    edges += (
        [(599, 450), (3, 0)]
        + build_path_edges([2000, 2001, 2002, 2000, 2003, 5])
        + [(3000, 3001)]
    )
    origins = [0, 7000, 9000]
    actual_df = shortest_hops(
        small_frame(spark, edges, EDGES_SCHEMA),
        small_frame(spark, zip(origins), "node long"),
        2,
    )
    assert_rows_equal(
        actual_df, [(node, *label) for node, label in search(edges, origins).items()]
    )


@pytest.mark.parametrize("plain_steps", [1, 50])
def test_shortest_hops_on_random_graph(spark, plain_steps):
    rng = random.Random(6)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(300)]
    origins = rng.sample(range(150), 12)
    origins_df = small_frame(spark, zip(origins), "node long")
    actual_df = shortest_hops(
        small_frame(spark, edges, EDGES_SCHEMA), origins_df, plain_steps
    )
    assert_rows_equal(
        actual_df, [(node, *label) for node, label in search(edges, origins).items()]
    )


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_shortest_hops_with_bucketed_edges(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(graph, "FEW_EDGES", 0)
    monkeypatch.setattr(graph, "MAX_BROADCAST_KEYS", broadcast_keys)
    edges = (
        [(0, leaf) for leaf in range(10, 12_000)]
        + build_path_edges([1, 10, 2, 3])
        + [(4, 5), (3, 0)]
    )
    origins_df = small_frame(spark, [(0,), (1,)], "node int")
    actual_df = shortest_hops(small_frame(spark, edges, EDGES_SCHEMA), origins_df)
    assert_rows_equal(
        actual_df, [(node, *label) for node, label in search(edges, [0, 1]).items()]
    )


def test_frontier_bucket_filter_is_pushed_down_to_scan(spark, monkeypatch, capsys):
    monkeypatch.setattr(graph, "FEW_EDGES", 0)
    bucketed_edges = graph.EdgesBySource(
        small_frame(spark, build_path_edges(range(5_000)), EDGES_SCHEMA)
    )
    buckets = [
        bucket
        for (bucket,) in spark.range(7, 9).select(graph.node_bucket("id")).collect()
    ]
    pruned_df = bucketed_edges.in_buckets(buckets)
    assert {(7, 8), (8, 9)} <= set(
        map(tuple, pruned_df.collect())
    ) and pruned_df.count() < 10
    pruned_df.explain("formatted")
    assert "PushedFilters: [In(bucket" in capsys.readouterr().out
    assert_rows_equal(bucketed_edges.in_buckets([]), [])


def test_propagate_scores_blends_initial_score_with_weighted_neighbour_mean(spark):
    edges_df = small_frame(
        spark, [(1, 3, 1.0), (2, 3, 3.0), (3, 1, 5.0)], f"{EDGES_SCHEMA}, weight double"
    )
    nodes_df = small_frame(spark, [(1, 4), (2, 0), (3, 2)], "node long, own int")
    # After one iteration the scores are 3, 0 and 1.5.
    expected = [(1, 4, 2 + 1.5 / 2), (2, 0, 0), (3, 2, 1 + 3 / 8)]
    assert_rows_equal(
        propagate_scores(edges_df, nodes_df, steps=2, own_share=0.5), expected
    )


def test_graph_without_edges(spark):
    edges_df = small_frame(spark, [], EDGES_SCHEMA)
    assert_rows_equal(connected_components(edges_df), [])
    assert_rows_equal(
        shortest_hops(edges_df, small_frame(spark, [(1,)], "node long")), [(1, 0, 1)]
    )
