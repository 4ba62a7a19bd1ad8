"""Tests for the graph operators against brute-force references, including graphs that span multiple shards."""

import random

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, to_tuples
from timepoint.operators import graphs
from timepoint.operators.graphs import (
    MAX_EDGES_PER_SHARD,
    connected_components,
    earliest_paths,
    shortest_paths,
)

EDGE_SCHEMA = (
    "graph string, origin bigint, target bigint, duration bigint, leaves_at bigint"
)


def find_components_reference(edges: list[tuple]) -> set[frozenset]:
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = components - overlapping | {frozenset(edge).union(*overlapping)}
    return components


def group_nodes_by_root(nodes_and_roots) -> set[frozenset]:
    nodes_by_root = {}
    for node, root in nodes_and_roots:
        nodes_by_root.setdefault(root, []).append(node)
    return set(map(frozenset, nodes_by_root.values()))


def test_long_chain_spanning_shards_is_one_component(spark):
    edges = [(n, n + 1) for n in range(600)] + [(1000, 1000), (2000, 2001)]
    result = to_tuples(
        connected_components(
            spark.createDataFrame(edges, "origin long, target long"),
            [],
            shard_edges=150,
        )
    )
    assert len(result) == 604
    assert group_nodes_by_root(result) == find_components_reference(edges)


@pytest.mark.parametrize("shard_edges", [40, MAX_EDGES_PER_SHARD])
def test_shared_node_ids_do_not_connect_different_graphs(spark, shard_edges):
    rng = random.Random(3)
    edges = [
        (graph, f"n{rng.randrange(150)}", f"n{rng.randrange(150)}")
        for graph in "a" * 120 + "b" * 30
    ]
    edges_df = spark.createDataFrame(
        edges, "graph string, origin string, target string"
    )
    result = to_tuples(
        connected_components(edges_df, ["graph"], shard_edges=shard_edges)
    )
    assert group_nodes_by_root(
        (graph + node, graph + root) for graph, node, root in result
    ) == find_components_reference(
        [(graph + origin, graph + target) for graph, origin, target in edges]
    )


def find_shortest_paths_reference(edges: list[tuple], graph_ids: str) -> list[tuple]:
    best = {(graph, 0): (0, 0) for graph in graph_ids}
    for _ in edges:
        for graph, origin, target, duration, departure_time in edges:
            if (graph, origin) in best and (
                departure_time is None or departure_time >= best[graph, origin][0]
            ):
                cost, hops = best[graph, origin]
                candidate = (
                    (cost if departure_time is None else departure_time) + duration,
                    hops + 1,
                )
                best[graph, target] = min(
                    candidate, best.get((graph, target), candidate)
                )
    return [(*node, *label) for node, label in best.items()]


@pytest.fixture
def starts(spark):
    return spark.createDataFrame(
        [(graph, 0, 0) for graph in "abc"], "graph string, node bigint, cost int"
    )


@pytest.mark.parametrize("shard_edges", [30, MAX_EDGES_PER_SHARD])
def test_shortest_paths_minimises_cost_then_hops(spark, starts, shard_edges):
    rng = random.Random(4)
    edges = [
        (g, rng.randrange(20), rng.randrange(20), rng.randrange(4), None)
        for g in "a" * 70 + "b" * 25
    ]
    result_df = shortest_paths(
        spark.createDataFrame(edges, EDGE_SCHEMA),
        starts,
        ["graph"],
        shard_edges=shard_edges,
    )
    assert_same_rows(to_tuples(result_df), find_shortest_paths_reference(edges, "abc"))


def test_shortest_paths_respects_departure_times(spark, starts):
    rng = random.Random(6)
    edges = [
        (
            "a",
            rng.randrange(25),
            rng.randrange(25),
            rng.randrange(9),
            rng.randrange(100),
        )
        for _ in range(200)
    ]
    edges_df = spark.createDataFrame(edges, EDGE_SCHEMA)
    result_df = shortest_paths(
        edges_df, starts, ["graph"], col("leaves_at") / 100, shard_edges=60
    )
    expected = [row[:3] for row in find_shortest_paths_reference(edges, "abc")]
    assert len(expected) > 15
    assert_same_rows(to_tuples(result_df.drop("hops")), expected)


def test_skewed_departures_are_sharded_by_count_and_each_shard_is_solved_once(
    spark, starts, monkeypatch
):
    rng = random.Random(7)
    shard_sizes = []
    local_paths = graphs._local_paths
    departure_times = [
        *rng.choices(range(40, 70), k=170),
        *rng.choices(range(1000), k=30),
    ]
    edges = [
        (rng.choice("aaab"), rng.randrange(12), rng.randrange(25), rng.randrange(3), t)
        for t in departure_times
    ]
    monkeypatch.setattr(
        graphs,
        "_local_paths",
        lambda *args: shard_sizes.append(args[1].count()) or local_paths(*args),
    )
    result_df = earliest_paths(
        spark.createDataFrame(edges, EDGE_SCHEMA), starts, ["graph"], shard_edges=50
    )
    assert_same_rows(
        to_tuples(result_df),
        [row[:3] for row in find_shortest_paths_reference(edges, "abc")],
    )
    assert (
        sum(shard_sizes) == len(edges)
        and len(shard_sizes) >= 3
        and max(shard_sizes) <= 2 * 60
    )
