"""Tests comparing graph operators with breadth-first search on long paths, star graphs, cycles and random edges."""

import random
from functools import cache

from tests.support.by_hand import group_rows
from tests.support.compare import assert_rows, table
from waybill.operators import graph

EDGE_SCHEMA = "one int, other int"


def shortest_path_lengths(edges):
    """Return the minimum hops from each source node to each reachable node. A node reaches itself only via a cycle."""
    out_edges, path_lengths = group_rows(edges, 0), {}
    for start in list(out_edges):
        distances, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                dst for node in frontier for _, dst in out_edges[node]
            } - distances.keys()
            distances.update(dict.fromkeys(frontier, hops))
        path_lengths[start] = distances
    return path_lengths


def path_edges(nodes):
    return list(zip(nodes, nodes[1:], strict=False))


def random_edges(min_id, num_nodes, max_edges):
    rng = random.Random(min_id)
    return list(
        {
            (min_id + rng.randrange(num_nodes), min_id + rng.randrange(num_nodes))
            for _ in range(max_edges)
        }
    )


def record_strides(monkeypatch):
    strides, original_stride = [], graph._stride
    monkeypatch.setattr(
        graph,
        "_stride",
        lambda *args: strides.append(original_stride(*args)) or strides[-1],
    )
    return strides


def test_climb_returns_root_and_depth(spark):
    edges = [
        *path_edges(range(130)),
        *path_edges([200, 201, 202, 203, 204, 201]),
        (205, 205),
        *dict(random_edges(300, 60, 90)).items(),
    ]
    parents, expected = dict(edges), []
    for node, distances in shortest_path_lengths(edges).items():
        roots = [
            (ancestor, hops)
            for ancestor, hops in distances.items()
            if ancestor not in parents
        ]
        expected.append((node, *(roots[0] if roots else (None, None))))
    assert_rows(graph.climb(table(spark, EDGE_SCHEMA, *edges)), expected)


def test_connected_components(spark):
    star_edges = [(250, node) for node in range(200, 251)]
    edges = [
        *path_edges(random.Random(1).sample(range(100), 100)),
        *star_edges,
        *random_edges(300, 90, 60),
    ]
    undirected_edges = [
        edge for src, dst in edges if src != dst for edge in ((src, dst), (dst, src))
    ]
    expected = [
        (node, min(component))
        for node, component in shortest_path_lengths(undirected_edges).items()
    ]
    assert_rows(graph.connected_components(table(spark, EDGE_SCHEMA, *edges)), expected)


def test_dependency_depths_and_reachability(spark, monkeypatch):
    dense_dag = [(src, dst) for src, dst in random_edges(100, 24, 400) if src > dst]
    edges = [
        *path_edges(range(70)),
        *dense_dag,
        *random_edges(200, 40, 45),
        (69, 123),
        (300, 0),
        (300, 301),
        (301, 301),
    ]
    dependencies = group_rows(edges, 0)
    path_lengths = shortest_path_lengths(edges)

    @cache
    def get_depth(node):
        return max((1 + get_depth(dst) for _, dst in dependencies[node]), default=0)

    cycle_nodes = {node for node, targets in path_lengths.items() if node in targets}
    depths = [
        (node, None if cycle_nodes & targets.keys() else get_depth(node))
        for node, targets in path_lengths.items()
    ]
    assert_rows(graph.dependency_depths(table(spark, EDGE_SCHEMA, *edges)), depths)
    pairs = [
        (node, *entry)
        for node, targets in path_lengths.items()
        for entry in targets.items()
        if entry[0] != node
    ]
    strides = record_strides(monkeypatch)
    assert_rows(graph.reachable(table(spark, EDGE_SCHEMA, *edges)), pairs)
    assert strides == [1, 2, 4, 8, 16, 32, 64]


def test_transitive_closure_avoids_path_doubling_on_high_fanout(spark, monkeypatch):
    edges = [
        (src, dst)
        for src in range(100)
        for dst in range(100)
        if dst // 20 == src // 20 + 1
    ]
    pairs = [
        (node, *entry)
        for node, targets in shortest_path_lengths(edges).items()
        for entry in targets.items()
    ]
    strides = record_strides(monkeypatch)
    assert_rows(graph.reachable(table(spark, EDGE_SCHEMA, *edges)), pairs)
    assert strides[:2] == [1, 1]


def test_empty_graph_returns_no_rows(spark):
    for operator in (
        graph.climb,
        graph.connected_components,
        graph.dependency_depths,
        graph.reachable,
    ):
        assert_rows(operator(table(spark, EDGE_SCHEMA)), [])
