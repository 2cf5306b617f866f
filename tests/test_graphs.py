"""Tests that compare graph algorithms with in-memory reference implementations."""

from collections import deque

import numpy as np
import pytest

from footfall.operators import graphs
from footfall.operators.graphs import (
    connected_components,
    compute_shortest_distances,
    page_rank,
)
from footfall.plans import navigation
from tests.compare import assert_rows_equal, to_sorted_rows, run_sql


def load_page_graph(data_dir):
    pages = [
        row[0]
        for row in to_sorted_rows(run_sql(navigation.EXITS_AND_DWELL_SQL, data_dir))
    ]
    return pages, [
        row[:3]
        for row in to_sorted_rows(run_sql(navigation.TRANSITIONS_SQL, data_dir))
        if row[0] != row[1]
    ]


def make_graph_dfs(spark, nodes, edges):
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    return nodes_df, spark.createDataFrame(
        edges, "src string, dst string, weight bigint"
    )


def assert_ranks(result_df, nodes, edges):
    """Assert that PageRank scores match the stationary distribution, solved directly as a linear system."""
    node_index = {node: index for index, node in enumerate(nodes)}
    transition_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        transition_matrix[node_index[src], node_index[dst]] = weight
    transition_matrix[transition_matrix.sum(axis=1) == 0] = 1
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    scores = dict(to_sorted_rows(result_df))
    assert scores == pytest.approx(dict(zip(nodes, exact)), rel=1e-3, abs=0)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def bfs_distances(nodes, edges, start):
    distances, queue = {start: 0}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour in [
            dst for src, dst, _ in edges if src == node and dst not in distances
        ]:
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return [(node, distances.get(node)) for node in nodes]


def test_page_importance(spark, small_dir):
    assert_ranks(
        navigation.page_importance(spark, small_dir), *load_page_graph(small_dir)
    )


def test_page_importance_with_hubs_split(spark, awkward_dir, as_if_huge):
    assert_ranks(
        navigation.page_importance(spark, awkward_dir), *load_page_graph(awkward_dir)
    )


def test_page_rank_converges_with_rank_sinks_and_dangling_nodes(spark):
    nodes = list("abcdef")
    edges = [("a", "b", 1), ("b", "a", 1), ("c", "a", 5), ("c", "d", 1), ("e", "c", 2)]
    assert_ranks(page_rank(*make_graph_dfs(spark, nodes, edges)), nodes, edges)


def test_click_distance(spark, small_dir):
    assert_rows_equal(
        navigation.page_click_distance(spark, small_dir),
        bfs_distances(*load_page_graph(small_dir), "/index"),
    )


def test_shortest_distances_follow_directed_edges_without_depth_limit(
    spark, as_if_huge
):
    nodes = [str(n) for n in range(50)]
    edges = [(str(n), str(n + 1), 1) for n in range(22)] + [
        ("3", str(n), 1) for n in range(25, 49)
    ]
    assert_rows_equal(
        compute_shortest_distances(*make_graph_dfs(spark, nodes, edges), "2"),
        bfs_distances(nodes, edges, "2"),
    )


def test_long_chain_with_back_edges_and_shortcut_converges_in_under_40_steps(
    spark, monkeypatch
):
    nodes = [str(n) for n in range(2000)]
    calls = []
    original_nearest = graphs._nearest
    edges = [
        (str(n), str(dst), 1) for n in range(1999) for dst in (n + 1, max(n - 1, 0), 0)
    ] + [("700", "1500", 1)]
    monkeypatch.setattr(
        graphs, "_nearest", lambda df: calls.append(1) or original_nearest(df)
    )
    assert_rows_equal(
        compute_shortest_distances(*make_graph_dfs(spark, nodes, edges), "0"),
        bfs_distances(nodes, edges, "0"),
    )
    assert len(calls) < 40


def test_all_nodes_are_unreachable_when_start_node_is_missing(spark):
    assert_rows_equal(
        compute_shortest_distances(
            *make_graph_dfs(spark, "ab", [("a", "b", 1)]), "/index"
        ),
        [("a", None), ("b", None)],
    )


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [(f"c{n:04d}", f"c{n + 1:04d}", 1) for n in range(999)]
    star = [("s999", f"s{n:03d}", 1) for n in range(300)]
    _, edges_df = make_graph_dfs(
        spark, [], [*chain, *star, ("y", "x", 1), ("x", "y", 1), ("alone", "alone", 1)]
    )
    expected = [(f"c{n:04d}", "c0000", 1000) for n in range(1000)] + [
        ("x", "x", 2),
        ("y", "x", 2),
    ]
    expected += [(f"s{n:03d}", "s000", 301) for n in (*range(300), 999)]
    assert_rows_equal(connected_components(edges_df), expected)
