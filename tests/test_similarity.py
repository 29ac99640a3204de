"""Tests that Jaccard pairs are counted and pruned within each user's partition and match brute-force results."""

import pytest

from kithnet.graph.similarity import recommend_jaccard
from kithnet.operators.skew import ROWS_PER_TASK_SETTING
from tests import brute_force as plain
from tests.support import assert_same_rows
from tests.test_graph import (
    SMALL_GRAPH,
    circles,
    make_multi_hub_graph,
    make_undirected_edges,
)

# Null IDs, duplicate edges, an isolated self-loop, a leaf attached to a self-loop vertex, and min/max 64-bit IDs.
EDGE_CASE_CONNECTIONS = [
    (None, 1),
    (1, None),
    (None, None),
    (900, 900),
    (901, 901),
    (901, 902),
    (902, 901),
]
EDGE_CASE_CONNECTIONS += [(-(2**63), 0), (2**63 - 1, 40)]


def expected_top_k_similar(connections: list[tuple], k: int) -> list[tuple]:
    graph = plain.neighbours(
        [pair for pair in connections if None not in pair], self_loops=True
    )
    return [
        (user, *entry)
        for user in graph
        for entry in plain.most_similar(graph, user, graph, k)
        if entry[2] > 0
    ]


def test_pairs_are_pruned_before_shuffle(watched, written):
    watched.conf.unset(ROWS_PER_TASK_SETTING)
    connections = circles(4, 12, density=0.4)
    recommendations_df = recommend_jaccard(
        make_undirected_edges(watched, connections, keep_self_loops=True),
        k=2,
        pad_zeros=False,
    )
    assert_same_rows(recommendations_df, expected_top_k_similar(connections, 2))
    [operators] = [
        table.steps
        for table in written
        if any("posexplode" in op for op in table.steps)
    ]
    explode_index = next(
        index for index, op in enumerate(operators) if "posexplode" in op
    )
    downstream_operators = [
        op
        for op in reversed(operators[:explode_index])
        if op.startswith(("Exchange", "Window"))
    ]
    assert downstream_operators[0].startswith("Window")


def test_hub_follower_search_uses_only_edges_of_pending_users(watched, written):
    watched.conf.unset(ROWS_PER_TASK_SETTING)
    # Follower 1020 is already connected to the hub's first followers, so its search scans further than the others.
    follower_edges = [(follower, 1000) for follower in range(1001, 1021)] + [
        (1020, follower) for follower in range(1001, 1007)
    ]
    follower_edges += [(follower, follower + 1000) for follower in range(1007, 1020)]
    connections = (
        circles(8, 10, density=0.6)
        + follower_edges
        + follower_edges
        + EDGE_CASE_CONNECTIONS
    )
    recommendations_df = recommend_jaccard(
        make_undirected_edges(watched, connections, True),
        k=1,
        pad_zeros=False,
        hub_degree=18,
    )
    assert_same_rows(recommendations_df, expected_top_k_similar(connections, 1))
    all_edges_size, *pending_edge_sizes = (
        table.size for table in written if table.columns == ["src", "dst"]
    )
    assert (
        len(pending_edge_sizes) == 2
        and all_edges_size / 5 > pending_edge_sizes[0] > pending_edge_sizes[1]
    )


@pytest.mark.concurrent
@pytest.mark.parametrize("rows_per_task", [60, 2_000_000])
def test_edge_cases_match_brute_force_regardless_of_rows_per_task(spark, rows_per_task):
    session = spark.newSession()
    connections = (
        make_multi_hub_graph()
        + circles(5, 8, density=0.3)
        + SMALL_GRAPH
        + EDGE_CASE_CONNECTIONS
    )
    session.conf.set(ROWS_PER_TASK_SETTING, str(rows_per_task))
    edges_df = make_undirected_edges(session, connections, keep_self_loops=True)
    assert_same_rows(
        recommend_jaccard(edges_df, k=3, pad_zeros=False, hub_degree=12),
        expected_top_k_similar(connections, 3),
    )


@pytest.mark.concurrent
def test_graph_without_edges_returns_no_recommendations(spark):
    assert_same_rows(recommend_jaccard(make_undirected_edges(spark, [(None, 1)])), [])
