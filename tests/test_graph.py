"""Test graph algorithms on topologies chosen to exercise their special cases."""

import random
from itertools import combinations, pairwise
from pathlib import Path

import pytest

from kithnet import schemas
from kithnet.graph import (
    communities,
    components,
    distances,
    pagerank,
    similarity,
    triangles,
)
from kithnet.graph.edges import directed_edges, undirected_edges
from kithnet.sources.scratch import scratch_folder, scratch_scope
from tests import brute_force as plain
from tests.support import assert_same_rows, make_dataframe, rows

pytestmark = pytest.mark.concurrent

# Covers a duplicate edge, a reciprocal edge, a self-loop and a dangling node (no out-edges).
SMALL_GRAPH = [
    (1, 2),
    (1, 2),
    (1, 3),
    (2, 3),
    (2, 4),
    (3, 1),
    (3, 4),
    (3, 5),
    (4, 4),
    (4, 6),
    (5, 6),
]


def make_directed_edges(spark, connections):
    return directed_edges(make_dataframe(spark, schemas.CONNECTIONS, connections))


def make_undirected_edges(spark, connections, keep_self_loops=False):
    return undirected_edges(
        make_dataframe(spark, schemas.CONNECTIONS, connections), keep_self_loops
    )


def circles(count: int, size: int, density: float) -> list[tuple[int, int]]:
    """Generate edges for dense planted communities, plus one edge from each node to a random node."""
    rng, n = random.Random(2), count * size
    pairs = (
        pair
        for start in range(0, n, size)
        for pair in combinations(range(start, start + size), 2)
    )
    return [pair for pair in pairs if rng.random() < density] + [
        (v, rng.randrange(n)) for v in range(n)
    ]


def make_multi_hub_graph() -> list[tuple[int, int]]:
    """Generate a graph where users follow several of twelve hubs and are otherwise sparsely connected."""
    rng = random.Random(4)
    hub_edges = [
        (user, hub)
        for user in range(12, 150)
        for hub in range(12)
        if rng.random() < 0.7 / (1 + hub / 3)
    ]
    return (
        hub_edges
        + [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
        + [(0, 0), (0, 1), (40, 40)]
    )


def test_pagerank_does_not_redistribute_dangling_node_rank(spark):
    expected = [0.04376109, 0.05066020, 0.06104208, 0.12784820, 0.04376109, 0.12436544]
    assert_same_rows(
        pagerank.pagerank(make_directed_edges(spark, SMALL_GRAPH), max_iter=5),
        enumerate(expected, 1),
        tolerance=1e-6,
    )


def test_undirected_pagerank_raises_when_not_converged(spark):
    with pytest.raises(pagerank.ConvergenceError):
        pagerank.pagerank_undirected(
            make_undirected_edges(spark, SMALL_GRAPH, keep_self_loops=True), max_iter=2
        )


def test_jaccard_recommendations_are_exact_when_common_neighbours_are_mostly_hubs(
    spark,
):
    connections = make_multi_hub_graph()
    graph = plain.neighbours(connections, self_loops=True)
    recs = similarity.recommend_jaccard(
        make_undirected_edges(spark, connections, keep_self_loops=True),
        k=2,
        hub_degree=9,
    )
    assert_same_rows(
        recs,
        [
            (user, *entry)
            for user in graph
            for entry in plain.most_similar(graph, user, graph, 2)
        ],
    )


def test_jaccard_recommendations_for_selected_users_are_padded_with_zero_scores(spark):
    recs = similarity.recommend_jaccard(
        make_undirected_edges(spark, SMALL_GRAPH, keep_self_loops=True),
        user_ids=[1, 3],
        hub_degree=3,
    )
    assert_same_rows(
        recs, [(1, 1, 4, 1 / 2), (1, 2, 5, 1 / 3), (1, 3, 6, 0), (3, 1, 6, 1 / 2)]
    )


def test_jaccard_recommendations_stay_within_scopes(spark):
    connections = make_multi_hub_graph()
    graph = plain.neighbours(connections)
    scopes = spark.range(150).selectExpr("id AS user_id", "id % 2 AS scope")
    edges = make_undirected_edges(spark, connections)
    recs = similarity.recommend_jaccard(
        edges, k=3, pad_zeros=False, scopes=scopes, hub_degree=9
    )
    top_matches = {
        user: plain.most_similar(
            graph, user, (v for v in graph if v % 2 == user % 2), 3
        )
        for user in graph
    }
    assert_same_rows(
        recs,
        [
            (user, *entry)
            for user in graph
            for entry in top_matches[user]
            if entry[2] > 0
        ],
    )


def test_jaccard_avoids_all_pairs_comparison_on_large_star_graph(spark):
    star = spark.range(1, 50_001).selectExpr("id AS user_a", "0L AS user_b")
    recs = similarity.recommend_jaccard(undirected_edges(star), k=1)
    assert_same_rows(
        recs.groupBy("recommended_user_id", "jaccard").count(),
        [(1, 1.0, 49_999), (2, 1.0, 1)],
    )


def test_similar_pairs_include_those_that_share_only_hubs(crowded):
    connections = make_multi_hub_graph()
    graph = plain.neighbours(connections)
    pairs = combinations(sorted(v for v in graph if len(graph[v]) >= 5), 2)
    expected = [
        (a, b, len(graph[a] & graph[b]), plain.jaccard(graph, a, b)) for a, b in pairs
    ]
    actual = similarity.similar_pairs(
        make_undirected_edges(crowded, connections), hub_degree=9
    )
    assert_same_rows(actual, [pair for pair in expected if pair[3] >= 0.4])


@pytest.mark.parametrize("partitions", [1, 7])
def test_long_chain_is_one_connected_component(spark, partitions):
    edges = make_undirected_edges(
        spark, [*pairwise(range(300)), *pairwise(range(300, 320))]
    ).repartition(partitions)
    expected = [(user, 0, 300) for user in range(300)] + [
        (user, 300, 20) for user in range(300, 320)
    ]
    assert_same_rows(components.connected_components(edges), expected)


def test_nearest_seed_distances_on_long_chain(spark):
    chain = [*pairwise(range(101)), *pairwise(range(100, -1, -1)), (500, 501)]
    actual = distances.nearest_seed(
        make_directed_edges(spark, chain),
        make_dataframe(spark, "user_id long", [(0,), (100,)]),
    )
    assert_same_rows(
        actual, [(user, *min((user, 0), (100 - user, 100))) for user in range(101)]
    )


def test_louvain_recovers_planted_communities_regardless_of_partitioning(
    spark, crowded
):
    connections = circles(5, 10, density=0.9)
    for session, input_rows in [(spark, connections), (crowded, connections[::-1])]:
        assignments = communities.louvain_communities(
            make_undirected_edges(session, input_rows)
        ).drop("modularity")
        assert_same_rows(
            assignments, [(user, user - user % 10, 10) for user in range(50)]
        )


@pytest.mark.parametrize("limit", [{"max_steps": 1}, {"max_levels": 1}])
def test_louvain_raises_when_not_converged(spark, limit):
    with pytest.raises(pagerank.ConvergenceError):
        communities.louvain_communities(
            make_undirected_edges(spark, circles(5, 10, density=0.9)), **limit
        )


@pytest.mark.parametrize(
    "algorithm", [communities.louvain_communities, similarity.recommend_jaccard]
)
def test_iterative_algorithm_cleans_up_intermediate_tables(spark, algorithm):
    with scratch_scope(spark):
        result = algorithm(make_undirected_edges(spark, SMALL_GRAPH))
        [table] = Path(scratch_folder(spark, "probe").path).parent.iterdir()
        assert (
            all(table.name in file for file in result.inputFiles()) and result.count()
        )


def test_clustering_estimate_from_wedge_sampling(spark):
    connections = circles(2_500, 8, density=0.5)
    graph = plain.neighbours(connections)
    triangle_counts = {
        v: sum(len(graph[v] & graph[w]) for w in graph[v]) / 2 for v in graph
    }
    mean = sum(
        2 * triangle_counts[v] / (len(graph[v]) * (len(graph[v]) - 1))
        for v in graph
        if triangle_counts[v]
    ) / len(graph)
    estimate = triangles.estimate_clustering(
        make_undirected_edges(spark, connections), sample_size=10_000
    )
    [(_, _, count, coefficient)] = rows(estimate)
    assert count != sum(triangle_counts.values()) / 3
    assert count == pytest.approx(
        sum(triangle_counts.values()) / 3, rel=0.1
    ) and coefficient == pytest.approx(mean, abs=0.01)
