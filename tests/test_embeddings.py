"""Test that account embeddings are iterated neighbourhood means, propagated in a compact integer encoding."""

import numpy as np

from kithnet.functions.hashing import SEED
from kithnet.graph.edges import PartitionedEdges
from kithnet.models.embeddings import embed_accounts
from tests import brute_force as plain
from tests.support import rows
from tests.test_graph import SMALL_GRAPH, make_undirected_edges


def test_vectors_are_sent_as_integers_and_retain_precision(crowded, monkeypatch):
    connections = SMALL_GRAPH + [(1, leaf) for leaf in range(7, 70)]
    sent_dtypes = []
    original_send = PartitionedEdges.send
    monkeypatch.setattr(
        PartitionedEdges,
        "send",
        lambda edges, values: sent_dtypes.append(values.dtypes)
        or original_send(edges, values),
    )
    actual = rows(
        embed_accounts(
            make_undirected_edges(crowded, connections), dimensions=8, steps=3
        )
    )
    assert [
        ("user_id", "bigint"),
        ("high", "array<int>"),
        ("low", "array<smallint>"),
    ] in sent_dtypes

    init_exprs = (f"xxhash64('{SEED}:x{axis}', id) / pow(2, 63)" for axis in range(8))
    vectors, graph = np.array(
        rows(crowded.range(70).selectExpr(*init_exprs))
    ), plain.neighbours(connections)
    for _ in range(3):
        vectors = {
            user: np.mean([vectors[v] for v in (user, *graph[user])], axis=0)
            for user in graph
        }
    assert {user: degree for user, degree, _ in actual} == {
        user: len(graph[user]) for user in graph
    }
    for user, _, embedding in actual:
        np.testing.assert_allclose(
            embedding, vectors[user] / np.linalg.norm(vectors[user]), rtol=0, atol=1e-12
        )
