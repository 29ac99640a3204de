"""Test that PageRank converges without redundant computation."""

from itertools import pairwise
from threading import current_thread, main_thread

import numpy as np

from kithnet.graph import pagerank
from kithnet.graph.edges import linked
from kithnet.sources.scratch import Saved
from tests.support import assert_same_rows, get_plan_operators
from tests.test_graph import make_directed_edges


def test_convergence_check_does_not_recompute_previous_iterations(spark, monkeypatch):
    size, union_counts = 30, []
    connections = [
        *pairwise([0, 1, 2, 3, 4, 0]),
        *((follower, 0) for follower in range(6, size)),
        (6, 5),
        (6, 5),
        (7, 7),
    ]
    adjacency = np.zeros((size, size))
    for source, target in connections:
        adjacency[target, source] += 1
    exact = np.linalg.solve(
        np.eye(size)
        - pagerank.DAMPING * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        np.ones(size),
    )

    def spy_saved(df, **aggregates):
        if "highest" in aggregates and current_thread() is main_thread():
            union_counts.append(get_plan_operators(df).count("Union"))
        return Saved(df, **aggregates)

    monkeypatch.setattr(pagerank, "Saved", spy_saved)
    ranks = pagerank.pagerank_converged(make_directed_edges(spark, connections))
    assert_same_rows(ranks, enumerate(exact / exact.sum()), tolerance=1e-3)
    assert set(union_counts) == {1}


def test_sending_values_does_not_reshuffle_edges(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with linked(make_directed_edges(session, list(pairwise(range(9))))) as partitioned:
        values = (
            partitioned.edges.selectExpr("dst AS user_id").groupBy("user_id").count()
        )
        operators = get_plan_operators(partitioned.send(values))
    assert not any(
        op.startswith("Exchange hashpartitioning(src") and "ENSURE" in op
        for op in operators
    )
