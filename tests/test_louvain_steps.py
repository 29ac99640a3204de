"""Tests for shuffle behavior in a single Louvain iteration."""

import re
from itertools import takewhile
from threading import current_thread, main_thread

import pytest

from kithnet.graph import communities
from kithnet.sources.scratch import Saved
from tests.support import assert_same_rows, get_plan_operators, rows
from tests.test_graph import make_undirected_edges


def test_selecting_best_move_does_not_reshuffle_candidates(crowded, monkeypatch):
    plans = []

    def capture_plan_and_save(df, **aggregates):
        if "gain" in aggregates and current_thread() is main_thread():
            plans.append(get_plan_operators(df))
        return Saved(df, **aggregates)

    monkeypatch.setattr(communities, "Saved", capture_plan_and_save)
    communities.louvain_communities(make_undirected_edges(crowded, [(1, 2), (3, 4)]))
    candidate_shuffle_pattern = re.compile(r"Exchange hashpartitioning\(.*strength")
    assert plans and not any(
        candidate_shuffle_pattern.match(op) for plan in plans for op in plan
    )


def test_first_iteration_does_not_shuffle_edges(watched, written):
    communities.louvain_communities(
        make_undirected_edges(watched, [(user, user + 1) for user in range(0, 20, 2)])
    )
    operators = next(table.steps for table in written if "gain" in table.columns)
    operators_after_edge_scan = takewhile(
        lambda op: "InMemoryTableScan" not in op, operators
    )
    assert not any(op.startswith("Exchange") for op in operators_after_edge_scan)


@pytest.mark.concurrent
def test_splitting_hub_across_tasks_preserves_communities(spark, crowded):
    connections = [
        *((0, leaf) for leaf in range(1, 31)),
        (30, 40),
        (40, 41),
        (41, 42),
        (42, 40),
    ]
    unsplit_df, split_df = (
        communities.louvain_communities(make_undirected_edges(session, connections))
        for session in (spark, crowded)
    )
    assert_same_rows(split_df, rows(unsplit_df))
