"""Tests that two-hop paths are counted within the source vertex's partition."""

from collections import Counter

import pytest

from kithnet.graph.paths import PAGE_LENGTH, mutual_counts, mutual_counts_by_target
from kithnet.operators.ranking import top_n
from kithnet.sources.scratch import materialize
from tests.support import assert_same_rows, count_shuffles_after
from tests.test_graph import SMALL_GRAPH, make_directed_edges

# Account 6 has several pages of out-edges.
HIGH_FANOUT_GRAPH = SMALL_GRAPH + [(6, target) for target in range(2 * PAGE_LENGTH + 9)]


def expected_path_counts(connections: list[tuple[int, int]]) -> Counter:
    direct_edges = set(connections)
    two_hop_pairs = ((a, d) for a, b in connections for c, d in connections if b == c)
    return Counter(
        pair
        for pair in two_hop_pairs
        if pair[0] != pair[1] and pair not in direct_edges
    )


def test_pairs_are_counted_and_ranked_without_shuffle(crowded):
    top_pairs_df = top_n(
        mutual_counts(materialize(make_directed_edges(crowded, SMALL_GRAPH))),
        ["src"],
        ["mutual_friends", "dst"],
        2,
    )
    assert count_shuffles_after(top_pairs_df, "Generate inline(arrays_zip") == 0


@pytest.mark.concurrent
def test_mutual_counts_are_complete_when_out_edges_span_multiple_pages(session):
    counts_df = mutual_counts(
        materialize(make_directed_edges(session, HIGH_FANOUT_GRAPH))
    )
    assert_same_rows(
        counts_df,
        [
            (*pair, count)
            for pair, count in expected_path_counts(HIGH_FANOUT_GRAPH).items()
        ],
    )


@pytest.mark.concurrent
def test_mutual_counts_by_target_are_complete_when_in_edges_span_multiple_pages(
    session,
):
    connections = [(dst, src) for src, dst in HIGH_FANOUT_GRAPH]
    target_features_df = session.range(3 * PAGE_LENGTH).selectExpr(
        "id AS dst", "-id AS fact"
    )
    counts_df = mutual_counts_by_target(
        materialize(make_directed_edges(session, connections)), target_features_df
    )
    assert_same_rows(
        counts_df,
        [
            (*pair, count, -pair[1])
            for pair, count in expected_path_counts(connections).items()
        ],
    )
