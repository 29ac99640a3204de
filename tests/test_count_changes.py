"""Test how mutual connection counts change when edges are added."""

import pytest

from kithnet.graph.paths import mutual_count_changes
from kithnet.sources.scratch import materialize
from tests.support import assert_same_rows, count_shuffles_after
from tests.test_graph import SMALL_GRAPH, make_directed_edges
from tests.test_paths import HIGH_FANOUT_GRAPH, expected_path_counts

ADDED_EDGES = [(1, 2), (1, 4), (2, 2), (5, 3), (3, 900), (900, 6), (6, 901), (902, 1)]


def compute_count_changes(spark, connections):
    return mutual_count_changes(
        *(
            materialize(make_directed_edges(spark, rows))
            for rows in (connections, ADDED_EDGES)
        )
    )


def test_old_and_new_paths_are_counted_in_one_pass(spark):
    assert (
        count_shuffles_after(
            compute_count_changes(spark, SMALL_GRAPH), "Generate inline(arrays_zip"
        )
        == 0
    )


@pytest.mark.concurrent
def test_count_changes_are_exact_for_high_and_low_fanout_neighbours(spark):
    old = expected_path_counts(HIGH_FANOUT_GRAPH)
    new = expected_path_counts(HIGH_FANOUT_GRAPH + ADDED_EDGES)
    expected = [
        (*pair, old[pair], new[pair]) for pair in old | new if old[pair] != new[pair]
    ]
    assert_same_rows(
        compute_count_changes(spark, HIGH_FANOUT_GRAPH).drop("change_type"), expected
    )
