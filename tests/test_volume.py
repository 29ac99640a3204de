"""Tests for materialization and shuffle volume in the recommendation pipeline."""

from kithnet import schemas
from kithnet.graph.paths import exclude_connected
from kithnet.operators.evaluation import EdgeSplit, Holdout, evaluate_holdout
from kithnet.operators.recommend import recommend
from kithnet.queries.recommendations import edges_of
from kithnet.sources.dataset import Dataset
from kithnet.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_dataframe,
    get_plan_operators,
    rows,
    count_shuffles_after,
    write_tables,
)
from tests.test_graph import make_directed_edges

NUM_ACCOUNTS = 20

# Each account connects to the next three, so the three after those are its candidates.
RING_EDGES = [
    (user, (user + offset) % NUM_ACCOUNTS)
    for user in range(NUM_ACCOUNTS)
    for offset in (1, 2, 3)
]
CANDIDATES = [
    (user, (user + offset) % NUM_ACCOUNTS, 7 - offset)
    for user in range(NUM_ACCOUNTS)
    for offset in (4, 5, 6)
]
MUTUAL_COUNT_COLUMNS = ["user_id", "recommended_user_id", "mutual_friends"]


def make_ring_inputs(session):
    """Return the ring graph's materialized edges, uniform ranks and empty user metrics."""
    ranks = make_dataframe(
        session,
        schemas.RANKS,
        [(user, 1 / NUM_ACCOUNTS) for user in range(NUM_ACCOUNTS)],
    )
    return (
        materialize(make_directed_edges(session, RING_EDGES)),
        ranks,
        make_dataframe(session, schemas.USER_METRICS, []),
    )


def test_top_recommendations_do_not_materialize_a_row_per_edge(watched, written):
    inputs = make_ring_inputs(watched)
    written.clear()
    assert_same_rows(
        recommend(*inputs, limit=1).select(*MUTUAL_COUNT_COLUMNS), CANDIDATES[::3]
    )
    assert max(table.size for table in written) == NUM_ACCOUNTS


def test_holdout_edges_are_anti_joined_against_graph_once(watched, written):
    edges, _, metrics = make_ring_inputs(watched)
    holdout_edges = exclude_connected(
        make_directed_edges(watched, [(0, 1), (0, 4), (0, 10)]), edges
    )
    evaluation = evaluate_holdout(Holdout.of(edges, holdout_edges, metrics))
    plans = [get_plan_operators(evaluation), *(table.steps for table in written)]
    assert sum("LeftAnti" in op for operators in plans for op in operators) == 1
    assert_same_rows(evaluation, [("control", 1, 0.1, 0.5)])


def test_train_test_split_materializes_each_edge_once(watched, written):
    edges, _, _ = make_ring_inputs(watched)
    written.clear()
    split = EdgeSplit.of(edges)
    train = materialize(split.train)
    test = materialize(split.test)
    assert (
        sum(table.size for table in written)
        == split.train_count + split.test_count
        == len(RING_EDGES)
    )
    assert_same_rows(train.union(test).select("src", "dst"), RING_EDGES)


def test_unlimited_recommendations_exclude_features_from_path_expansion(watched):
    inputs = make_ring_inputs(watched)
    scored = recommend(*inputs)
    generate_op = next(
        op
        for op in get_plan_operators(scored)
        if op.startswith("Generate inline(arrays_zip")
    )
    assert (
        "pagerank" not in generate_op
        and count_shuffles_after(scored, "Generate inline(arrays_zip") == 0
    )
    assert_same_rows(scored.select(*MUTUAL_COUNT_COLUMNS), CANDIDATES)
    assert_same_rows(scored, rows(recommend(*inputs, by_user=True)))


def test_dataset_edges_are_materialized_sorted_with_one_shuffle(
    watched, written, tmp_path
):
    edges = edges_of(
        Dataset(watched, write_tables(tmp_path, {"connections": RING_EDGES[::-1]}))
    )
    assert rows(edges) == [(*edge, 1) for edge in sorted(RING_EDGES)]
    assert (
        sum(op.startswith("Exchange") for table in written for op in table.steps) == 1
    )


def test_adjacency_pages_are_not_reshuffled_for_follower_join(watched):
    operators = get_plan_operators(recommend(*make_ring_inputs(watched), limit=1))
    assert sum(op.startswith("Exchange hashpartitioning(mid") for op in operators) == 1
