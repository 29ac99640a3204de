"""Test that a holdout evaluates any number of weight vectors without materializing or shuffling candidates."""

import pytest

from kithnet import schemas
from kithnet.operators.candidates import per_trial
from kithnet.operators.evaluation import Holdout
from kithnet.weights import Weights
from tests.support import assert_same_rows, make_dataframe, count_shuffles_after
from tests.test_graph import SMALL_GRAPH, make_directed_edges


def test_all_trials_are_ranked_without_shuffling_candidates(spark):
    test_edges = make_dataframe(
        spark, "src long, dst long", [(1, 4), (1, 5), (1, 6), (1, 2)]
    )
    holdout = Holdout.of(
        make_directed_edges(spark, SMALL_GRAPH),
        test_edges,
        make_dataframe(spark, schemas.USER_METRICS, []),
    )
    trials = per_trial({1: Weights(1, 0, 0, 0), 2: Weights(0, 0, 0, 0)})
    assert (
        count_shuffles_after(
            holdout.candidates.best(trials, k=1), "Generate inline(arrays_zip"
        )
        == 0
    )
    assert_same_rows(
        holdout.measure(trials, k=1).select("trial_id", "target_count", "hits"),
        [(1, 4, 1), (2, 4, 2)],
    )


def test_hits_of_all_trials_are_counted_without_a_shuffle(spark):
    test_edges = make_dataframe(spark, "src long, dst long", [(1, 4), (1, 5)])
    holdout = Holdout.of(
        make_directed_edges(spark, SMALL_GRAPH),
        test_edges,
        make_dataframe(spark, schemas.USER_METRICS, []),
    )
    results = holdout.measure(per_trial({1: Weights(), 2: Weights(1, 0, 0, 0)}), k=1)
    assert count_shuffles_after(results, "Generate inline(arrays_zip") == 0


@pytest.mark.concurrent
@pytest.mark.parametrize("strangers", [1, 40])
def test_ties_count_as_hits_and_non_candidate_targets_as_misses(crowded, strangers):
    train_edges = make_directed_edges(
        crowded, [(1, 2), (2, 1), (2, 3), (2, 3), (2, 4), (2, 5), (2, 6)]
    )
    targets = [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 5),
        (1, 6),
        (9, 1),
        *((1, 100 + n) for n in range(strangers)),
    ]
    test_edges = make_dataframe(crowded, "src long, dst long", targets)
    metrics = make_dataframe(crowded, schemas.USER_METRICS, [])
    trials = per_trial({1: Weights(1, 0, 0, 0), 2: Weights(-1, 0, 0, 0)})
    results = (
        Holdout.of(train_edges, test_edges, metrics)
        .measure(trials, k=1)
        .drop("precision_at_k", "recall")
    )
    expected_with_recs = [
        (1, 1, "treatment", 5 + strangers, 1),
        (2, 1, "treatment", 5 + strangers, 2),
    ]
    assert_same_rows(
        results, [*expected_with_recs, (1, 9, None, 1, 0), (2, 9, None, 1, 0)]
    )
