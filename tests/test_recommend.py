"""Tests that exhaustive enumeration and pruned search of pairs through a hub return the same top candidates."""

import random

import pytest

from kithnet import schemas
from kithnet.graph.edges import directed_edges
from kithnet.operators.candidates import Candidates, per_arm, per_trial
from kithnet.operators.evaluation import (
    Holdout,
    sweep_weights,
    user_precision_recall,
    variant_precision_recall,
)
from kithnet.operators.recommend import recommend
from kithnet.sources.scratch import materialize
from kithnet.weights import ArmWeights, Weights
from tests.support import assert_same_rows, make_dataframe, rows

pytestmark = pytest.mark.concurrent

ACCOUNTS, JUNCTIONS = 70, 4

# The pruning bounds are loosest when all scores tie or the mutual-friend weight is negative.
TRIAL_WEIGHTS = {
    1: Weights(),
    2: Weights(1, 0, 0, 0),
    3: Weights(-0.5, 0.1, 0.01, 0.3),
    4: Weights(0, 0, 0, 0),
}


@pytest.fixture(scope="module")
def listed_and_searched(spark) -> tuple[Candidates, Candidates]:
    rng = random.Random(6)
    hub_edges = [
        pair
        for v in range(ACCOUNTS)
        for hub in range(JUNCTIONS)
        for pair in [(v, hub), (hub, v)]
    ]
    connections = [
        pair for pair in hub_edges for _ in range(rng.choice([0, 0, 0, 1, 1, 2]))
    ] + [(20, 0)] * 11
    connections += [
        (rng.randrange(ACCOUNTS), rng.randrange(ACCOUNTS)) for _ in range(120)
    ]
    edges_df = materialize(
        directed_edges(make_dataframe(spark, schemas.CONNECTIONS, connections))
    )
    ranks_df = make_dataframe(
        spark, schemas.RANKS, [(v, rng.choice([0.001, 0.002])) for v in range(ACCOUNTS)]
    )
    metrics_df = make_dataframe(
        spark,
        schemas.USER_METRICS,
        [(v, "", "", rng.randrange(9), 0, 0.5) for v in range(5, ACCOUNTS)],
    )
    exhaustive, pruned = (
        Candidates.of(edges_df, ranks_df, metrics_df, junction_degree=threshold)
        for threshold in (ACCOUNTS, 12)
    )
    assert pruned.junctions and not exhaustive.junctions
    return exhaustive, pruned


@pytest.mark.parametrize(
    ("weighting", "weights"), [(per_arm, ArmWeights()), (per_trial, TRIAL_WEIGHTS)]
)
def test_pruned_search_matches_exhaustive_top_candidates(
    listed_and_searched, weighting, weights
):
    exhaustive_df, pruned_df = (
        candidates.best(weighting(weights), k=2) for candidates in listed_and_searched
    )
    assert_same_rows(pruned_df.select(*exhaustive_df.columns), rows(exhaustive_df))


def test_pruned_search_matches_exhaustive_hits_including_ties(
    spark, listed_and_searched
):
    held_out_df = (
        spark.range(400)
        .selectExpr(f"id % {ACCOUNTS} AS src", f"id * 7 % {ACCOUNTS - 1} AS dst")
        .distinct()
    )
    exhaustive_df, pruned_df = (
        sweep_weights(Holdout(candidates, held_out_df), TRIAL_WEIGHTS, k=5)
        for candidates in listed_and_searched
    )
    assert_same_rows(pruned_df, rows(exhaustive_df))


def test_multi_pass_sweep_matches_single_pass(spark, listed_and_searched):
    held_out_df = (
        spark.range(400)
        .selectExpr(f"id % {ACCOUNTS} AS src", f"id * 7 % {ACCOUNTS - 1} AS dst")
        .distinct()
    )
    holdout = Holdout(listed_and_searched[0], held_out_df)
    assert_same_rows(
        sweep_weights(holdout, TRIAL_WEIGHTS, per_pass=3),
        rows(sweep_weights(holdout, TRIAL_WEIGHTS)),
    )


def test_recommend_avoids_enumerating_all_pairs_through_large_hub(spark):
    followers_df = spark.range(1, 20_001)
    edges_df = followers_df.selectExpr(
        "stack(2, id, 0L, 0L, id) AS (src, dst)", "1L AS weight"
    )
    ranks_df = spark.range(20_001).selectExpr("id AS user_id", "0D AS pagerank")
    metrics_df = followers_df.selectExpr(
        "id AS user_id",
        "id AS total_connections",
        "0 AS post_count",
        "0D AS recency_score",
    )
    recommendations_df = recommend(edges_df, ranks_df, metrics_df, limit=1)
    assert_same_rows(
        recommendations_df.groupBy("recommended_user_id").count(),
        [(20_000, 19_999), (19_999, 1)],
    )


def test_ties_can_push_precision_above_one_and_uncovered_users_can_count_as_misses(
    spark,
):
    predictions_df = make_dataframe(
        spark,
        schemas.SERVING_RECOMMENDATIONS,
        [(1, 2, 0.5), (1, 3, 0.5), (1, 4, 0.5), (1, 5, 0.4)],
    )
    ground_truth_df = make_dataframe(
        spark,
        "user_id long, recommended_user_id long",
        [(1, 2), (1, 3), (1, 4), (1, 5), (3, 1)],
    )
    per_user_df = user_precision_recall(predictions_df, ground_truth_df, k=2)
    assert_same_rows(
        variant_precision_recall(per_user_df), [("treatment", 1, 1.5, 0.75)]
    )
    assert_same_rows(
        variant_precision_recall(per_user_df, include_uncovered=True),
        [("treatment", 2, 0.75, 0.375)],
    )
