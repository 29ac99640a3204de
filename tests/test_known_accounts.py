"""Test that a few unknown accounts are filtered out of a large recommendations table without shuffling it."""

import pytest

from kithnet.operators import serving
from tests.support import assert_same_rows, get_plan_operators


@pytest.fixture
def pairs_and_profiles(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    pairs = session.range(30_000).selectExpr(
        "id DIV 3 AS user_id", "id % 10000 AS recommended_user_id", "1D AS score"
    )
    name_exprs = "'' AS name", "'' AS username"
    return pairs, session.range(2, 10_000).selectExpr(
        "id AS user_id", *name_exprs, "0D AS pagerank_score"
    )


def test_top_k_is_applied_before_any_shuffle_by_recommended_user(pairs_and_profiles):
    recs = serving.get_served_recommendations(*pairs_and_profiles, limit=1)
    assert not any(
        "SortMergeJoin" in op and "LeftSemi" in op for op in get_plan_operators(recs)
    )
    candidates = {
        user: {(3 * user + offset) % 10_000 for offset in range(3)} - {0, 1}
        for user in range(10_000)
    }
    assert_same_rows(
        recs.select(*serving.PAIR_KEY),
        [(user, min(ids)) for user, ids in candidates.items()],
    )


def test_unknown_users_are_filtered_without_a_shuffle(pairs_and_profiles):
    pairs, profiles = pairs_and_profiles
    filtered = serving.restrict_to_users(pairs.replace(5, None, "user_id"), profiles)
    assert not any(op.startswith("Exchange") for op in get_plan_operators(filtered))
    assert_same_rows(
        filtered.groupBy("user_id").count(),
        [(user, 3) for user in range(2, 10_000) if user != 5],
    )
