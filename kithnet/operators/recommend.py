"""Friend-of-friend recommendations: scoring, cold-start fallback and explanations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from kithnet.functions.experiment import choose_by_arm, variant_of
from kithnet.functions.scores import ranking_score
from kithnet.graph.paths import (
    PAIR_COLUMNS,
    paths_between,
    sources_with_candidates,
    drop_self_loops,
)
from kithnet.operators.candidates import Candidates, all_candidates, per_arm
from kithnet.operators.ranking import top_n_unseen
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import materialize
from kithnet.weights import ArmWeights, Weights


def assign_variant(df: DataFrame, id_column: str = "user_id") -> DataFrame:
    """Add `experiment_variant`: even ids are in control, all others in treatment."""
    return df.withColumn("experiment_variant", variant_of(id_column))


def score_candidates(features: DataFrame, weights: ArmWeights | Weights) -> DataFrame:
    """Score each candidate with the weights of the user's experiment arm. A single vector applies to both arms."""
    arm_weights = ArmWeights.of(weights)
    score = choose_by_arm(
        "user_id",
        ranking_score(arm_weights.control),
        ranking_score(arm_weights.treatment),
    )
    return features.select(
        "user_id",
        "recommended_user_id",
        "mutual_friends",
        "pagerank",
        variant_of(),
        score.alias("recommendation_score"),
    )


def recommend(
    edges: DataFrame,
    ranks: DataFrame,
    metrics: DataFrame,
    weights: ArmWeights | Weights = ArmWeights(),
    limit: int | None = None,
    by_user: bool = False,
) -> DataFrame:
    """Return all scored friend-of-friend recommendations, or the top `limit` per user with `list_position`.

    Without a limit, `by_user` controls the output partitioning, as in `all_candidates`.
    """
    edges = materialize(edges)
    if limit is None:
        return score_candidates(all_candidates(edges, ranks, metrics, by_user), weights)
    top_candidates = Candidates.of(edges, ranks, metrics).best(per_arm(weights), limit)
    return top_candidates.select(
        col("src").alias("user_id"),
        col("dst").alias("recommended_user_id"),
        "mutual_friends",
        "pagerank",
        variant_of("src"),
        col("score").alias("recommendation_score"),
        "list_position",
    )


def cold_start(
    users: DataFrame, edges: DataFrame, profiles: DataFrame, k: int = 10
) -> DataFrame:
    """Recommend the top k accounts by PageRank to users with no friend-of-friend candidates.

    Each user's own account and existing connections are excluded.
    """
    cold_users = materialize(
        users.select("user_id").join(
            sources_with_candidates(edges), "user_id", "left_anti"
        )
    )
    friends = drop_self_loops(edges).selectExpr(
        "src AS user_id", "dst AS recommended_user_id"
    )
    excluded = skew_safe_lookup(friends, cold_users, "user_id", "left_semi").union(
        cold_users.select("user_id", "user_id")
    )
    candidates = profiles.selectExpr("user_id AS recommended_user_id", "pagerank_score")
    sort_order = [desc("pagerank_score"), "recommended_user_id"]
    return top_n_unseen(
        cold_users, candidates, "recommended_user_id", sort_order, excluded, k
    )


def explain_recommendations(
    recommendations: DataFrame, edges: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each recommended pair's distinct mutual friend count and the mutual friend with the highest PageRank."""
    pairs = recommendations.selectExpr("user_id AS src", "recommended_user_id AS dst")
    paths = materialize(paths_between(pairs, drop_self_loops(edges)))
    mutual_friends = skew_safe_lookup(
        paths,
        profiles.selectExpr("user_id AS mid", "name", "pagerank_score"),
        "mid",
        "left",
    )
    explanations = mutual_friends.groupBy(*PAIR_COLUMNS).agg(
        count("*").alias("mutual_people"),
        expr("min(struct(pagerank_score IS NULL, -pagerank_score, mid, name)) AS via"),
    )
    return pairs.join(explanations, PAIR_COLUMNS, "left").selectExpr(
        "src AS user_id",
        "dst AS recommended_user_id",
        "zeroifnull(mutual_people) AS mutual_people",
        "via.mid AS via_user_id",
        "via.name AS via_name",
    )
