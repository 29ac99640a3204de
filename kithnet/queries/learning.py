"""Machine learning models. Each holds out part of the data so it can be evaluated on unseen examples."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from kithnet.functions.hashing import is_held_out
from kithnet.graph.edges import unit_weight_edges, undirected_edges
from kithnet.models.affinity import AffinityModel, reaction_pairs
from kithnet.models.clicks import predict_clicks
from kithnet.models.embeddings import embed_accounts
from kithnet.models.links import link_candidates, predict_links
from kithnet.models.ranking_weights import learn_ranking_weights
from kithnet.models.segments import behaviour_counts, segment_users
from kithnet.operators.evaluation import split_edges
from kithnet.queries.influence import compute_user_metrics
from kithnet.queries.recommendations import edges_of
from kithnet.queries.trial import AS_OF, create_scratch_path
from kithnet.sources.dataset import Dataset

# Impressions at or after this timestamp are excluded from the click model's training set.
CLICK_TEST_FROM = datetime(2025, 6, 29, tzinfo=UTC)


def learned_ranking_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Fit ranking weights on the training connections and compare holdout precision with the default weights."""
    data = Dataset(spark, folder)
    path = f"{create_scratch_path(spark)}/learned_weights.json"
    return learn_ranking_weights(
        data["users"], edges_of(data), data["posts"], AS_OF.date(), path
    )


def link_prediction_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each friend-of-friend candidate's probability of becoming a connection."""
    data = Dataset(spark, folder)
    candidates = link_candidates(edges_of(data), compute_user_metrics(data))
    return predict_links(
        candidates, data["edge_events"], f"{create_scratch_path(spark)}/link_model.json"
    )


def click_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the click probability of each impression."""
    data = Dataset(spark, folder)
    path = f"{create_scratch_path(spark)}/click_model.json"
    return predict_clicks(
        data["engagements"],
        data["serving_recommendations"],
        edges_of(data),
        CLICK_TEST_FROM,
        path,
    )


def post_affinity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend 10 new posts per user with an affinity model trained on 80% of the user-post reaction pairs."""
    data = Dataset(spark, folder)
    pairs = reaction_pairs(data["post_interactions"], data["posts"])
    return AffinityModel(pairs.filter(~is_held_out("user_id", "post_id"))).suggest()


def user_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 32-dimensional embedding for each account from the training connections."""
    train, _ = split_edges(Dataset(spark, folder)["connections"])
    return embed_accounts(undirected_edges(train, keep_self_loops=False))


def user_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute activity counts and assign each user to one of six behaviour segments."""
    data = Dataset(spark, folder)
    edges = unit_weight_edges(data["connections"])
    return segment_users(
        behaviour_counts(data["users"], edges, data["posts"], data["post_interactions"])
    )
