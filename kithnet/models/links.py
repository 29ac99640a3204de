"""Link prediction: the probability that a friend-of-friend candidate becomes a connection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, log, log1p

from kithnet.functions.hashing import is_held_out
from kithnet.graph.edges import drop_null_endpoints
from kithnet.graph.paths import mutual_counts
from kithnet.models.logistic import LogisticModel
from kithnet.operators.candidates import activity_features
from kithnet.operators.serving import PAIR_KEY
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import materialize


def link_features() -> dict[str, Column]:
    """Return the model's feature expressions. The quadratic `fame` term allows extra weight for very active accounts."""
    return {
        "mutual_friends": log("mutual_friends"),
        "activity": log1p("activity"),
        "fame": log1p("activity") ** 2,
        "recency": col("recency"),
        "own_friends": log("own_friends"),
        "follows_back": col("follows_back"),
    }


def link_candidates(edges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return all friend-of-friend candidates with the columns required by `link_features`."""
    activity = activity_features(metrics).withColumnRenamed("user_id", "dst")
    out_degrees = edges.groupBy("src").agg(count("*").alias("own_friends"))
    reverse_edges = edges.selectExpr("dst AS src", "src AS dst", "true AS follows_back")
    first_hop = skew_safe_lookup(edges, out_degrees, "src")
    second_hop = skew_safe_lookup(edges, activity, "dst", "left").fillna(0)
    pairs = mutual_counts(materialize(first_hop), materialize(second_hop))
    candidates = pairs.join(reverse_edges, ["src", "dst"], "left").fillna(False)
    return candidates.withColumnsRenamed(
        {"src": "user_id", "dst": "recommended_user_id"}
    )


def predict_links(
    candidates: DataFrame, events: DataFrame, model_path: str
) -> DataFrame:
    """Train on 80% of users, using the connections in `events` as labels, and score all candidates.

    `candidates` comes from `link_candidates`. The saved model can score new candidates using `link_features`.
    """
    positives = drop_null_endpoints(events).selectExpr(
        "user_a AS user_id", "user_b AS recommended_user_id", "true AS connected"
    )
    labelled = candidates.join(positives.distinct(), PAIR_KEY, "left").fillna(False)
    labelled = materialize(labelled.withColumn("is_test", is_held_out("user_id")))
    model = LogisticModel.fit(
        labelled.filter("NOT is_test"), link_features(), "connected"
    )
    model.save(candidates.sparkSession, model_path)
    return labelled.select(
        *PAIR_KEY, "connected", "is_test", model.probability(link_features())
    )
