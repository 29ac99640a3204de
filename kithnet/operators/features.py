"""Per-account features: activity, degrees and overall influence."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, try_divide, when

from kithnet.functions.scores import or_zero
from kithnet.functions.times import days_before
from kithnet.graph.edges import degrees
from kithnet.operators.ranking import running_sum
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import Saved

# Weight of each feature in the composite influence score.
INFLUENCE_WEIGHTS = {
    "pagerank": 0.4,
    "engagement": 0.3,
    "centrality": 0.2,
    "recency": 0.1,
}


def post_activity(posts: DataFrame) -> DataFrame:
    """Return `post_count` and `latest_post_at` for each author."""
    return (
        posts.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count("*").alias("post_count"), F.max("created_at").alias("latest_post_at")
        )
    )


def recency_score(activity: DataFrame, as_of: date) -> DataFrame:
    """Add `recency_score`: 1 / (days since the latest post + 1), or 0 if its timestamp is null or after `as_of`."""
    days = days_before("latest_post_at", as_of)
    return activity.withColumn(
        "recency_score", when(days >= 0, 1 / (days + 1)).otherwise(0.0)
    )


def user_metrics(
    users: DataFrame, edges: DataFrame, posts: DataFrame, as_of: date
) -> DataFrame:
    """Return one row per user with connection count, post count and recency score, each defaulting to 0."""
    activity = recency_score(post_activity(posts), as_of)
    metric_cols = map(or_zero, ["total_connections", "post_count", "recency_score"])
    joined = users.join(degrees(edges), "user_id", "left").join(
        activity, "user_id", "left"
    )
    return joined.select("user_id", "name", "username", *metric_cols)


def composite_influence(
    ranks: DataFrame, metrics: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Compute `influence` in [0, 1] as a weighted sum of PageRank, engagement received, degree centrality and recency.

    The first three have no natural scale, so each is normalized by its maximum across users.
    """
    cols_to_normalize = ["pagerank", "engagement", "centrality"]
    features = Saved(
        metrics.selectExpr(
            "user_id", "total_connections AS centrality", "recency_score AS recency"
        )
        .join(ranks, "user_id", "left")
        .join(engagement, "user_id", "left")
        .select("user_id", *map(or_zero, INFLUENCE_WEIGHTS)),
        **{name: F.max(name) for name in cols_to_normalize},
    )
    scale = {name: features[name] or 1 for name in cols_to_normalize}
    influence = sum(
        weight * col(name) / scale.get(name, 1)
        for name, weight in INFLUENCE_WEIGHTS.items()
    )
    return features.rows.withColumn("influence", least(influence, lit(1.0)))


def degree_profile(edges: DataFrame) -> DataFrame:
    """Return each vertex's degrees, distinct and mutual neighbour counts, and degree percentile."""
    neighbour_weights = (
        edges.selectExpr(
            "stack(2, src, dst, weight, 0L, dst, src, 0L, weight) AS (user_id, other, sent, got)"
        )
        .groupBy("user_id", "other")
        .agg(F.sum("sent").alias("sent"), F.sum("got").alias("got"))
    )
    accounts = Saved(
        neighbour_weights.groupBy("user_id").agg(
            F.sum("sent").alias("out_degree"),
            F.sum("got").alias("in_degree"),
            expr("sum(sent + got) AS total_connections"),
            expr("count_if(other != user_id) AS neighbours"),
            expr(
                "count_if(other != user_id AND sent > 0 AND got > 0) AS mutual_neighbours"
            ),
        )
    )
    histogram = accounts.rows.groupBy("total_connections").count()
    cumulative = running_sum(
        histogram, [], ["total_connections"], col("count"), "at_most"
    )
    percentiles = cumulative.select(
        "total_connections", try_divide("at_most", lit(accounts.count)).alias("share")
    )
    return skew_safe_lookup(accounts.rows, percentiles, "total_connections").select(
        *accounts.rows.columns, col("share").alias("degree_percentile")
    )


def graph_summary(users: DataFrame, edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return a one-row summary of graph size, isolated users, self-loops, dangling vertices and PageRank."""
    out_edges = edges.selectExpr(
        "src AS user_id", "weight AS sent", "IF(src = dst, weight, 0) AS loops"
    )
    combined = (
        users.selectExpr("user_id", "true AS is_user")
        .unionByName(ranks, allowMissingColumns=True)
        .unionByName(out_edges, allowMissingColumns=True)
    )
    accounts = combined.groupBy("user_id").agg(
        F.max("is_user").alias("is_user"),
        F.max("pagerank").alias("pagerank"),
        F.sum("sent").alias("sent"),
        count("sent").alias("targets"),
        F.sum("loops").alias("loops"),
    )
    return accounts.selectExpr(
        "count_if(is_user) AS user_count",
        "count_if(is_user AND pagerank IS NULL) AS isolated_users",
        "count(pagerank) AS vertex_count",
        "zeroifnull(sum(sent)) AS edge_count",
        "zeroifnull(sum(targets)) AS distinct_edges",
        "zeroifnull(sum(loops)) AS self_loops",
        "count_if(pagerank IS NOT NULL AND targets = 0) AS dangling_vertices",
        "max(pagerank) AS top_pagerank",
        "sum(pagerank) AS total_pagerank",
    )
