"""Activity features, degrees and influence scores."""

from pyspark.sql import DataFrame, SparkSession

from kithnet.graph import edges as graph
from kithnet.graph.pagerank import (
    PUBLISHED_ITERATIONS,
    pagerank,
    pagerank_converged,
    pagerank_personalized,
)
from kithnet.operators import features
from kithnet.operators.posts import engagement_received, interaction_graph
from kithnet.operators.serving import top_influencers
from kithnet.plans import scoring
from kithnet.queries import shared_sql as sql
from kithnet.queries.trial import (
    RAW_TABLE_NAMES,
    AS_OF,
    create_scratch_path,
    create_scratch_workspace,
)
from kithnet.sources.dataset import Dataset


def compute_user_metrics(data: Dataset) -> DataFrame:
    """Compute user metrics directly from the input tables."""
    return features.user_metrics(
        data["users"],
        graph.unit_weight_edges(data["connections"]),
        data["posts"],
        AS_OF.date(),
    )


def compute_pagerank_scores(data: Dataset) -> DataFrame:
    """Compute PageRank directly from the connections table, using the same settings as a refresh."""
    return pagerank(graph.directed_edges(data["connections"]), PUBLISHED_ITERATIONS)


def user_metrics_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each user's connection count, post count and recency from the raw files."""
    return scoring.publish_user_metrics(
        create_scratch_workspace(Dataset(spark, folder), raw=RAW_TABLE_NAMES),
        AS_OF.date(),
    )


USER_METRICS_SQL = f"WITH {sql.EDGES}, {sql.METRICS} SELECT * FROM metrics"


def post_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's post count, latest post timestamp and recency score."""
    return features.recency_score(
        features.post_activity(Dataset(spark, folder)["posts"]), AS_OF.date()
    )


POST_RECENCY_SQL = """
SELECT * EXCLUDE (age), CASE WHEN age >= 0 THEN 1 / (age + 1) ELSE 0 END AS recency_score FROM (
    SELECT user_id, count(*) AS post_count, max(created_at) AS latest_post_at,
           DATE '2025-06-30' - timezone('UTC', max(created_at))::DATE AS age
    FROM posts WHERE user_id IS NOT NULL GROUP BY user_id
)"""


def degrees(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the out-degree and in-degree of each connected account."""
    return graph.degrees(graph.unit_weight_edges(Dataset(spark, folder)["connections"]))


DEGREES_SQL = f"""
WITH {sql.EDGES}
SELECT user_id, count(*) FILTER (outward) AS out_degree, count(*) FILTER (NOT outward) AS in_degree,
       count(*) AS total_connections
FROM (SELECT src AS user_id, true AS outward FROM edges UNION ALL SELECT dst, false FROM edges) GROUP BY user_id"""


def degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's degrees, reciprocal connections and degree percentile to find hubs and mass connectors."""
    return features.degree_profile(
        graph.directed_edges(Dataset(spark, folder)["connections"])
    )


DEGREE_PROFILE_SQL = f"""
WITH {sql.EDGES}, {sql.NEIGHBOURS}, returned AS (SELECT src, dst FROM edges INTERSECT SELECT dst, src FROM edges)
SELECT *, (SELECT count(*) FROM neighbours WHERE src = user_id) AS neighbours,
       (SELECT count(*) FROM returned WHERE src = user_id AND dst <> src) AS mutual_neighbours,
       cume_dist() OVER (ORDER BY total_connections) AS degree_percentile
FROM ({DEGREES_SQL})"""


def transition_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each edge's weight (connection count) and transition probability."""
    return graph.transition_weights(
        graph.directed_edges(Dataset(spark, folder)["connections"])
    )


TRANSITION_WEIGHTS_SQL = f"""
WITH {sql.EDGES}
SELECT src, dst, count(*) AS weight, count(*) / sum(count(*)) OVER (PARTITION BY src) AS transition
FROM edges GROUP BY src, dst"""


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute graph summary statistics for the dashboard."""
    data = Dataset(spark, folder)
    return features.graph_summary(
        data["users"],
        graph.directed_edges(data["connections"]),
        compute_pagerank_scores(data),
    )


GRAPH_SUMMARY_SQL = f"""
WITH {sql.EDGES}, {sql.ranks()}
SELECT (SELECT count(*) FROM users) AS user_count,
       (SELECT count(*) FROM users ANTI JOIN endpoints USING (user_id)) AS isolated_users,
       count(*) AS vertex_count,
       (SELECT count(*) FROM edges) AS edge_count,
       (SELECT count(DISTINCT (src, dst)) FROM edges) AS distinct_edges,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       count(*) - (SELECT count(DISTINCT src) FROM edges) AS dangling_vertices,
       max(pagerank) AS top_pagerank, sum(pagerank) AS total_pagerank
FROM ranks"""


def influence_rank_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return each connected account's directed PageRank from the raw connections."""
    return scoring.publish_influence(
        create_scratch_workspace(Dataset(spark, folder), raw=["connections"])
    )


INFLUENCE_RANKS_SQL = f"WITH {sql.EDGES}, {sql.ranks()} SELECT * FROM ranks"


def undirected_influence_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append converged undirected PageRank to the influence scores table and return the table."""
    return scoring.publish_undirected_influence(
        create_scratch_workspace(Dataset(spark, folder), raw=["connections"])
    )


def converged_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Run directed PageRank to convergence. Scores sum to 1, so they are comparable across refreshes."""
    return pagerank_converged(
        graph.directed_edges(Dataset(spark, folder)["connections"])
    )


def personalized_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute personalized PageRank seeded from each of the top 10 influencers."""
    data = Dataset(spark, folder)
    scores = pagerank_personalized(
        graph.directed_edges(data["connections"]),
        top_influencers(data["serving_users"]),
    )
    return scores.withColumnRenamed("seed_id", "influencer_id")


PERSONALIZED_PAGERANK_SQL = f"""
WITH RECURSIVE {sql.EDGES}, {sql.INFLUENCERS},
flows AS (SELECT src, dst, 0.85::DOUBLE / count(*) OVER (PARTITION BY src) AS part FROM edges),
walks AS (
    SELECT user_id AS influencer_id, user_id, 0 AS steps, 1::DOUBLE AS mass FROM influencers
    UNION ALL
    SELECT influencer_id, dst, steps + 1, sum(mass * part) FROM walks JOIN flows ON src = user_id
    WHERE steps < 10 GROUP BY ALL
)
SELECT influencer_id, user_id, sum(mass * CASE WHEN steps = 10 THEN 1 ELSE 0.15 END) AS score FROM walks GROUP BY ALL"""


def weighted_interaction_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the graph with edges weighted by connections, likes, comments and shares."""
    data = Dataset(spark, folder)
    inputs = data["connections"], data["posts"], data["post_interactions"]
    return scoring.publish_interaction_graph(*inputs, create_scratch_path(spark))


INTERACTION_GRAPH_SQL = f"""
WITH {sql.EDGES}, {sql.REACTIONS}, contacts AS (
    SELECT src, dst, weight, 'connection' AS kind FROM edges
    UNION ALL SELECT r.user_id, p.user_id, weight, interaction_type FROM reactions r JOIN posts p USING (post_id)
)
SELECT src, dst, count(*) FILTER (kind = 'connection') AS connection_rows, count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'comment') AS comments, count(*) FILTER (kind = 'share') AS shares,
       sum(weight)::BIGINT AS weight,
       sum(contacts.weight) / sum(sum(contacts.weight)) OVER (PARTITION BY src) AS transition
FROM contacts WHERE src <> dst GROUP BY src, dst"""


def engagement_weighted_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute PageRank on the graph weighted by connections and reactions."""
    data = Dataset(spark, folder)
    weighted_edges = interaction_graph(
        data["connections"], data["posts"], data["post_interactions"]
    )
    return pagerank(weighted_edges.select("src", "dst", "weight"))


WEIGHTED_PAGERANK_SQL = f"WITH strengths AS ({INTERACTION_GRAPH_SQL}), {sql.ranks('strengths', 10)} SELECT * FROM ranks"


def composite_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user's composite influence score from PageRank, engagement received, centrality and recency."""
    data = Dataset(spark, folder)
    engagement = engagement_received(data["posts"], data["post_interactions"])
    return features.composite_influence(
        compute_pagerank_scores(data), compute_user_metrics(data), engagement
    )


COMPOSITE_INFLUENCE_SQL = f"""
WITH {sql.EDGES}, {sql.METRICS}, {sql.ranks()}, {sql.REACTIONS}, terms AS (
    SELECT user_id, coalesce(pagerank, 0) AS pagerank,
           (SELECT coalesce(sum(weight), 0) FROM reactions JOIN posts p USING (post_id)
            WHERE p.user_id = m.user_id)::BIGINT AS engagement,
           total_connections AS centrality, recency_score AS recency
    FROM metrics m LEFT JOIN ranks USING (user_id)
)
SELECT *, 0.4 * coalesce(pagerank / nullif(max(pagerank) OVER (), 0), 0)
        + 0.3 * coalesce(engagement / nullif(max(engagement) OVER (), 0), 0)
        + 0.2 * coalesce(centrality / nullif(max(centrality) OVER (), 0), 0) + 0.1 * recency AS influence
FROM terms"""
