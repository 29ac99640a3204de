"""People you may know: candidates, scores, fallbacks and explanations."""

from pyspark.sql import DataFrame, SparkSession

from kithnet.graph import paths
from kithnet.graph.communities import louvain_communities
from kithnet.graph.edges import materialize_edges, undirected_edges
from kithnet.graph.pagerank import PUBLISHED_ITERATIONS, pagerank
from kithnet.graph.similarity import recommend_jaccard, recommend_within_communities
from kithnet.operators import recommend
from kithnet.operators.candidates import all_candidates
from kithnet.plans.scoring import publish_recommendations
from kithnet.queries import shared_sql as sql
from kithnet.queries.influence import compute_user_metrics
from kithnet.queries.trial import RAW_TABLE_NAMES, AS_OF, create_scratch_workspace
from kithnet.sources.dataset import Dataset
from kithnet.sources.scratch import materialize


def edges_of(dataset: Dataset, table: str = "connections") -> DataFrame:
    """Materialize and return a table's directed edges."""
    return materialize_edges(dataset[table])


def two_hop_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each two-hop path with its count, which includes duplicate connections."""
    return paths.two_hop_paths(edges_of(Dataset(spark, folder)))


TWO_HOP_PATHS_SQL = f"""
WITH {sql.EDGES}
SELECT a.src, a.dst AS mid, b.dst, count(*) AS paths FROM edges a JOIN edges b ON a.dst = b.src GROUP BY ALL"""


def mutual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the two-hop paths between each pair of users who are not directly connected."""
    counts = paths.mutual_counts(edges_of(Dataset(spark, folder)))
    return counts.toDF("user_id", "recommended_user_id", "mutual_friends")


MUTUAL_COUNTS_SQL = f"WITH {sql.EDGES}, {sql.mutuals()} SELECT * FROM mutuals"


def incremental_mutual_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes to mutual friend counts caused by new connections."""
    dataset = Dataset(spark, folder)
    return paths.mutual_count_changes(
        edges_of(dataset), edges_of(dataset, "edge_events")
    )


MUTUAL_COUNT_CHANGES_SQL = f"""
WITH {sql.EDGES}, {sql.NEW_EDGES}, grown AS (SELECT * FROM edges UNION ALL SELECT * FROM new_edges),
{sql.mutuals("edges", "earlier")}, {sql.mutuals("grown", "later")}
SELECT user_id, recommended_user_id,
       coalesce(earlier.mutual_friends, 0) AS old_mutual_friends,
       coalesce(later.mutual_friends, 0) AS new_mutual_friends,
       CASE WHEN old_mutual_friends = 0 THEN 'insert' WHEN new_mutual_friends = 0 THEN 'delete' ELSE 'update' END
           AS change_type
FROM earlier FULL JOIN later USING (user_id, recommended_user_id) WHERE old_mutual_friends <> new_mutual_friends"""


def candidate_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return every friend-of-friend candidate with its four ranking features."""
    dataset = Dataset(spark, folder)
    edges = edges_of(dataset)
    return all_candidates(
        edges, pagerank(edges, PUBLISHED_ITERATIONS), compute_user_metrics(dataset)
    )


CANDIDATE_FEATURES_SQL = (
    f"WITH {sql.EDGES}, {sql.scored_candidate_ctes()} SELECT * FROM features"
)


def recommendation_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return all friend-of-friend recommendations from the raw files, scored per experiment variant."""
    return publish_recommendations(
        create_scratch_workspace(Dataset(spark, folder), raw=RAW_TABLE_NAMES),
        AS_OF.date(),
    )


RECOMMENDATIONS_SQL = f"""
WITH {sql.EDGES}, {sql.scored_candidate_ctes()}
SELECT user_id, recommended_user_id, mutual_friends, pagerank, {sql.arm()} AS experiment_variant,
       score AS recommendation_score
FROM scored"""


def people_you_may_know(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten friend-of-friend recommendations for each user."""
    dataset = Dataset(spark, folder)
    edges = edges_of(dataset)
    top_df = recommend.recommend(
        edges,
        pagerank(edges, PUBLISHED_ITERATIONS),
        compute_user_metrics(dataset),
        limit=10,
    )
    return top_df.select(
        "user_id",
        "list_position",
        "recommended_user_id",
        "mutual_friends",
        "recommendation_score",
    )


PEOPLE_YOU_MAY_KNOW_SQL = f"""
WITH {sql.EDGES}, {sql.scored_candidate_ctes()}
SELECT user_id,
       (row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, recommended_user_id))::INT
           AS list_position,
       recommended_user_id, mutual_friends, score AS recommendation_score
FROM scored QUALIFY list_position <= 10"""


def cold_start_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend ten high-PageRank accounts to each user who has no friend-of-friend candidates."""
    dataset = Dataset(spark, folder)
    return recommend.cold_start(
        dataset["users"], edges_of(dataset), dataset["serving_users"]
    )


COLD_START_SQL = f"""
WITH {sql.EDGES}, {sql.mutuals()}, cold AS (SELECT user_id FROM users ANTI JOIN mutuals USING (user_id))
SELECT c.user_id,
       (row_number() OVER (PARTITION BY c.user_id ORDER BY pagerank_score DESC, s.user_id))::INT AS list_position,
       s.user_id AS recommended_user_id, pagerank_score
FROM cold c JOIN serving_users s ON s.user_id <> c.user_id
WHERE NOT EXISTS (SELECT 1 FROM edges WHERE src = c.user_id AND dst = s.user_id) QUALIFY list_position <= 10"""


def mutual_friend_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mutual friend count and the highest-PageRank mutual friend for each stored recommendation."""
    data = Dataset(spark, folder)
    return recommend.explain_recommendations(
        data["serving_recommendations"], edges_of(data), data["serving_users"]
    )


EXPLANATIONS_SQL = f"""
WITH {sql.EDGES}, routes AS (
    SELECT DISTINCT a.src AS user_id, b.dst AS recommended_user_id, a.dst AS mid
    FROM edges a JOIN edges b ON a.dst = b.src WHERE a.dst NOT IN (a.src, b.dst)
), best AS (
    SELECT r.*, name, count(*) OVER (PARTITION BY r.user_id, recommended_user_id) AS people
    FROM routes r LEFT JOIN serving_users s ON s.user_id = mid
    QUALIFY row_number() OVER (PARTITION BY r.user_id, recommended_user_id ORDER BY pagerank_score DESC, mid) = 1
)
SELECT user_id, recommended_user_id, coalesce(people, 0) AS mutual_people, mid AS via_user_id, name AS via_name
FROM serving_recommendations LEFT JOIN best USING (user_id, recommended_user_id)"""


def jaccard_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten non-neighbours by Jaccard similarity for each connected account."""
    return recommend_jaccard(undirected_edges(Dataset(spark, folder)["connections"]))


JACCARD_RECOMMENDATIONS_SQL = f"""
WITH {sql.EDGES}, {sql.neighbour_overlap_ctes("edges")},
strangers AS (SELECT a.id AS src, b.id AS dst FROM sizes a JOIN sizes b ON a.id <> b.id EXCEPT SELECT * FROM adjacent)
SELECT src AS user_id, (row_number() OVER (PARTITION BY src ORDER BY overlap.jaccard DESC, dst))::INT AS list_position,
       dst AS recommended_user_id, coalesce(overlap.jaccard, 0) AS jaccard
FROM strangers LEFT JOIN overlap USING (src, dst) QUALIFY list_position <= 10"""


def community_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's ten most similar non-neighbours within its Louvain community."""
    edges = materialize(
        undirected_edges(Dataset(spark, folder)["connections"], keep_self_loops=False)
    )
    return recommend_within_communities(edges, louvain_communities(edges))
