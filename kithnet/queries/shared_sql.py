"""Common table expressions (CTEs) shared by the queries' SQL specifications."""

EDGES = """edges AS (
    SELECT user_a AS src, user_b AS dst, 1 AS weight FROM connections WHERE user_a IS NOT NULL AND user_b IS NOT NULL
)"""

NEW_EDGES = """new_edges AS (
    SELECT user_a AS src, user_b AS dst, 1 AS weight FROM edge_events WHERE user_a IS NOT NULL AND user_b IS NOT NULL
)"""

NEIGHBOURS = """neighbours AS (
    SELECT user_a AS src, user_b AS dst FROM connections WHERE user_a <> user_b
    UNION SELECT user_b, user_a FROM connections WHERE user_a <> user_b
)"""

ACCEPTED_EVENTS = """accepted AS (
    SELECT * FROM edge_events WHERE user_b IS NOT NULL AND user_a IN (SELECT user_id FROM serving_users)
)"""

REACTIONS = """reactions AS (
    SELECT *, CASE interaction_type WHEN 'like' THEN 1 WHEN 'comment' THEN 2 ELSE 3 END AS weight
    FROM post_interactions WHERE interaction_type IN ('like', 'comment', 'share')
)"""

LISTS = """lists AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, recommended_user_id))::INT AS list_position
    FROM serving_recommendations
)"""

INFLUENCERS = "influencers AS (SELECT * FROM serving_users ORDER BY pagerank_score DESC, user_id LIMIT 10)"

METRICS = """metrics AS (
    SELECT user_id, name, username,
           (SELECT count(*) FROM edges WHERE src = u.user_id)
               + (SELECT count(*) FROM edges WHERE dst = u.user_id) AS total_connections,
           coalesce(post_count, 0) AS post_count,
           CASE WHEN age >= 0 THEN 1 / (age + 1) ELSE 0 END AS recency_score
    FROM users u LEFT JOIN (
        SELECT user_id, count(*) AS post_count, DATE '2025-06-30' - timezone('UTC', max(created_at))::DATE AS age
        FROM posts GROUP BY user_id
    ) USING (user_id)
)"""


def arm(id_column: str = "user_id") -> str:
    return f"CASE WHEN {id_column} % 2 = 0 THEN 'control' ELSE 'treatment' END"


def ctr(clicks: str = "clicks", impressions: str = "impressions") -> str:
    return f"CASE WHEN {impressions} = 0 THEN 0 ELSE ((100000 * {clicks} // {impressions} + 5) // 10) / 100 END"


ENGAGEMENT_COUNTS = (
    "count(*) FILTER (interaction_type = 'impression') AS impressions, "
    "count(*) FILTER (interaction_type = 'click') AS clicks"
)

SCORE = "w_mutual * mutual_friends + w_influence * 100 * pagerank + w_activity * activity + w_recency * recency"

IS_TEST = "('0x' || md5('42:' || least(src, dst) || ':' || greatest(src, dst))[:8])::BIGINT % 100 >= 80"

SPLIT = f"train AS (SELECT * FROM edges WHERE NOT {IS_TEST}), test AS (SELECT * FROM edges WHERE {IS_TEST})"


def ranks(edges: str = "edges", iterations: int = 5) -> str:
    """Build the CTEs for `ranks`, the directed PageRank of an edge list, with the iterations unrolled."""
    iteration_ctes = (f"""rank_{i + 1} AS MATERIALIZED (
            SELECT v.user_id,
                   0.15::DOUBLE / any_value(n) + 0.85::DOUBLE * coalesce(sum(r.pagerank * part), 0) AS pagerank
            FROM endpoints v LEFT JOIN flows ON dst = v.user_id LEFT JOIN rank_{i} r ON r.user_id = src
            GROUP BY v.user_id
        )""" for i in range(iterations))
    return f"""endpoints AS (
        SELECT user_id, count(*) OVER () AS n FROM (SELECT src AS user_id FROM {edges} UNION SELECT dst FROM {edges})
    ),
    flows AS (SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS part FROM {edges}),
    rank_0 AS (SELECT user_id, 1 / n AS pagerank FROM endpoints),
    {", ".join(iteration_ctes)},
    ranks AS (SELECT * FROM rank_{iterations})"""


def mutuals(edges: str = "edges", cte_name: str = "mutuals") -> str:
    return f"""{cte_name} AS (
        SELECT a.src AS user_id, b.dst AS recommended_user_id, count(*) AS mutual_friends
        FROM {edges} a JOIN {edges} b ON a.dst = b.src
        WHERE a.src <> b.dst AND NOT EXISTS (SELECT 1 FROM {edges} e WHERE e.src = a.src AND e.dst = b.dst)
        GROUP BY ALL
    )"""


def scored_candidate_ctes(
    edges: str = "edges", control_weights_sql: str = "SELECT 0.5, 0.3, 0.1, 0.1"
) -> str:
    """Build the CTEs for friend-of-friend candidates (`features`, `scored`) and per-variant weights (`arms`)."""
    return f"""{METRICS}, {ranks(edges)}, {mutuals(edges)},
    arms(experiment_variant, w_mutual, w_influence, w_activity, w_recency) AS (
        SELECT 'control', * FROM ({control_weights_sql}) UNION ALL SELECT 'treatment', 0.4, 0.4, 0.1, 0.1
    ),
    features AS (
        SELECT c.*, pagerank, coalesce(total_connections + post_count, 0) AS activity,
               coalesce(recency_score, 0) AS recency
        FROM mutuals c JOIN ranks r ON r.user_id = recommended_user_id
        LEFT JOIN metrics m ON m.user_id = recommended_user_id
    ),
    scored AS (SELECT *, {SCORE} AS score FROM features JOIN arms ON experiment_variant = {arm()})"""


def neighbour_overlap_ctes(edges: str) -> str:
    """Build the CTEs for `overlap`, the ordered account pairs with a common neighbour in the undirected graph."""
    return f"""adjacent AS (SELECT src, dst FROM {edges} UNION SELECT dst, src FROM {edges}),
    sizes AS (SELECT src AS id, count(*) AS degree FROM adjacent GROUP BY src),
    overlap AS (
        SELECT a.src, b.src AS dst, least(x.degree, y.degree) AS lower_degree, count(*) AS shared,
               count(*) / (any_value(x.degree + y.degree) - count(*)) AS jaccard
        FROM adjacent a JOIN adjacent b ON a.dst = b.dst AND a.src <> b.src
        JOIN sizes x ON x.id = a.src JOIN sizes y ON y.id = b.src
        GROUP BY 1, 2, 3
    )"""
