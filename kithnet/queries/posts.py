"""Feed ranking, trending posts and author metrics."""

from pyspark.sql import DataFrame, SparkSession

from kithnet.functions.times import DAY
from kithnet.graph.edges import directed_edges
from kithnet.operators import posts, sketches
from kithnet.queries import shared_sql as sql
from kithnet.queries.trial import AS_OF, create_scratch_sink
from kithnet.sources.dataset import Dataset
from kithnet.streaming.activity import TRENDING_POSTS, run_trending_posts

_CUTOFF = f"TIMESTAMPTZ '{AS_OF}'"

_SCORED_POSTS = f"""{sql.REACTIONS}, scored AS (
    SELECT post_id, user_id AS author_id, content, coalesce(total, 0)::BIGINT AS engagement,
           engagement * exp(-0.1 * ((epoch_us({_CUTOFF}) - epoch_us(created_at)) / 86400000000)) AS score
    FROM posts LEFT JOIN (
        SELECT post_id, sum(weight) AS total FROM reactions WHERE created_at <= {_CUTOFF} GROUP BY post_id
    ) USING (post_id)
    WHERE created_at <= {_CUTOFF}
)"""


def ranked_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 posts from each viewer's connections, ranked by time-decayed engagement."""
    data = Dataset(spark, folder)
    return posts.rank_feed(
        directed_edges(data["connections"]),
        data["posts"],
        data["post_interactions"],
        AS_OF,
    )


RANKED_FEED_SQL = f"""
WITH {sql.EDGES}, {_SCORED_POSTS}
SELECT src AS user_id, (row_number() OVER (PARTITION BY src ORDER BY score DESC, post_id))::INT AS list_position,
       post_id, author_id, engagement, score
FROM (SELECT DISTINCT * FROM edges) JOIN scored ON author_id = dst QUALIFY list_position <= 10"""


def feed_decay_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest five decay constants by evaluating feeds as of a week earlier against subsequent reactions."""
    data = Dataset(spark, folder)
    edges = directed_edges(data["connections"])
    return posts.tune_decay(
        edges, data["posts"], data["post_interactions"], AS_OF - 7 * DAY
    )


_WEEK_AGO = f"TIMESTAMPTZ '{AS_OF - 7 * DAY}'"

FEED_DECAY_TRIALS_SQL = f"""
WITH {sql.EDGES}, {sql.REACTIONS},
trials AS (SELECT unnest(range(1, 6)) AS trial_id, unnest([0.1, 0, 0.01, 0.3, 1])::DOUBLE AS decay),
totals AS (SELECT post_id, sum(weight)::BIGINT AS total FROM reactions WHERE created_at <= {_WEEK_AGO} GROUP BY ALL),
offered AS (
    SELECT src AS user_id, post_id, coalesce(total, 0) AS engagement,
           (epoch_us({_WEEK_AGO}) - epoch_us(created_at)) / 86400000000 AS age
    FROM (SELECT DISTINCT * FROM edges) JOIN posts ON posts.user_id = dst LEFT JOIN totals USING (post_id)
    WHERE created_at <= {_WEEK_AGO}
),
later AS (SELECT * FROM reactions WHERE created_at > {_WEEK_AGO} AND created_at <= {_CUTOFF}),
targets AS (SELECT user_id, post_id FROM offered SEMI JOIN later USING (user_id, post_id)),
places AS (
    SELECT *, row_number() OVER (PARTITION BY trial_id, user_id ORDER BY engagement * exp(-decay * age) DESC, post_id) n
    FROM offered, trials
),
viewers AS (
    SELECT trial_id, count(*) FILTER (n <= 10) AS hits, count(*) AS wanted
    FROM places JOIN targets USING (user_id, post_id) GROUP BY trial_id, user_id
)
SELECT trial_id, decay, count(hits) AS evaluated_users, coalesce(sum(hits), 0)::BIGINT AS total_hits,
       coalesce(avg(hits / 10), 0) AS precision_at_k, coalesce(avg(hits / wanted), 0) AS recall,
       row_number() OVER (ORDER BY coalesce(sum(hits), 0) DESC, trial_id) = 1 AS is_best
FROM trials LEFT JOIN viewers USING (trial_id) GROUP BY trial_id, decay"""


def trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 100 posts by time-decayed engagement."""
    data = Dataset(spark, folder)
    return posts.trending_posts(data["posts"], data["post_interactions"], AS_OF)


TRENDING_POSTS_SQL = f"""
WITH {_SCORED_POSTS}
SELECT (row_number() OVER (ORDER BY score DESC, post_id))::INT AS list_position, *
FROM scored QUALIFY list_position <= 100"""


def trending_posts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the interactions and return the top 10 posts by engagement in each 24-hour sliding window."""
    sink = create_scratch_sink(spark)
    run_trending_posts(
        Dataset(spark, folder).stream("post_interactions"), sink
    ).awaitTermination()
    return sink.store.read(TRENDING_POSTS)


TRENDING_WINDOWS_SQL = f"""
WITH {sql.REACTIONS}, totals AS (
    SELECT time_bucket(INTERVAL 6 HOUR, created_at, 'UTC') - to_hours(earlier) AS window_start, post_id,
           sum(weight)::BIGINT AS engagement
    FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM reactions)
    WHERE post_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY engagement DESC, post_id))::INT AS list_position,
       post_id, engagement
FROM totals QUALIFY list_position <= 10"""


def author_engagement_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each author's posting activity and engagement received."""
    data = Dataset(spark, folder)
    return posts.author_engagement(data["posts"], data["post_interactions"])


AUTHOR_ENGAGEMENT_SQL = f"""
WITH {sql.REACTIONS}, weighed AS (
    SELECT *, (SELECT coalesce(sum(weight), 0) FROM reactions r WHERE r.post_id = p.post_id) AS weight FROM posts p
)
SELECT user_id, count(*) AS post_count, max(created_at) AS latest_post_at, sum(weight)::BIGINT AS engagement,
       avg(weight) AS engagement_per_post,
       (SELECT count(DISTINCT r.user_id) FROM reactions r JOIN posts p USING (post_id)
        WHERE p.user_id = w.user_id AND r.user_id <> p.user_id) AS audience,
       first(post_id ORDER BY weight DESC, post_id) AS best_post_id
FROM weighed w WHERE user_id IS NOT NULL GROUP BY user_id"""


def author_audience_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the monthly and cumulative number of distinct users who react to each author."""
    data = Dataset(spark, folder)
    return sketches.audience_estimates(data["posts"], data["post_interactions"])


def heavy_hitter_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Find each day's heavy-hitter posts without computing an exact count for every post."""
    return sketches.heavy_hitters(Dataset(spark, folder)["post_interactions"])
