"""Engagement metrics, feed ranking and the user interaction graph, derived from reactions to posts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    inline,
    lit,
    row_number,
    struct,
    unix_micros,
    zeroifnull,
)

from kithnet.functions.scores import REACTION_WEIGHTS, or_zero, reaction_weight
from kithnet.functions.times import (
    DAY,
    epoch_micros,
    timestamp_literal,
    duration_micros,
)
from kithnet.graph.edges import unit_weight_edges
from kithnet.operators.ranking import global_top_n, top_n
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import Saved, leaves_only_its_result, materialize

# A post's score decays by a factor of e^-DECAY per day.
DECAY = 0.1
DECAY_TRIALS = (DECAY, 0.0, 0.01, 0.3, 1.0)


def reactions(interactions: DataFrame) -> DataFrame:
    """Return the likes, comments and shares with a non-null `post_id`, each with its `weight`."""
    is_reaction = (
        col("interaction_type").isin(*REACTION_WEIGHTS) & col("post_id").isNotNull()
    )
    return interactions.filter(is_reaction).withColumn("weight", reaction_weight())


def authors(posts: DataFrame) -> DataFrame:
    """Return the `author_id` of each post that has one."""
    return posts.filter(col("user_id").isNotNull()).selectExpr(
        "post_id", "user_id AS author_id"
    )


def with_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add `engagement`, a post's total reaction weight. Aggregating before the join avoids skew from viral posts."""
    totals = (
        reactions(interactions)
        .groupBy("post_id")
        .agg(F.sum("weight").alias("engagement"))
    )
    return posts.join(totals, "post_id", "left").select(
        *posts.columns, or_zero("engagement")
    )


def engagement_received(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return the total `engagement` on each author's posts."""
    return (
        with_engagement(posts, interactions)
        .groupBy("user_id")
        .agg(F.sum("engagement").alias("engagement"))
    )


def author_engagement(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each author's post activity, engagement, audience (distinct other users who reacted) and top post."""
    scored = with_engagement(posts.filter(col("user_id").isNotNull()), interactions)
    totals = scored.groupBy("user_id").agg(
        count("*").alias("post_count"),
        F.max("created_at").alias("latest_post_at"),
        F.sum("engagement").alias("engagement"),
        F.min(struct(-col("engagement"), "post_id"))["post_id"].alias("best_post_id"),
    )
    audiences = (
        skew_safe_lookup(
            reactions(interactions).select("post_id", "user_id").dropna().distinct(),
            authors(posts),
            "post_id",
        )
        .filter(col("user_id") != col("author_id"))
        .groupBy("author_id")
        .agg(count_distinct("user_id").alias("audience"))
    )
    return totals.join(
        audiences.withColumnRenamed("author_id", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        "post_count",
        "latest_post_at",
        "engagement",
        (col("engagement") / col("post_count")).alias("engagement_per_post"),
        or_zero("audience"),
        "best_post_id",
    )


def _posts_with_age(
    posts: DataFrame, interactions: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the posts created up to `as_of`, with their `engagement` and `age` in days at that time."""
    within_cutoff = col("created_at") <= timestamp_literal(as_of)
    age = (epoch_micros(as_of) - unix_micros("created_at")) / duration_micros(DAY)
    return with_engagement(
        posts.filter(within_cutoff), interactions.filter(within_cutoff)
    ).select(
        "post_id",
        col("user_id").alias("author_id"),
        "content",
        "engagement",
        age.alias("age"),
    )


def _apply_time_decay(posts_with_age: DataFrame, decay: Column | float) -> DataFrame:
    return posts_with_age.withColumn(
        "score", col("engagement") * exp(-decay * col("age"))
    ).drop("age")


def score_posts(
    posts: DataFrame, interactions: DataFrame, as_of: datetime, decay: float = DECAY
) -> DataFrame:
    """Score each post by its time-decayed engagement, using only data available at `as_of`."""
    return _apply_time_decay(_posts_with_age(posts, interactions, as_of), decay)


def _post_sort_order() -> list[Column]:
    return [desc("score"), asc("post_id")]


def trending_posts(
    posts: DataFrame, interactions: DataFrame, as_of: datetime, limit: int = 100
) -> DataFrame:
    """Return the highest-scoring posts across the whole network."""
    return global_top_n(
        score_posts(posts, interactions, as_of), _post_sort_order(), limit
    )


def _build_feeds(
    edges: DataFrame, scored: DataFrame, k: int, *variant_cols: str
) -> DataFrame:
    """Build top-k feeds. Only an author's top k posts qualify, which caps the join at k rows per edge and variant."""
    author_key = ["author_id", *variant_cols]
    top_posts = top_n(
        scored.filter(col("author_id").isNotNull()), author_key, _post_sort_order(), k
    )
    posts_by_author = top_posts.groupBy(*author_key).agg(
        collect_list(struct("post_id", "engagement", "score")).alias("best")
    )
    candidates = skew_safe_lookup(
        edges.selectExpr("src AS user_id", "dst AS author_id"),
        posts_by_author,
        "author_id",
    )
    return top_n(
        candidates.select("user_id", *author_key, inline("best")),
        ["user_id", *variant_cols],
        _post_sort_order(),
        k,
    )


def rank_feed(
    edges: DataFrame,
    posts: DataFrame,
    interactions: DataFrame,
    as_of: datetime,
    decay: float = DECAY,
    k: int = 10,
) -> DataFrame:
    """Return each viewer's top k posts from the accounts they connect to. `edges` must have no duplicate pairs."""
    feeds = _build_feeds(edges, score_posts(posts, interactions, as_of, decay), k)
    return feeds.select(
        "user_id", "list_position", "post_id", "author_id", "engagement", "score"
    )


@leaves_only_its_result
def tune_decay(
    edges: DataFrame,
    posts: DataFrame,
    interactions: DataFrame,
    cut_off: datetime,
    decays: Sequence[float] = DECAY_TRIALS,
    horizon: timedelta = 7 * DAY,
    k: int = 10,
) -> DataFrame:
    """Backtest each of the `decays` by comparing the feeds at `cut_off` with reactions in the following `horizon`.

    A viewer's targets are the posts that were eligible for their feed and that they later reacted to. Precision and
    recall are averaged over viewers with a target, and feeds are built only for those viewers. `is_best` marks the
    trial with the most hits, with ties going to the earliest. All trials are evaluated in a single pass.
    """
    posts_with_age = materialize(
        _posts_with_age(posts, interactions, cut_off).drop("content")
    )
    in_horizon = (col("created_at") > timestamp_literal(cut_off)) & (
        col("created_at") <= timestamp_literal(cut_off + horizon)
    )
    holdout_reactions = skew_safe_lookup(
        reactions(interactions.filter(in_horizon))
        .select("user_id", "post_id")
        .distinct(),
        posts_with_age,
        "post_id",
    )
    follows = edges.selectExpr("src AS user_id", "dst AS author_id")
    targets = materialize(
        holdout_reactions.join(follows, ["user_id", "author_id"], "left_semi").select(
            "user_id", "post_id"
        )
    )
    viewers = Saved(targets.groupBy("user_id").agg(count("*").alias("targets")))

    trial_structs = (
        struct(lit(trial_id), lit(float(decay)))
        for trial_id, decay in enumerate(decays, 1)
    )
    trials = inline(
        array(*trial_structs).cast("array<struct<trial_id bigint, decay double>>")
    )
    viewer_edges = skew_safe_lookup(
        edges, viewers.rows.selectExpr("user_id AS src"), "src", "left_semi"
    )
    feeds = _build_feeds(
        viewer_edges,
        _apply_time_decay(posts_with_age.select("*", trials), col("decay")),
        k,
        "trial_id",
    )
    hits = (
        feeds.join(targets, ["user_id", "post_id"], "left_semi")
        .join(viewers.rows, "user_id")
        .groupBy("trial_id")
    )
    hits = hits.agg(
        count("*").alias("hits"), F.sum(1 / col("targets")).alias("recalled")
    )
    return (
        edges.sparkSession.range(1)
        .select(trials)
        .join(hits, "trial_id", "left")
        .select(
            "trial_id",
            "decay",
            lit(viewers.count).cast("long").alias("evaluated_users"),
            zeroifnull("hits").alias("total_hits"),
            (zeroifnull("hits") / (k * max(viewers.count, 1))).alias("precision_at_k"),
            (zeroifnull("recalled") / max(viewers.count, 1)).alias("recall"),
            (row_number().over(Window.orderBy(desc("hits"), "trial_id")) == 1).alias(
                "is_best"
            ),
        )
    )


def interaction_graph(
    connections: DataFrame, posts: DataFrame, interactions: DataFrame
) -> DataFrame:
    """Build a directed edge list without self-loops, weighted by connections and by reactions to the target's posts."""
    count_cols = {f"{kind}s": kind for kind in REACTION_WEIGHTS}
    reaction_counts = (
        reactions(interactions)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id", "post_id")
        .agg(
            *(
                count_if(col("interaction_type") == kind).alias(name)
                for name, kind in count_cols.items()
            )
        )
    )
    reaction_edges = skew_safe_lookup(
        reaction_counts, authors(posts), "post_id"
    ).selectExpr("user_id AS src", "author_id AS dst", *count_cols)
    edges = (
        unit_weight_edges(connections)
        .withColumnRenamed("weight", "connection_rows")
        .unionByName(reaction_edges, allowMissingColumns=True)
        .filter(col("src") != col("dst"))
        .groupBy("src", "dst")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ["connection_rows", *count_cols]
            )
        )
    )
    reaction_total = sum(
        col(name) * REACTION_WEIGHTS[kind] for name, kind in count_cols.items()
    )
    return edges.withColumn("weight", col("connection_rows") + reaction_total)
