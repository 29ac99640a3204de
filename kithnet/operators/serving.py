"""Upserts, ranked lists and reports for the serving tables.

`profiles` has one row per account: `user_id`, `name`, `username` and `pagerank_score`.
`recommendations` has one row per pair: `user_id`, `recommended_user_id` and `score`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    asc,
    coalesce,
    col,
    collate,
    collect_list,
    concat,
    count,
    desc,
    format_string,
    from_json,
    isnull,
    lit,
    nullif,
    posexplode,
    struct,
    substring,
    to_json,
    transform,
    upper,
    when,
)

from kithnet.functions.experiment import variant_of
from kithnet.functions.scores import score_sort_key
from kithnet.graph.edges import drop_null_endpoints
from kithnet.operators.ranking import global_top_n, running_sum, top_n
from kithnet.operators.skew import HotKeys, skew_safe_lookup, filter_known_keys

PAIR_KEY = ["user_id", "recommended_user_id"]

# Key prefix, list length and TTL of each user's cached recommendations.
CACHE_KEY_PREFIX = "recs:"
CACHED_LIST_LENGTH = 5
CACHE_TTL_SECONDS = 3600


def recommendation_sort_order(decimals: int | None = None) -> list[Column]:
    """Return the sort order: score descending, nulls last, then id ascending. `decimals` sets the score precision."""
    score = col("score") if decimals is None else score_sort_key(col("score"), decimals)
    return [score.desc(), asc("recommended_user_id")]


def cache_key(user_id: Column | str) -> Column:
    return concat(lit(CACHE_KEY_PREFIX), user_id).alias("cache_key")


def influence_profiles(ranks: DataFrame, users: DataFrame) -> DataFrame:
    """Join PageRank scores to users to build profiles. Null or unmatched names default to an empty string."""
    return ranks.join(users, "user_id", "left").selectExpr(
        "user_id",
        "coalesce(name, '') AS name",
        "coalesce(username, '') AS username",
        "pagerank AS pagerank_score",
    )


def restrict_to_users(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose `user_id` exists in `users`. `recommended_user_id` is not validated."""
    return filter_known_keys(recommendations, users, "user_id")


def _upsert(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    return current.join(incoming, key, "left_anti").unionByName(incoming)


def upsert_users(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the incoming profiles by `user_id`, leaving other rows unchanged."""
    return _upsert(current, incoming, ["user_id"])


def upsert_recommendations(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert the score of each incoming pair, leaving other rows unchanged."""
    return _upsert(current, incoming, PAIR_KEY)


def users_with_recommendations(recommendations: DataFrame) -> DataFrame:
    """Return the distinct ids of users who have recommendations."""
    return recommendations.select("user_id").distinct()


def top_n_per_user(
    recommendations: DataFrame, n: int = CACHED_LIST_LENGTH, decimals: int | None = None
) -> DataFrame:
    """Return the top n recommendations per user, with `list_position`."""
    return top_n(recommendations, ["user_id"], recommendation_sort_order(decimals), n)


def top_influencers(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the profiles with the highest PageRank scores, with `list_position`."""
    return global_top_n(profiles, [desc("pagerank_score"), "user_id"], limit)


def leaderboard(profiles: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top influencers with `percent_of_best`, which is 0 for a null score or a non-positive maximum."""
    max_score = F.max("pagerank_score").over(Window.orderBy("list_position"))
    percent = when(max_score > 0, 100 * col("pagerank_score") / max_score)
    return top_influencers(profiles, limit).withColumn(
        "percent_of_best", coalesce(percent, lit(0.0))
    )


def top_recommendations(recommendations: DataFrame, limit: int = 100) -> DataFrame:
    """Return the highest-scoring pairs across all users, with `list_position`."""
    return global_top_n(recommendations, [desc("score"), *PAIR_KEY], limit)


def get_served_recommendations(
    recommendations: DataFrame,
    profiles: DataFrame,
    user_ids: Sequence[int] | None = None,
    limit: int = 10,
    decimals: int | None = None,
) -> DataFrame:
    """Return the top recommendations for `user_ids`, or all users, with the experiment arm and recommended profile.

    Accounts without a profile are filtered out first, so they don't count towards the limit.
    """
    if user_ids is not None:
        recommendations = recommendations.filter(col("user_id").isin(list(user_ids)))
    accounts = profiles.withColumnRenamed("user_id", "recommended_user_id")
    hot_keys = HotKeys.of(recommendations, "recommended_user_id")
    valid_recs = filter_known_keys(recommendations, accounts, "recommended_user_id")
    # Join profiles after ranking to avoid carrying their columns through the sort.
    enriched = hot_keys.join(
        top_n_per_user(valid_recs, limit, decimals), accounts, "recommended_user_id"
    )
    return enriched.select(
        "user_id", "list_position", variant_of(), *accounts.columns, "score"
    )


def recommendation_payloads(
    recommendations: DataFrame,
    n: int = CACHED_LIST_LENGTH,
    ttl_seconds: int = CACHE_TTL_SECONDS,
) -> DataFrame:
    """Build one cache entry per user: a key, the top n recommendations as a JSON array, and a TTL."""
    entries = array_sort(
        collect_list(struct("list_position", "recommended_user_id", "score"))
    )
    elements = transform(entries, lambda entry: entry.dropFields("list_position"))
    user_lists = (
        top_n_per_user(recommendations, n)
        .groupBy("user_id")
        .agg(elements.alias("elements"))
    )
    payload = to_json("elements", {"ignoreNullFields": "false"})
    return user_lists.select(
        cache_key("user_id"),
        payload.alias("value"),
        lit(ttl_seconds).alias("ttl_seconds"),
    )


def refresh_payloads(
    entries: DataFrame, recommendations: DataFrame, stale_keys: DataFrame
) -> DataFrame:
    """Rebuild the entry for each distinct stale `cache_key`, leaving other entries unchanged.

    Stale entries with no remaining recommendations are dropped.
    """
    affected = skew_safe_lookup(
        recommendations.select("*", cache_key("user_id")),
        stale_keys,
        "cache_key",
        "left_semi",
    )
    return entries.join(stale_keys, "cache_key", "left_anti").unionByName(
        recommendation_payloads(affected)
    )


def parse_payloads(entries: DataFrame) -> DataFrame:
    """Parse cached JSON payloads and explode them into one row per recommendation."""
    elements = from_json(
        "value", "array<struct<recommended_user_id bigint, score double>>"
    )
    return entries.select("cache_key", "ttl_seconds", posexplode(elements)).selectExpr(
        "cache_key", "pos + 1 AS list_position", "col.*", "ttl_seconds"
    )


def display_profiles(profiles: DataFrame) -> DataFrame:
    """Format each profile for display: a non-empty name and handle, initials and a score."""

    def with_id_fallback(column: str, prefix: str) -> Column:
        return coalesce(nullif(column, lit("")), concat(lit(prefix), "user_id"))

    # The UNICODE collation makes upper-casing independent of the JVM locale.
    initials = upper(collate(substring(with_id_fallback("name", "U"), 1, 2), "UNICODE"))
    score = col("pagerank_score")
    return profiles.select(
        "user_id",
        with_id_fallback("name", "User ").alias("display_name"),
        with_id_fallback("username", "user").alias("handle"),
        collate(initials, "UTF8_BINARY").alias("initials"),
        when(score.isNotNull(), format_string("%.4f", F.round(score, 4))).alias(
            "score_text"
        ),
    )


def classify_staleness(
    recommendations: DataFrame, users: DataFrame, connections: DataFrame
) -> DataFrame:
    """Add a `verdict` to each row: 'self', 'closed_account', 'connected' or, if none applies, 'kept'."""
    flagged = recommendations
    for column in PAIR_KEY:
        open_accounts = users.selectExpr(
            f"user_id AS {column}", f"true AS open_{column}"
        )
        flagged = HotKeys.of(recommendations, column).join(
            flagged, open_accounts, column, "left"
        )
    edges = drop_null_endpoints(connections).selectExpr(
        "user_a AS user_id", "user_b AS recommended_user_id", "true AS linked"
    )
    status = (
        when(col("user_id") == col("recommended_user_id"), "self")
        .when(
            isnull("open_user_id") | isnull("open_recommended_user_id"),
            "closed_account",
        )
        .when(col("linked"), "connected")
        .otherwise("kept")
    )
    return flagged.join(edges.distinct(), PAIR_KEY, "left").select(
        *PAIR_KEY, "score", status.alias("verdict")
    )


def exposure_metrics(
    recommendations: DataFrame, profiles: DataFrame, n: int = CACHED_LIST_LENGTH
) -> DataFrame:
    """Compute per-arm coverage and exposure inequality of known accounts across all users' top n recommendations.

    The Gini index is computed from the exposure histogram: in the sum of all pairwise differences, an account's
    exposure is added once per less-exposed account and subtracted once per more-exposed account.
    """
    num_accounts = profiles.count()
    histogram = (
        top_n_per_user(recommendations, n)
        .groupBy(variant_of(), "recommended_user_id")
        .agg(count("*").alias("shown"))
        .join(
            profiles.selectExpr("user_id AS recommended_user_id"),
            "recommended_user_id",
            "left_semi",
        )
        .groupBy("experiment_variant", "shown")
        .agg(count("*").alias("accounts"))
    )
    cumulative = running_sum(
        histogram, ["experiment_variant"], [desc("shown")], col("accounts"), "at_least"
    )
    slots = col("shown") * col("accounts")
    num_above = col("at_least") - col("accounts")
    num_below = num_accounts - col("at_least")
    return cumulative.groupBy("experiment_variant").agg(
        F.sum(slots).alias("slots"),
        F.sum("accounts").alias("exposed_accounts"),
        (F.sum("accounts") / num_accounts).alias("coverage"),
        (F.max("shown") / F.sum(slots)).alias("top_share"),
        (
            F.sum(slots * (num_below - num_above).cast("double"))
            / num_accounts
            / F.sum(slots)
        ).alias("gini"),
    )
