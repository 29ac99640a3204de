"""Incremental updates to the serving tables for connections made between batch refreshes.

When `user_a` connects to `user_b`, the influence of `user_b` increases, `user_a` inherits the top recommendations
of `user_b` at a fraction of their scores, and both users' cached lists are invalidated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from kithnet.functions.experiment import choose_by_arm
from kithnet.functions.scores import score_sort_key, or_zero
from kithnet.functions.times import DAY, EPOCH, timestamp_literal, utc_date
from kithnet.operators.parsing import OK
from kithnet.operators.ranking import with_rank
from kithnet.operators.serving import PAIR_KEY, cache_key, top_n_per_user
from kithnet.operators.skew import (
    HotKeys,
    is_broadcastable,
    skew_safe_lookup,
    prefilter_by_join_key,
)
from kithnet.sources.scratch import materialize
from kithnet.weights import ArmWeights

# Increment to the target's influence score for each new connection.
INFLUENCE_STEP = 0.02

# Number of recommendations inherited per new connection, and the decimal places used to compare their scores.
INHERITED_ROWS = 5
INHERITANCE_DECIMALS = 9


def find_skewed_accounts(
    recommendations: DataFrame, events: DataFrame, n: int = INHERITED_ROWS
) -> HotKeys:
    """Find accounts with too many events or recommendations for one task, including rows the events may add."""
    endpoints = events.select(explode(array("user_b", *["user_a"] * n)))
    return HotKeys.of(recommendations.select("user_id").union(endpoints), "user_id")


def account_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, busy: HotKeys | None
) -> DataFrame:
    """Run a skew-safe lookup by account. Pass `busy` from `find_skewed_accounts` to skip scanning `df` for hot keys."""
    if busy is None or is_broadcastable(lookup_df):
        return skew_safe_lookup(df, lookup_df, key, how)
    return busy.join(df, prefilter_by_join_key(lookup_df, df, key), key, how)


def validate_events(
    events: DataFrame, profiles: DataFrame, busy: HotKeys | None = None
) -> DataFrame:
    """Add a `status`: 'null_id', 'unknown_user' if `user_a` has no profile, or 'ok'."""
    known_users = profiles.selectExpr("user_id AS user_a", "true AS _known")
    status = (
        when(isnull("user_a") | isnull("user_b"), "null_id")
        .when(isnull("_known"), "unknown_user")
        .otherwise(OK)
    )
    return account_lookup(events, known_users, "user_a", "left", busy).select(
        *events.columns, status.alias("status")
    )


def increment_influence(
    profiles: DataFrame, events: DataFrame, delta: float = INFLUENCE_STEP
) -> DataFrame:
    """Increment each profile's score by `delta` per event that targets it, and add the count as `events_applied`."""
    counts = events.groupBy(col("user_b").alias("user_id")).agg(
        count("*").alias("events_applied")
    )
    joined = profiles.join(counts, "user_id", "left").select(
        *profiles.columns, or_zero("events_applied")
    )
    return joined.withColumn(
        "pagerank_score", col("pagerank_score") + delta * col("events_applied")
    )


def stale_keys(events: DataFrame) -> DataFrame:
    """Return the cache keys of both event endpoints, each with its invalidation count and latest invalidation time."""
    endpoints = events.selectExpr(
        "explode(array_distinct(array(user_a, user_b))) AS user_id", "landed_at"
    )
    return endpoints.groupBy(cache_key("user_id")).agg(
        count("*").alias("invalidations"),
        F.max("landed_at").alias("last_invalidated_at"),
    )


def total_score() -> Column:
    """Sum a pair's stored score and its deltas. The result is null if any of them is null."""
    return when(count("score") == count("*"), F.sum("score")).alias("score")


def with_inheritance_share(
    events: DataFrame, weights: ArmWeights = ArmWeights()
) -> DataFrame:
    """Add the `share` of a score that `user_a` inherits: the mutual-friend weight of their experiment arm."""
    return events.withColumn(
        "share",
        choose_by_arm("user_a", weights.control.w_mutual, weights.treatment.w_mutual),
    )


def get_target_recommendations(
    events: DataFrame, recommendations: DataFrame, busy: HotKeys | None = None
) -> DataFrame:
    """Return the stored recommendations of the events' target accounts (`user_b`)."""
    targets = events.selectExpr("user_b AS user_id").distinct()
    return account_lookup(recommendations, targets, "user_id", "left_semi", busy)


def collect_top_recommendations(recommendations: DataFrame, n: int) -> DataFrame:
    """Collect each user's top n recommendations with non-null scores into a `legacy` array, keyed by `user_b`."""
    top_recs = top_n_per_user(
        recommendations.filter(col("score").isNotNull()), n, INHERITANCE_DECIMALS
    )
    recs_array = collect_list(struct("recommended_user_id", "score")).alias("legacy")
    return top_recs.groupBy(col("user_id").alias("user_b")).agg(recs_array)


def inherit_recommendations(events: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `legacy` into score deltas for `user_a`, scaled by `share` and excluding self-recommendations."""
    exploded = events.selectExpr(
        *passthrough_cols, "user_a AS user_id", "share", "inline(legacy)"
    )
    return exploded.filter("user_id != recommended_user_id").selectExpr(
        *passthrough_cols, *PAIR_KEY, "score * share AS score"
    )


def propagate_recommendations(
    recommendations: DataFrame,
    events: DataFrame,
    n: int = INHERITED_ROWS,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Compute each pair's score delta, with all events inheriting from the same snapshot of `recommendations`.

    Events must have a `share`. If they should see each other's effects, use `inheritance.propagate_in_order`.
    """
    pairs = events.groupBy("user_a", "user_b").agg(F.sum("share").alias("share"))
    pairs_with_recs = account_lookup(
        pairs,
        collect_top_recommendations(
            get_target_recommendations(events, recommendations, busy), n
        ),
        "user_b",
        "inner",
        busy,
    )
    return (
        inherit_recommendations(pairs_with_recs).groupBy(*PAIR_KEY).agg(total_score())
    )


def arrival_day() -> Column:
    """Return the UTC date of `landed_at` as days since the epoch."""
    return unix_date(utc_date("landed_at"))


def list_arrival_days(events: DataFrame) -> list[int]:
    """Return the events' distinct arrival days in ascending order."""
    return events.agg(sort_array(collect_set(arrival_day()))).first()[0]


def additions_by_day(
    recommendations: DataFrame,
    events: DataFrame,
    n: int = INHERITED_ROWS,
    busy: HotKeys | None = None,
) -> DataFrame:
    """Compute daily score deltas by applying events, which must have a `share`, to the start-of-day snapshot.

    Returns one row per day and pair: the day's start as `landed_at`, the pair, and the `score` delta.
    """
    deltas = recommendations.limit(0).select(
        timestamp_seconds(lit(0)).alias("landed_at"), *PAIR_KEY, "score"
    )
    for day in list_arrival_days(events):
        snapshot = accumulate_recommendations(recommendations, deltas.drop("landed_at"))
        daily_deltas = propagate_recommendations(
            snapshot, events.filter(arrival_day() == day), n, busy
        )
        deltas = materialize(
            deltas.unionByName(
                daily_deltas.withColumn(
                    "landed_at", timestamp_literal(EPOCH + day * DAY)
                )
            )
        )
    return deltas


def accumulate_recommendations(
    current: DataFrame, deltas: DataFrame, changed_only: bool = False
) -> DataFrame:
    """Upsert score deltas, incrementing existing pairs and inserting new ones. `changed_only` omits untouched rows."""
    upserted = (
        current.join(deltas, PAIR_KEY, "left_semi")
        .unionByName(deltas)
        .groupBy(*PAIR_KEY)
        .agg(total_score())
    )
    return (
        upserted
        if changed_only
        else current.join(deltas, PAIR_KEY, "left_anti").unionByName(upserted)
    )


def score_drift(
    live_profiles: DataFrame, ranks: DataFrame, decimals: int = 12
) -> DataFrame:
    """Rank scored accounts by live score and by fresh PageRank, and add the positions each would gain on refresh."""
    live = live_profiles.filter("pagerank_score IS NOT NULL").selectExpr(
        "user_id", "pagerank_score AS live_score"
    )
    scores = materialize(
        live.join(ranks.withColumnRenamed("pagerank", "batch_score"), "user_id")
    )
    for source in ("live", "batch"):
        scores = with_rank(
            scores,
            score_sort_key(col(f"{source}_score"), decimals),
            f"{source}_position",
        )
    return scores.withColumn(
        "position_gain", col("live_position") - col("batch_position")
    )
