"""Approximate monitoring metrics from mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from kithnet.functions.experiment import variant_of
from kithnet.functions.times import utc_date
from kithnet.operators.posts import authors

# 2^13 HyperLogLog registers give a standard error of about 1%.
AUDIENCE_PRECISION = 13

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def audience_estimates(posts: DataFrame, interactions: DataFrame) -> DataFrame:
    """Count interactions and estimate monthly and cumulative distinct users per author and UTC month.

    Users are pre-aggregated into per-post sketches before the join, so a viral post is only one row per month.
    """
    post_sketches = (
        interactions.filter(
            "user_id IS NOT NULL AND post_id IS NOT NULL AND created_at IS NOT NULL"
        )
        .groupBy("post_id", trunc(utc_date("created_at"), "month").alias("month_start"))
        .agg(
            count("*").alias("interactions"),
            hll_sketch_agg("user_id", AUDIENCE_PRECISION).alias("people"),
        )
    )
    author_sketches = (
        post_sketches.join(authors(posts), "post_id")
        .groupBy("author_id", "month_start")
        .agg(
            F.sum("interactions").alias("interactions"),
            hll_union_agg("people").alias("people"),
        )
    )
    cumulative_sketch = hll_union_agg("people").over(
        Window.partitionBy("author_id").orderBy("month_start")
    )
    return author_sketches.select(
        "author_id",
        "month_start",
        "interactions",
        hll_sketch_estimate("people").alias("audience"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_audience"),
    )


def score_quantiles(
    recommendations: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Return the non-null score count and approximate score percentiles for each experiment arm."""
    quantiles = percentile_approx(
        "score", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    arm_stats = (
        recommendations.filter(col("score").isNotNull())
        .groupBy(variant_of())
        .agg(
            count("*").alias("score_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("scores"),
        )
    )
    exploded = arm_stats.select("*", explode("scores").alias("percentile", "score"))
    return exploded.select("experiment_variant", "percentile", "score_count", "score")


def heavy_hitters(
    interactions: DataFrame, min_share: float = 0.01, min_count: int = 10
) -> DataFrame:
    """Find posts with at least `min_share` of a UTC day's interactions and at least `min_count` interactions that day.

    Only the daily frequent-items sketches are shuffled. They are sized to keep the count error under 5% of
    the threshold, and posts within 10% of the threshold are also reported to avoid false negatives.
    """
    k = round(2 / min_share)
    max_items_tracked = round(60 / min_share)
    daily_top_k = (
        interactions.filter("post_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("log_date"))
        .agg(
            count("*").alias("day_rows"),
            expr(f"approx_top_k(post_id, {k}, {max_items_tracked}) AS frequent"),
        )
    )
    threshold = greatest(col("day_rows") * min_share, lit(min_count))
    return (
        daily_top_k.select("log_date", "day_rows", inline("frequent"))
        .filter(col("count") >= 0.9 * threshold)
        .selectExpr("log_date", "item AS post_id", "day_rows", "count AS interactions")
    )
