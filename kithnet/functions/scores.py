"""Column expressions for computing and comparing scores."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, rint, when

# Weight of each reaction type in a post's engagement score.
REACTION_WEIGHTS = {"like": 1, "comment": 2, "share": 3}

# PageRank values are very small, so scale them to match the other ranking features.
PAGERANK_SCALE = 100


def reaction_weight() -> Column:
    """Return the weight for `interaction_type`, or null if the type is not in `REACTION_WEIGHTS`."""
    interaction_type = col("interaction_type")
    return coalesce(
        *(
            when(interaction_type == name, weight)
            for name, weight in REACTION_WEIGHTS.items()
        )
    )


def ranking_features(path_count: Column | str = "mutual_friends") -> list[Column]:
    """Return a candidate's four ranking features, in the same order as their weights."""
    mutual_friends = col(path_count) if isinstance(path_count, str) else path_count
    return [
        mutual_friends,
        col("pagerank") * PAGERANK_SCALE,
        col("activity"),
        col("recency"),
    ]


def ranking_score(
    weights: Sequence[Column | float], path_count: Column | str = "mutual_friends"
) -> Column:
    """Return the weighted sum of a candidate's four ranking features."""
    first, *rest = (
        feature * weight
        for feature, weight in zip(ranking_features(path_count), weights, strict=True)
    )
    return sum(rest, first)


def score_sort_key(score: Column, decimals: int = 9) -> Column:
    """Return a rounded sort key so that scores differing only by floating-point summation error tie."""
    return rint(score * 10.0**decimals)


def or_zero(name: str) -> Column:
    """Replace nulls with 0 in a numeric column, preserving its name."""
    return coalesce(name, lit(0)).alias(name)
