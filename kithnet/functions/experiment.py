"""Column expressions for A/B test arm assignment and click-through rate."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, count_if, when

from kithnet.weights import CONTROL, TREATMENT

IMPRESSION, CLICK = "impression", "click"


def choose_by_arm(
    id_column: str, control: Column | float | str, treatment: Column | float | str
) -> Column:
    """Select a value by experiment arm: `control` for even ids, `treatment` otherwise."""
    return when(col(id_column) % 2 == 0, control).otherwise(treatment)


def variant_of(id_column: str = "user_id") -> Column:
    """Return the name of the user's experiment arm, aliased as `experiment_variant`."""
    return choose_by_arm(id_column, CONTROL, TREATMENT).alias("experiment_variant")


def is_interaction_type(*types: str) -> Column:
    """Check whether `interaction_type` exactly matches one of the given types."""
    return col("interaction_type").isin(*types)


def engagement_counts() -> tuple[Column, Column]:
    """Return aggregate expressions that count `impressions` and `clicks`."""
    return count_if(is_interaction_type(IMPRESSION)).alias("impressions"), count_if(
        is_interaction_type(CLICK)
    ).alias("clicks")


def ctr_percentage(clicks: Column, impressions: Column) -> Column:
    """Return the click-through rate as a percentage rounded to two decimals, or 0 if there are no impressions.

    Integer division makes half-up rounding exact, so 1 in 32 gives 3.13 rather than 3.12.
    """
    basis_points = call_function("div", clicks * 20_000 + impressions, impressions * 2)
    return when(impressions > 0, basis_points / 100).otherwise(0.0)
