"""Click-through prediction for recommendation impressions."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asinh,
    col,
    desc,
    log1p,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from kithnet.functions.experiment import CLICK, IMPRESSION, is_interaction_type
from kithnet.functions.times import timestamp_literal, shift_timestamp
from kithnet.graph.edges import degrees
from kithnet.graph.paths import paths_between
from kithnet.models.logistic import LogisticModel
from kithnet.operators.experiment import (
    ARM,
    ATTRIBUTION_WINDOW,
    dated_pairs,
    list_positions,
)
from kithnet.operators.ranking import running_max
from kithnet.operators.serving import PAIR_KEY
from kithnet.operators.skew import HotKeys, skew_safe_lookup
from kithnet.sources.scratch import materialize
from kithnet.weights import TREATMENT


def click_features() -> dict[str, Column]:
    """Return the model's feature expressions. None of them is derived from clicks."""
    count_cols = ("list_position", "mutual_friends", "out_degree", "in_degree")
    return {
        "is_stored": col("list_position").isNotNull(),
        "is_first": col("list_position").eqNullSafe(1),
        "is_treatment": col(ARM).eqNullSafe(TREATMENT),
        "score": asinh(zeroifnull("score")),
        **{name: log1p(zeroifnull(name)) for name in count_cols},
    }


def label_impressions(engagements: DataFrame) -> DataFrame:
    """Label each impression with `clicked`: whether the same pair has a click within the attribution window."""
    events = dated_pairs(engagements).filter(is_interaction_type(IMPRESSION, CLICK))
    # In descending time order, the running max of the negated click timestamp gives the next click.
    negated_click_ts = when(is_interaction_type(CLICK), -unix_micros("logged_at"))
    timeline = running_max(
        events,
        PAIR_KEY,
        [desc("logged_at"), is_interaction_type(CLICK).desc(), "id"],
        negated_click_ts,
        "next_click",
    )
    clicked = timestamp_micros(-col("next_click")) <= shift_timestamp(
        "logged_at", ATTRIBUTION_WINDOW
    )
    impressions = timeline.filter(is_interaction_type(IMPRESSION))
    return impressions.select(
        "id", *PAIR_KEY, ARM, "logged_at", clicked.eqNullSafe(True).alias("clicked")
    )


def enrich_impressions(
    impressions: DataFrame, recommendations: DataFrame, edges: DataFrame
) -> DataFrame:
    """Add the columns required by `click_features`, computed once per distinct pair."""
    pairs = materialize(impressions.select(*PAIR_KEY).distinct())
    user_degrees = materialize(degrees(edges))
    path_counts = (
        paths_between(pairs.toDF("src", "dst"), edges, user_degrees)
        .groupBy("src", "dst")
        .count()
    )
    features = pairs.join(list_positions(recommendations), PAIR_KEY, "left")
    features = features.join(
        path_counts.toDF(*PAIR_KEY, "mutual_friends"), PAIR_KEY, "left"
    )
    for join_key, degree_col in zip(PAIR_KEY, ("out_degree", "in_degree"), strict=True):
        features = HotKeys.of(pairs, join_key).join(
            features,
            user_degrees.selectExpr(f"user_id AS {join_key}", degree_col),
            join_key,
            "left",
        )
    return skew_safe_lookup(impressions, features, PAIR_KEY)


def predict_clicks(
    engagements: DataFrame,
    recommendations: DataFrame,
    edges: DataFrame,
    test_start: datetime,
    model_path: str,
) -> DataFrame:
    """Train on impressions whose attribution window closed before `test_start`, save the model and score all impressions."""
    impressions = materialize(
        enrich_impressions(
            materialize(label_impressions(engagements)), recommendations, edges
        )
    )
    train = impressions.filter(
        col("logged_at") < timestamp_literal(test_start - ATTRIBUTION_WINDOW)
    )
    model = LogisticModel.fit(train, click_features(), "clicked")
    model.save(impressions.sparkSession, model_path)
    is_test = (col("logged_at") >= timestamp_literal(test_start)).alias("is_test")
    return impressions.select(
        col("id").alias("impression_id"),
        "clicked",
        is_test,
        model.probability(click_features()),
    )
