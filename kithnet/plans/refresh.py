"""End-to-end batch pipeline, from raw files to served recommendations.

Stages run in order and the first failure aborts the run. The serving tables are updated in a single commit, and every
stage overwrites its own output, so a failed run can safely be rerun. The raw files are never modified.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from kithnet import tables
from kithnet.functions.experiment import variant_of
from kithnet.functions.scores import or_zero
from kithnet.operators.serving import get_served_recommendations
from kithnet.plans.loading import export_cache, load_serving_tables
from kithnet.plans.scoring import (
    publish_recommendations,
    publish_user_metrics,
    read_edges,
)
from kithnet.plans.tuning import evaluate, build_holdout, tune
from kithnet.sources.scratch import scratch_scope
from kithnet.sources.store import Snapshot
from kithnet.sources.weight_files import weights_table
from kithnet.weights import Weights
from kithnet.workspace import CACHE, RECOMMENDATIONS, Workspace


def _load_serving_tables(workspace: Workspace) -> Snapshot:
    snapshot = load_serving_tables(workspace)
    export_cache(snapshot.read(tables.RECOMMENDATIONS), workspace.output_path(CACHE))
    return snapshot


def served_lists(snapshot: Snapshot) -> DataFrame:
    """Return each user's top ten stored recommendations, with the recommended account's name and PageRank."""
    top_recs = get_served_recommendations(
        snapshot.read(tables.RECOMMENDATIONS),
        snapshot.read(tables.PROFILES),
        decimals=9,
    )
    return top_recs.select(
        "user_id",
        "list_position",
        "recommended_user_id",
        "name",
        "pagerank_score",
        "score",
    )


def renew(workspace: Workspace, as_of: date) -> Snapshot:
    """Publish features, ranks and recommendations, load them and export the cache. Returns the store snapshot."""
    publish_recommendations(workspace, as_of, by_user=True)
    return _load_serving_tables(workspace)


def refresh(workspace: Workspace, as_of: date) -> DataFrame:
    """Refresh the published outputs and serving tables with `renew`, and return each user's top recommendations."""
    return served_lists(renew(workspace, as_of))


def release(
    workspace: Workspace, run_time: datetime, trials: Mapping[int, Weights]
) -> DataFrame:
    """Tune the control arm, run a refresh and evaluate the weights. Returns a report with one row per arm."""
    with scratch_scope(workspace.spark):
        edges = read_edges(workspace)
        publish_user_metrics(workspace, run_time.date(), edges)
        holdout = build_holdout(workspace, edges)
        tune(workspace, trials, holdout=holdout)
        publish_recommendations(workspace, edges=edges, by_user=True)
        snapshot = _load_serving_tables(workspace)
        eval_metrics = evaluate(workspace, run_time, holdout=holdout)

    arm_column = "experiment_variant"
    generated_stats = (
        workspace.read_published(RECOMMENDATIONS)
        .groupBy(arm_column)
        .agg(count("*").alias("generated_rows"))
    )
    serving_stats = snapshot.read(tables.RECOMMENDATIONS).groupBy(variant_of())
    serving_stats = serving_stats.agg(
        count("*").alias("served_rows"),
        count_distinct("user_id").alias("cache_keys"),
        F.sum("score").alias("score_sum"),
    )
    report = weights_table(workspace.spark, workspace.weights())
    for metrics in (generated_stats, serving_stats, eval_metrics):
        report = report.join(metrics, arm_column, "left")
    totals = map(or_zero, ["generated_rows", "served_rows", "cache_keys", "score_sum"])
    return report.select(
        arm_column, *Weights._fields, *totals, "precision_at_k", "recall"
    )
