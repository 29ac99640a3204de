"""Jobs that evaluate the recommender on held-out connections and tune its weights."""

import json
import logging
from collections.abc import Mapping
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame

from kithnet.graph.edges import materialize_edges
from kithnet.operators.evaluation import (
    EdgeSplit,
    Holdout,
    K,
    evaluate_holdout,
    split_edges,
    tune_weights,
)
from kithnet.sources.files import write_snapshot
from kithnet.sources.filesystem import Location
from kithnet.sources.scratch import scratch_scope
from kithnet.sources.weight_files import save_weights
from kithnet.weights import CONTROL, ArmWeights, Weights
from kithnet.workspace import USER_METRICS, Workspace

log = logging.getLogger(__name__)


def build_holdout(workspace: Workspace, edges: DataFrame | None = None) -> Holdout:
    """Hold out 20% of the connections and build candidates from the training edges and published user metrics."""
    split = EdgeSplit.of(
        materialize_edges(workspace.read_raw("connections")) if edges is None else edges
    )
    log.info(
        "Training on %d edges and testing on %d", split.train_count, split.test_count
    )
    return split.holdout(workspace.read_published(USER_METRICS))


def record_evaluation(
    metrics: DataFrame, weights: ArmWeights, k: int, run_time: datetime, path: str
) -> None:
    """Overwrite `latest.json` under `path` and add the same record to `history` as a single-line JSON file."""
    arm_metrics = (row.asDict() for row in metrics.take(len(weights)))
    record = {
        "k": k,
        "variants": dict(
            sorted((arm.pop("experiment_variant"), arm) for arm in arm_metrics)
        ),
        "timestamp": run_time.isoformat(),
        "weights": {arm: values._asdict() for arm, values in weights._asdict().items()},
    }
    output_dir = Location(metrics.sparkSession, path)
    line = json.dumps(record) + "\n"
    (
        output_dir
        / f"history/{run_time:%Y%m%dT%H%M%S}-{sha256(line.encode()).hexdigest()[:8]}.json"
    ).replace_text(line)
    (output_dir / "latest.json").replace_text(json.dumps(record, indent=4) + "\n")


def evaluate(
    workspace: Workspace, run_time: datetime, k: int = K, holdout: Holdout | None = None
) -> DataFrame:
    """Evaluate each arm's current weights on held-out connections and record the run. Returns the metrics."""
    weights = workspace.weights()
    with scratch_scope(workspace.spark):
        metrics = evaluate_holdout(holdout or build_holdout(workspace), weights, k)
        metrics = write_snapshot(metrics, workspace.output_path("evaluation/metrics"))
    record_evaluation(
        metrics, weights, k, run_time, workspace.output_path("evaluation")
    )
    return metrics


def tune(
    workspace: Workspace,
    trials: Mapping[int, Weights],
    k: int = K,
    holdout: Holdout | None = None,
) -> DataFrame:
    """Evaluate each weight vector and save the best by precision@k for the control arm. Returns one row per trial."""
    with scratch_scope(workspace.spark):
        results = tune_weights(holdout or build_holdout(workspace), trials, k)
        results = write_snapshot(results, workspace.output_path("tuning"))
    if best_trial := results.filter("is_best").first():
        log.info(
            "Trial %d wins with a precision of %.4f",
            best_trial.trial_id,
            best_trial.precision_at_k,
        )
        save_weights(
            workspace.spark,
            trials[best_trial.trial_id],
            workspace.weights_path(CONTROL),
        )
    return results


def publish_split(connections: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the training and test connections, including duplicates, as two tables under `path`, and return them."""
    train, test = split_edges(connections)
    return write_snapshot(train, f"{path}/train"), write_snapshot(test, f"{path}/test")
