"""Offline evaluation of recommendations and tuning of ranking weights.

`predictions` has `user_id`, `recommended_user_id` and `score`. `ground_truth` has the distinct pairs that actually
connected, with the same two id columns.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    log2,
    row_number,
    sequence,
    size,
    when,
    zeroifnull,
)

from kithnet.functions.experiment import variant_of
from kithnet.functions.hashing import SEED, is_held_out
from kithnet.functions.scores import or_zero
from kithnet.graph.edges import drop_null_endpoints
from kithnet.graph.pagerank import PUBLISHED_ITERATIONS, pagerank
from kithnet.operators.candidates import Candidates, Weighting, per_arm, per_trial
from kithnet.operators.serving import PAIR_KEY, top_n_per_user
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import Saved, materialize
from kithnet.weights import ArmWeights, Weights

K = 10

# Batch size for weight sweeps. Each trial adds literals to the query plan and another copy of the candidate rows.
TRIALS_PER_PASS = 50


def is_test_pair(
    src_col: str, dst_col: str, fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Return whether an account pair is held out. Duplicate and reverse edges are assigned to the same split."""
    return is_held_out(
        least(src_col, dst_col),
        greatest(src_col, dst_col),
        fraction=fraction,
        seed=seed,
    )


def split_edges(
    connections: DataFrame,
    test_fraction: float = 0.2,
    seed: int = SEED,
    method: str = "hash",
) -> tuple[DataFrame, DataFrame]:
    """Split connections into training and test sets.

    'hash' is deterministic and never puts an account pair in both sets. 'random' samples each row independently, so
    it depends on partitioning and can leak duplicate edges into the training set.
    """
    valid_connections = drop_null_endpoints(connections)
    if method == "random":
        train, test = valid_connections.randomSplit(
            [1 - test_fraction, test_fraction], seed
        )
        return train, test
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    is_test = is_test_pair("user_a", "user_b", test_fraction, seed)
    return valid_connections.filter(~is_test), valid_connections.filter(is_test)


def to_ground_truth(edges: DataFrame) -> DataFrame:
    """Convert a deduplicated edge list to ground-truth pairs."""
    return edges.selectExpr("src AS user_id", "dst AS recommended_user_id")


def top_k_with_ties(predictions: DataFrame, k: int = K) -> DataFrame:
    """Return each user's top k predictions, including ties. Null scores sort last and tie with each other.

    Filtering on the k-th highest score instead of ranking avoids sending a large group of ties to a single task.
    """
    min_score = when(count("score") == count("*"), F.min("score"))
    cutoffs = (
        top_n_per_user(predictions, k).groupBy("user_id").agg(min_score.alias("cutoff"))
    )
    return (
        skew_safe_lookup(predictions, cutoffs, "user_id")
        .filter("cutoff IS NULL OR score >= cutoff")
        .drop("cutoff")
    )


def _target_counts(ground_truth: DataFrame) -> DataFrame:
    return ground_truth.groupBy("user_id").agg(count("*").alias("target_count"))


def _precision_and_recall(k: int) -> dict[str, Column]:
    return {
        "precision_at_k": col("hits") / max(k, 1),
        "recall": col("hits") / col("target_count"),
    }


def list_precision_recall(
    recommendations: DataFrame, ground_truth: DataFrame, k: int = K
) -> DataFrame:
    """Compute hits, precision and recall of final lists per ground-truth user. The arm is null for users with no list."""
    user_counts = (
        recommendations.join(
            ground_truth.withColumn("is_hit", lit(True)), PAIR_KEY, "left"
        )
        .groupBy("user_id", variant_of())
        .agg(count("*").alias("prediction_count"), count("is_hit").alias("hits"))
    )
    return (
        _target_counts(ground_truth)
        .join(user_counts, "user_id", "left")
        .select(
            "user_id",
            "experiment_variant",
            "target_count",
            or_zero("prediction_count"),
            or_zero("hits"),
        )
        .withColumns(_precision_and_recall(k))
    )


def user_precision_recall(
    predictions: DataFrame, ground_truth: DataFrame, k: int = K
) -> DataFrame:
    """Evaluate each user's top k predictions. Ties are included and hits are divided by k, so precision may exceed 1."""
    return list_precision_recall(top_k_with_ties(predictions, k), ground_truth, k)


def _mean_metrics() -> list[Column]:
    means = (avg(name).alias(name) for name in ("precision_at_k", "recall"))
    return [count("*").alias("evaluated_users"), *means]


def variant_precision_recall(
    user_metrics: DataFrame, include_uncovered: bool = False
) -> DataFrame:
    """Macro-average precision and recall per arm. Users with no list are excluded, or optionally counted as misses."""
    evaluated = (
        user_metrics
        if include_uncovered
        else user_metrics.filter(col("experiment_variant").isNotNull())
    )
    return evaluated.groupBy(variant_of()).agg(*_mean_metrics())


def quality_by_cutoff(
    predictions: DataFrame,
    ground_truth: DataFrame,
    cutoffs: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute mean precision, recall and NDCG per arm at each cutoff, over all ground-truth users."""
    user_hits = (
        top_n_per_user(predictions, max(cutoffs))
        .join(ground_truth.withColumn("is_hit", lit(True)), PAIR_KEY, "left")
        .groupBy("user_id")
        .agg(
            collect_list(when(col("is_hit"), col("list_position"))).alias("hit_places")
        )
    )
    users = (
        _target_counts(ground_truth)
        .join(user_hits, "user_id", "left")
        .withColumn("k", explode(lit(list(cutoffs))))
    )

    def compute_dcg(positions: Column) -> Column:
        return aggregate(
            positions, lit(0.0), lambda acc, position: acc + 1 / log2(position + 1)
        )

    k = col("k")
    hit_positions = F.filter(
        coalesce("hit_places", array()), lambda position: position <= k
    )
    ideal_positions = sequence(lit(1), least(k, "target_count"))
    return users.groupBy(variant_of(), "k").agg(
        count("*").alias("evaluated_users"),
        count("hit_places").alias("covered_users"),
        avg(size(hit_positions) / k).alias("precision_at_k"),
        avg(size(hit_positions) / col("target_count")).alias("recall"),
        avg(compute_dcg(hit_positions) / compute_dcg(ideal_positions)).alias("ndcg"),
    )


@dataclass(frozen=True)
class Holdout:
    """Held-out test edges, and the candidates generated for their source users from the training edges.

    A holdout is independent of the ranking weights, so it can be reused across weight vectors.
    """

    candidates: Candidates
    hidden: DataFrame

    @classmethod
    def of(
        cls, train_edges: DataFrame, test_edges: DataFrame, metrics: DataFrame
    ) -> "Holdout":
        train_edges = materialize(train_edges)
        test_edges = materialize(test_edges)
        ranks = pagerank(train_edges, PUBLISHED_ITERATIONS)
        return cls(
            Candidates.of(train_edges, ranks, metrics, receivers=test_edges), test_edges
        )

    def measure(self, weighting: Weighting, k: int) -> DataFrame:
        """Compute hits, precision and recall per trial and test user. The arm is null for users with no candidates.

        A target is a hit if it scores at least as high as the user's k-th candidate, so ties are counted
        without being enumerated.
        """
        arm = when(col("has_list"), variant_of("src")).alias("experiment_variant")
        return (
            self.candidates.hits(self.hidden, weighting, k)
            .select(
                "trial_id", col("src").alias("user_id"), arm, "target_count", "hits"
            )
            .withColumns(_precision_and_recall(k))
        )


@dataclass(frozen=True)
class EdgeSplit:
    """A train/test split of an edge list, with the connection count of each set."""

    train: DataFrame
    test: DataFrame
    train_count: int
    test_count: int

    @classmethod
    def of(cls, edges: DataFrame, seed: int = SEED) -> "EdgeSplit":
        edges, is_test = materialize(edges), is_test_pair("src", "dst", seed=seed)
        train, test = (
            Saved(edges.filter(condition), size=zeroifnull(F.sum("weight")))
            for condition in (~is_test, is_test)
        )
        return cls(train.rows, test.rows, train["size"], test["size"])

    def holdout(self, metrics: DataFrame) -> Holdout:
        """Build a holdout from this split. Compute `metrics` from `train`, as full-graph metrics leak the test edges."""
        return Holdout.of(self.train, self.test, metrics)


def evaluate_holdout(
    holdout: Holdout,
    weights: ArmWeights | Weights = ArmWeights(),
    k: int = K,
    include_uncovered: bool = False,
) -> DataFrame:
    """Compute precision and recall at k per arm, scoring candidates with the given weights."""
    return variant_precision_recall(
        holdout.measure(per_arm(weights), k), include_uncovered
    )


def read_trials(trials: DataFrame) -> dict[int, Weights]:
    """Collect a trials table into a dict of weight vectors keyed by `trial_id`."""
    rows = trials.select("trial_id", *Weights._fields).toLocalIterator()
    return {trial_id: Weights(*values) for trial_id, *values in rows}


def _evaluate_trial_batch(
    holdout: Holdout, trials: Mapping[int, Weights], k: int
) -> DataFrame:
    user_metrics = holdout.measure(per_trial(trials), k).filter(
        col("experiment_variant").isNotNull()
    )
    results = user_metrics.groupBy("trial_id").agg(
        F.sum("hits").alias("hits"), *_mean_metrics()
    )
    all_trials = results.sparkSession.range(1).select(*per_trial(trials))
    return all_trials.join(results, "trial_id", "left").select(
        *map(or_zero, results.columns)
    )


def sweep_weights(
    holdout: Holdout,
    trials: Mapping[int, Weights],
    k: int = K,
    per_pass: int = TRIALS_PER_PASS,
) -> DataFrame:
    """Compute hits, mean precision and mean recall per weight vector, over users with both candidates and targets.

    Any number of trials is supported. They run in batches of `per_pass`, with one pass over the candidates per batch.
    """
    first_batch, *remaining_batches = (
        map(dict, batched(trials.items(), per_pass)) if trials else [{}]
    )
    results = _evaluate_trial_batch(holdout, first_batch, k)
    for batch in remaining_batches:
        results = materialize(results).union(_evaluate_trial_batch(holdout, batch, k))
    return results


def tune_weights(
    holdout: Holdout, trials: Mapping[int, Weights], k: int = K
) -> DataFrame:
    """Return metrics per trial. `is_best` flags the trial with the most hits, breaking ties by lowest `trial_id`."""
    rank = row_number().over(Window.orderBy(desc("hits"), "trial_id"))
    results = sweep_weights(holdout, trials, k)
    return results.select(
        "trial_id", "precision_at_k", "recall", (rank == 1).alias("is_best")
    )
