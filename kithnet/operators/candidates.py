"""Friend-of-friend candidate generation and top-k selection for arbitrary ranking weights.

A junction is a supernode: with a million edges in and a million out, it produces 10^12 pairs. Top-k jobs avoid
enumerating them. They enumerate the pairs connected through a non-junction account, then find the few remaining
top-k candidates by scanning each junction's targets in descending order of their score upper bound.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    expr,
    first,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from kithnet.functions.experiment import choose_by_arm
from kithnet.functions.scores import score_sort_key, or_zero, ranking_score
from kithnet.graph.paths import (
    PAIR_COLUMNS,
    exclude_connected,
    find_hot_accounts,
    mutual_counts,
    mutual_counts_by_target,
    path_degree_stats,
    paths_between,
)
from kithnet.operators.ranking import with_row_number
from kithnet.operators.skew import (
    HotKeys,
    skew_safe_many_to_many_join,
    skew_safe_lookup,
)
from kithnet.operators.threshold import top_k_candidates, refine_top_k_from_lists, tier
from kithnet.session import run_concurrently
from kithnet.sources.scratch import materialize, row_count
from kithnet.weights import ArmWeights, Weights

# An account is a junction if its in-degree and out-degree both exceed this. Affects performance only, not results.
JUNCTION_DEGREE = 256

FEATURES = ["pagerank", "activity", "recency"]

# Key of one ranked list. Sorting is fastest with the higher-cardinality column first.
_LIST_KEY = ["src", "trial_id"]

# Expressions that add `trial_id` and the four weights when selected alongside `src`. They may explode into several rows.
Weighting = list[Column]


def per_arm(weights: ArmWeights | Weights) -> Weighting:
    """Return columns that assign each user the weights of their experiment arm."""
    control, treatment = ArmWeights.of(weights)
    arm_values = zip(
        ["trial_id", *Weights._fields], [0, *control], [1, *treatment], strict=True
    )
    return [
        choose_by_arm("src", control_value, treatment_value).alias(name)
        for name, control_value, treatment_value in arm_values
    ]


def per_trial(trials: Mapping[int, Weights]) -> Weighting:
    """Return columns that explode each candidate into one row per trial, with that trial's weights."""
    vectors = [
        struct(lit(trial_id), *map(lit, weights))
        for trial_id, weights in trials.items()
    ]
    fields = ", ".join(f"{name} double" for name in Weights._fields)
    return [inline(array(*vectors).cast(f"array<struct<trial_id bigint, {fields}>>"))]


def _score(path_count: Column | str = "mutual_friends") -> Column:
    return ranking_score([col(name) for name in Weights._fields], path_count)


def _score_candidates(weighted: DataFrame, *extra_cols: Column) -> DataFrame:
    scored = weighted.select(
        "trial_id",
        *PAIR_COLUMNS,
        "mutual_friends",
        "pagerank",
        _score().alias("score"),
        *extra_cols,
    )
    return scored.withColumn("merit", score_sort_key(col("score")))


def activity_features(metrics: DataFrame) -> DataFrame:
    """Return each user's `activity` (connections plus posts) and `recency`."""
    return metrics.selectExpr(
        "user_id",
        "total_connections + post_count AS activity",
        "recency_score AS recency",
    )


def _build_target_features(ranks: DataFrame, metrics: DataFrame) -> DataFrame:
    return ranks.join(activity_features(metrics), "user_id", "left").select(
        col("user_id").alias("dst"), "pagerank", or_zero("activity"), or_zero("recency")
    )


def candidate_features(
    pairs: DataFrame, ranks: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Add the `pagerank`, `activity` and `recency` of each `dst`. The last two default to 0 if metrics are missing."""
    return skew_safe_lookup(
        pairs, _build_target_features(ranks, metrics), "dst"
    ).select(*pairs.columns, *FEATURES)


def all_candidates(
    edges: DataFrame, ranks: DataFrame, metrics: DataFrame, by_user: bool = False
) -> DataFrame:
    """Return all pairs at distance two with their four ranking features, which are added without shuffling the pairs.

    Output is clustered by candidate. `by_user` clusters it by user instead, which suits downstream reads of per-user
    lists but carries the features along every two-hop path.
    """
    features = materialize(
        candidate_features(ranks.selectExpr("user_id AS dst"), ranks, metrics)
    )
    if by_user:
        degree_stats = path_degree_stats(edges)
        pairs = mutual_counts(
            edges,
            find_hot_accounts(degree_stats, "in_degree", "dst").join(
                edges, features, "dst"
            ),
            sizes=degree_stats,
        )
    else:
        pairs = mutual_counts_by_target(edges, features)
    return pairs.withColumnsRenamed({"src": "user_id", "dst": "recommended_user_id"})


@dataclass(frozen=True)
class _Junctions:
    """Junction in-edges (`src`, `mid`, edge weight as `pull`) and out-edges (`mid`, `dst`, `weight`, features)."""

    inward: DataFrame
    outward: DataFrame

    def paths(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs connected through junctions, with junction path counts and features. `pairs` must be distinct."""
        junction_paths = skew_safe_many_to_many_join(
            pairs.select(*PAIR_COLUMNS), self.inward, "src", PAIR_COLUMNS
        ).join(self.outward, ["mid", "dst"])
        features = (first(name).alias(name) for name in FEATURES)
        return junction_paths.groupBy(*PAIR_COLUMNS).agg(
            expr("sum(pull * weight) AS mutual_friends"), *features
        )

    def reading_lists(self, weighting: Weighting) -> tuple[DataFrame, DataFrame]:
        """Return user-to-list assignments and per-junction target lists ranked by `ceiling`, an upper bound on `merit`.

        A pair's junction path count is at most the user's total `pull` times the target's maximum edge weight.
        """
        weight_totals = self.inward.groupBy("src").agg(
            tier("sum(pull)").alias("total_pull")
        )
        weighted = skew_safe_lookup(self.inward, weight_totals, "src").select(
            "*", *weighting
        )
        assignments = materialize(
            weighted.withColumn("list", struct("trial_id", "mid", "total_pull"))
        )
        lists = assignments.select("list", "mid", *Weights._fields).distinct()
        max_weights = self.outward.groupBy("dst").agg(F.max("weight").alias("heaviest"))
        upper_bound = score_sort_key(
            greatest(_score(lit(1)), _score(col("list.total_pull") * col("heaviest")))
        )
        targets = skew_safe_many_to_many_join(
            materialize(skew_safe_lookup(self.outward, max_weights, "dst")),
            lists,
            "mid",
            ["dst"],
        )
        entries = materialize(
            targets.select("list", "dst", upper_bound.alias("ceiling"))
        )
        return assignments, materialize(
            with_row_number(entries, ["list"], [desc("ceiling"), "dst"], "place")
        )


@dataclass(frozen=True)
class Candidates:
    """Recommendation candidates for a set of users. `edges` holds their out-edges and `graph` the full edge list.

    For users with no edge into a junction, `counted` generates the candidates and accepts the `mutual_counts` options.
    These are ranked in the partition that counts them and are never materialized. `fans` holds the users with an edge
    into a junction, and `near` holds their candidates that are reachable through a non-junction account.
    """

    edges: DataFrame
    graph: DataFrame
    sizes: DataFrame
    profiles: DataFrame
    counted: Callable[..., DataFrame]
    junctions: _Junctions | None = None
    fans: DataFrame | None = None
    near: DataFrame | None = None

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        ranks: DataFrame,
        metrics: DataFrame,
        receivers: DataFrame | None = None,
        junction_degree: int = JUNCTION_DEGREE,
    ) -> "Candidates":
        """Build candidates for every source in `edges`, or only for the `src` values in `receivers`."""
        graph = edges
        target_features, degree_stats = run_concurrently(
            edges.sparkSession,
            lambda: materialize(_build_target_features(ranks, metrics)),
            lambda: path_degree_stats(graph),
        )
        second_hop = find_hot_accounts(degree_stats, "in_degree", "dst").join(
            graph, target_features, "dst"
        )
        if receivers is not None:
            hot_keys = find_hot_accounts(degree_stats, "out_degree", "src")
            edges = materialize(
                hot_keys.join(
                    edges, receivers.select("src").distinct(), "src", "left_semi"
                )
            )
        common_args = edges, graph, degree_stats.rows, target_features
        junction_ids = materialize(
            degree_stats.rows.filter(
                least("in_degree", "out_degree") > junction_degree
            ).select("user_id")
        )
        if not row_count(junction_ids):
            return cls(
                *common_args,
                partial(mutual_counts, edges, second_hop, sizes=degree_stats),
            )
        second_hop = materialize(second_hop)
        hops = edges.selectExpr(
            "src", "dst AS mid", "weight AS pull"
        ), second_hop.withColumnRenamed("src", "mid")
        junctions = _Junctions(
            *(
                materialize(
                    skew_safe_lookup(hop, junction_ids.toDF("mid"), "mid", "left_semi")
                )
                for hop in hops
            )
        )
        junction_followers = materialize(junctions.inward.select("src").distinct())
        follower_edges, other_edges = (
            materialize(skew_safe_lookup(edges, junction_followers, "src", how))
            for how in ("left_semi", "left_anti")
        )
        non_junction_edges = skew_safe_lookup(
            second_hop, junction_ids.toDF("src"), "src", "left_anti"
        )
        follower_candidates = materialize(
            mutual_counts(follower_edges, non_junction_edges)
        )
        return cls(
            *common_args,
            partial(mutual_counts, other_edges, non_junction_edges),
            junctions,
            junction_followers,
            follower_candidates,
        )

    def appraise(self, pairs: DataFrame, weighting: Weighting) -> DataFrame:
        """Score distinct pairs for each trial. `score` and `merit` are null unless the pair is exactly two hops apart."""
        paths = paths_between(
            materialize(exclude_connected(pairs, self.graph)), self.graph, self.sizes
        )
        path_counts = materialize(
            paths.groupBy(*PAIR_COLUMNS).agg(F.sum("paths").alias("mutual_friends"))
        )
        features = skew_safe_lookup(path_counts, self.profiles, "dst")
        return _score_candidates(
            materialize(
                pairs.select(*PAIR_COLUMNS).join(features, PAIR_COLUMNS, "left")
            ).select("*", *weighting)
        )

    def best(self, weighting: Weighting, k: int) -> DataFrame:
        """Return the top k candidates per `trial_id` and `src`. `merit` is the sort key derived from `score`."""
        candidates = (
            self._near_in_full().unionByName(self.counted())
            if self.junctions
            else self.counted()
        )
        return self._best(candidates, weighting, k)

    def hits(self, targets: DataFrame, weighting: Weighting, k: int) -> DataFrame:
        """Compute `target_count`, top-k `hits` and `has_list` per trial and `src` for distinct target pairs.

        A target tied with the k-th candidate is a hit. Targets are ranked in the partition that counts the candidates, so
        no shuffle grows with the trial count. A lookup is used for junction followers, or if `targets` has a hot key.
        """
        if HotKeys.of(targets, "src").slices is not None:
            return self._looked_up_hits(targets, self.best(weighting, k), weighting)
        if not self.junctions:
            return self._ranked_hits(targets, weighting, k)
        follower_targets, other_targets = (
            materialize(skew_safe_lookup(targets, self.fans, "src", how))
            for how in ("left_semi", "left_anti")
        )
        follower_hits = self._looked_up_hits(
            follower_targets, self._best(self._near_in_full(), weighting, k), weighting
        )
        return follower_hits.unionByName(self._ranked_hits(other_targets, weighting, k))

    def _ranked_hits(
        self, targets: DataFrame, weighting: Weighting, k: int
    ) -> DataFrame:
        target = when(col("hidden"), col("dst")).alias("target")
        scored = _score_candidates(
            self.counted(hidden=targets).select("*", *weighting), target
        )
        # Each target is its own group, so it is never pruned. Only the top k non-targets affect hits, regardless of ties.
        top_candidates = top_k_candidates(scored, [*_LIST_KEY, "target"], max(k, 1))
        rank = F.rank().over(Window.partitionBy(*_LIST_KEY).orderBy(desc("merit")))
        return (
            top_candidates.withColumn(
                "is_listed", col("merit").isNotNull() & (rank <= k)
            )
            .groupBy(*_LIST_KEY)
            .agg(
                count("target").alias("target_count"),
                expr("count_if(is_listed AND target IS NOT NULL) AS hits"),
                F.max("is_listed").alias("has_list"),
            )
        )

    def _looked_up_hits(
        self, targets: DataFrame, top_k: DataFrame, weighting: Weighting
    ) -> DataFrame:
        cutoffs = top_k.groupBy(*_LIST_KEY).agg(F.min("merit").alias("cutoff"))
        return (
            skew_safe_lookup(
                self.appraise(targets, weighting), cutoffs, _LIST_KEY, "left"
            )
            .groupBy(*_LIST_KEY)
            .agg(
                count("*").alias("target_count"),
                expr("count_if(merit >= cutoff) AS hits"),
                expr("count(cutoff) > 0 AS has_list"),
            )
        )

    def _near_in_full(self) -> DataFrame:
        junction_counts = self.junctions.paths(self.near).selectExpr(
            *PAIR_COLUMNS, "mutual_friends AS more"
        )
        total_expr = "mutual_friends + zeroifnull(more) AS mutual_friends"
        return self.near.join(junction_counts, PAIR_COLUMNS, "left").selectExpr(
            *PAIR_COLUMNS, total_expr, *FEATURES
        )

    def _best(self, candidates: DataFrame, weighting: Weighting, k: int) -> DataFrame:
        top_k = top_k_candidates(
            _score_candidates(candidates.select("*", *weighting)), _LIST_KEY, k
        )
        if not self.junctions:
            return top_k

        def score_entries(entries: DataFrame) -> DataFrame:
            deduplicated = materialize(
                entries.select(*_LIST_KEY, "dst", *Weights._fields).distinct()
            )
            return _score_candidates(
                deduplicated.join(
                    self._unlisted(deduplicated.select(*PAIR_COLUMNS).distinct()),
                    PAIR_COLUMNS,
                )
            )

        return refine_top_k_from_lists(
            top_k,
            _LIST_KEY,
            k,
            *self.junctions.reading_lists(weighting),
            col("ceiling"),
            score_entries,
        )

    def _unlisted(self, pairs: DataFrame) -> DataFrame:
        new_pairs = exclude_connected(pairs, self.edges).join(
            self.near, PAIR_COLUMNS, "left_anti"
        )
        return self.junctions.paths(materialize(new_pairs))
