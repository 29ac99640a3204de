"""Community detection on undirected edge lists without self-loops. A community's id is its minimum member id."""

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, when

from kithnet.functions.hashing import SEED, hash_to_uniform
from kithnet.graph.components import compose_labels, relabel_edges
from kithnet.graph.edges import (
    PartitionedEdges,
    linked,
    canonicalize_labels,
    with_self_loops,
)
from kithnet.graph.pagerank import ConvergenceError
from kithnet.operators.skew import HotKeys, skew_safe_lookup, task_count
from kithnet.sources.scratch import (
    Saved,
    iterate,
    leaves_only_its_result,
    materialize,
    row_count,
)

# Fraction of vertices moved per step. Simultaneous moves by neighbours can cancel out each other's modularity gain.
MOVE_FRACTION = 0.85

# Multipliers for the move fraction: BACKOFF after a step that fails to improve modularity, RECOVERY otherwise.
BACKOFF, RECOVERY = 0.6, 1.1


def label_propagation(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Detect communities by synchronous label propagation, counting each vertex's own label and its neighbours'.

    Ties are broken by the lowest MD5 of the label, so the result is deterministic without favouring low ids.
    """
    most_frequent_label = expr(
        "min(struct(-count, md5(string(label)), label)).label AS label"
    )
    with linked(with_self_loops(materialize(edges)), cost=4) as links:

        def propagate_labels(labels: DataFrame) -> DataFrame:
            label_counts = (
                links.send(labels).groupBy(col("dst").alias("user_id"), "label").count()
            )
            return label_counts.groupBy("user_id").agg(most_frequent_label)

        labels = iterate(
            links.edges.filter("src = dst").toDF("user_id", "label"),
            propagate_labels,
            iterations,
        )
    return canonicalize_labels(labels, "community_id", "community_size")


def community_profiles(
    edges: DataFrame, communities: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Return each community's size, internal and cut edge counts, cohesion and top member by PageRank."""
    members = materialize(communities.selectExpr("user_id", "community_id AS label"))
    edge_stats = (
        relabel_edges(edges, members, HotKeys.of(edges, "src"))
        .groupBy(col("src").alias("label"))
        .agg(
            expr("count_if(src = dst) DIV 2 AS inner_pairs"),
            expr("count_if(src != dst) AS cut_pairs"),
            expr("count_if(src = dst) / count(*) AS cohesion"),
        )
    )
    member_stats = (
        members.join(profiles, "user_id", "left")
        .groupBy("label")
        .agg(
            F.count("*").alias("community_size"),
            expr(
                "min(struct(pagerank_score IS NULL, -pagerank_score, user_id)).user_id AS top_user_id"
            ),
        )
    )
    return member_stats.join(edge_stats, "label").selectExpr(
        "label AS community_id",
        "community_size",
        "inner_pairs",
        "cut_pairs",
        "cohesion",
        "top_user_id",
    )


def _join_source_labels(links: PartitionedEdges, labels: DataFrame | None) -> DataFrame:
    """Join each edge to its source community's `label` and `volume`. Use singleton communities if `labels` is None."""
    if labels is None:
        # Edges are symmetric, so swapping src and dst gives rows already partitioned by the receiving vertex.
        return links.by_source.selectExpr(
            "dst AS src", "src AS dst", "dst AS label", "strength AS volume", "weight"
        )
    members = skew_safe_lookup(
        labels, labels.groupBy("label").agg(F.sum("strength").alias("volume")), "label"
    )
    return links.send(members.select("user_id", "label", "volume"))


def _neighbour_community_weights(
    links: PartitionedEdges, labels: DataFrame | None
) -> Iterator[DataFrame]:
    """Yield each vertex's edge weight (`ties`) to its own and adjacent communities, in vertex-disjoint DataFrames.

    Messages to non-hub vertices are partitioned by recipient, so grouping needs no further shuffle. The sender id is
    dropped before that shuffle and the recipient's `strength` is joined after it. Hubs are aggregated across tasks.
    """
    messages = _join_source_labels(links, labels).selectExpr(
        "dst AS user_id", "label", "volume", "weight", "src = dst AS is_own"
    )
    strengths = links.edges.filter("weight = 0").selectExpr(
        "dst AS user_id", "strength"
    )

    def aggregate_messages(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "strength", "label", "volume").agg(
            F.max("is_own").alias("is_own"),
            F.sum("weight").alias("weight"),
            expr("sum(IF(is_own, 0, weight)) AS ties"),
        )

    if links.hubs.slices is not None:
        hubs = broadcast(links.hubs.slices.selectExpr("src AS user_id"))
        yield aggregate_messages(
            messages.join(broadcast(strengths.join(hubs, "user_id")), "user_id")
        )
        messages = messages.join(hubs, "user_id", "left_anti")
    partitioned_messages = messages.repartition(
        task_count(messages.sparkSession, row_count(links.edges)), "user_id"
    )
    yield aggregate_messages(
        partitioned_messages.join(strengths.hint("shuffle_hash"), "user_id")
    )


class _CommunityAssignment:
    """A community assignment for a weighted graph, with its exact modularity and each vertex's best move."""

    def __init__(
        self, links: PartitionedEdges, labels: DataFrame | None, total_weight: int
    ):
        # Edge weight from a vertex to a community's other members, minus the weight expected under the null model.
        surplus_expr = (
            f"ties - strength / {total_weight} * (volume - IF(is_own, strength, 0))"
        )
        moves = (
            candidates.selectExpr("*", f"{surplus_expr} AS surplus")
            .groupBy("user_id", "strength")
            .agg(
                expr("max(struct(surplus, is_own, xxhash64(label), label)) AS best"),
                expr(
                    "max(IF(is_own, struct(label, volume, weight, surplus), NULL)) AS own"
                ),
            )
            .selectExpr(
                "user_id",
                "strength",
                "own.*",
                "best.label AS target",
                "best.surplus - own.surplus AS gain",
            )
            for candidates in _neighbour_community_weights(links, labels)
        )
        self.moves = Saved(
            reduce(lambda acc, df: acc.union(df), moves),
            inside=F.sum("weight"),
            expected=expr(
                "sum(CAST(strength AS DECIMAL(18, 0)) * CAST(volume AS DECIMAL(18, 0)))"
            ),
            gain=expr("sum(CAST(gain AS DECIMAL(28, 9)))"),
            keenest=expr("max(struct(gain, user_id)).user_id"),
        )
        self.modularity = Fraction(
            self.moves["inside"] * total_weight - int(self.moves["expected"]),
            total_weight**2,
        )
        self.promised_gain = 2 * float(self.moves["gain"]) / total_weight

    def opening_moves(self) -> DataFrame:
        """Move each singleton to its target community. If two vertices target each other, only the higher id moves."""
        moves = self.moves.rows
        moves_to_lower_id = moves.filter("target < user_id")
        reversed_moves = moves_to_lower_id.selectExpr(
            "target AS user_id", "user_id AS target", "true AS stays"
        )
        flagged_moves = moves.join(reversed_moves, ["user_id", "target"], "left")
        return flagged_moves.selectExpr(
            "user_id", "strength", "IF(stays, label, target) AS label"
        )

    def some_moves(self, share: float, step: str) -> DataFrame:
        """Apply a sample of moves plus the highest-gain move, so a small enough `share` always improves modularity."""
        should_move = (hash_to_uniform(SEED, step, "user_id") < share) | (
            col("user_id") == self.moves["keenest"]
        )
        label = when(should_move, col("target")).otherwise(col("label"))
        return self.moves.rows.select("user_id", "strength", label.alias("label"))


def _with_weighted_degrees(graph: DataFrame) -> DataFrame:
    """Add the weighted degree of `dst` as `strength`, and zero-weight self-loops to send each vertex its own label."""
    strengths = graph.groupBy("dst").agg(F.sum("weight").alias("strength"))
    self_loops = strengths.selectExpr("dst AS src", "dst", "0L AS weight", "strength")
    return skew_safe_lookup(graph, strengths, "dst").unionByName(self_loops)


def _contract_graph(links: PartitionedEdges, labels: DataFrame) -> DataFrame:
    """Contract each community into a single vertex. Sources are relabelled without shuffling the edges."""
    src_labelled = (
        links.send(labels)
        .filter("weight > 0")
        .selectExpr("src", "dst", "label AS origin", "weight")
    )
    labelled_edges = links.hubs.join(src_labelled, labels.toDF("dst", "label"), "dst")
    return (
        labelled_edges.groupBy("origin", "label")
        .agg(F.sum("weight"))
        .toDF("src", "dst", "weight")
    )


def _optimize_modularity(
    links: PartitionedEdges,
    initial: _CommunityAssignment,
    total_weight: int,
    level: int,
    max_steps: int,
    tolerance: float,
) -> _CommunityAssignment:
    """Run the Louvain local moving phase until the estimated relative modularity gain is within `tolerance`."""
    best, share, step = initial, MOVE_FRACTION, 0
    while best.promised_gain > tolerance * max(best.modularity, 0):
        if step == max_steps:
            raise ConvergenceError(
                f"the communities did not settle in {max_steps} steps"
            )
        labels = (
            best.some_moves(share, f"{level}.{step}")
            if step
            else materialize(best.opening_moves())
        )
        candidate = _CommunityAssignment(links, labels, total_weight)
        if candidate.modularity > best.modularity:
            best.moves.free()
            best = candidate
            share = min(share * RECOVERY, MOVE_FRACTION)
        else:
            candidate.moves.free()
            share *= BACKOFF
        step += 1
    return best


@leaves_only_its_result
def louvain_communities(
    edges: DataFrame,
    max_levels: int = 50,
    max_steps: int = 200,
    tolerance: float = 0.02,
) -> DataFrame:
    """Detect communities with the Louvain method (Blondel et al., 2008) and add the overall `modularity`.

    Vertices move in parallel, and a step is accepted only if it improves modularity. A level converges when the
    estimated total gain of the remaining moves is at most `tolerance` times the modularity. Its communities are then
    contracted into the next level's vertices, until a level yields no improvement. Raises `ConvergenceError` if
    `max_levels` or `max_steps` is reached first. Sampling and tie-breaking use hashes, so the result is deterministic.
    """
    graph = Saved(edges.selectExpr("src", "dst", "1L AS weight"))
    total_weight = graph.count
    modularity = 0
    levels = []
    for level in count() if total_weight else ():
        if level == max_levels:
            raise ConvergenceError(
                f"the communities were still merging after {max_levels} levels"
            )
        with linked(_with_weighted_degrees(graph.rows)) as links:
            initial = _CommunityAssignment(links, None, total_weight)
            best = _optimize_modularity(
                links, initial, total_weight, level, max_steps, tolerance
            )
            if best is initial and levels:
                break
            modularity = best.modularity
            levels.append(best.moves.rows.select("user_id", "label"))
            graph = graph.then(_contract_graph(links, levels[-1]))
    labels = compose_labels(
        levels or [graph.rows.selectExpr("src AS user_id", "src AS label").distinct()]
    )
    return canonicalize_labels(labels, "community_id", "community_size").withColumn(
        "modularity", lit(float(modularity))
    )
