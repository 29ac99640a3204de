"""PageRank variants: fixed-iteration, convergence-based, undirected and personalized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from kithnet.graph.edges import PartitionedEdges, degrees, linked, transition_weights
from kithnet.sources.scratch import Saved, iterate, materialize

DAMPING = 0.85

# Number of iterations used to compute all published scores.
PUBLISHED_ITERATIONS = 5

# Rank oscillations in cycles of two, three or six accounts repeat after this many iterations.
OSCILLATION_PERIOD = 6
EXTRAPOLATE_AFTER = 3 * OSCILLATION_PERIOD


class ConvergenceError(RuntimeError):
    """Raised when the iteration limit is reached before convergence."""


def _init_accounts(links: PartitionedEdges) -> Saved:
    accounts = degrees(links.edges).select("user_id", "out_degree")
    return Saved(
        accounts, total=count("user_id"), dangling=count_if(col("out_degree") == 0)
    )


def _update_ranks(
    links: PartitionedEdges,
    ranks: DataFrame,
    accounts: DataFrame,
    restart: float,
    damping: float,
) -> DataFrame:
    """Run one iteration, preserving all rows and columns of `accounts`, including accounts with no inflow."""
    non_dangling = ranks.filter(col("out_degree") > 0)
    contributions = non_dangling.select(
        "user_id", (col("rank") / col("out_degree")).alias("share")
    )
    inflow = links.send(contributions).selectExpr(
        "dst AS user_id", "share * weight AS inflow"
    )
    passthrough_aggs = (
        F.max(name).alias(name) for name in accounts.columns if name != "user_id"
    )
    rank = restart + damping * coalesce(F.sum("inflow"), lit(0.0))
    combined = inflow.unionByName(accounts, allowMissingColumns=True)
    return combined.groupBy("user_id").agg(*passthrough_aggs, rank.alias("rank"))


def _as_previous_ranks(ranks: DataFrame) -> DataFrame:
    return ranks.select("user_id", "out_degree", col("rank").alias("previous"))


def _rank_delta() -> Column:
    return col("rank") - col("previous")


def pagerank(
    edges: DataFrame, max_iter: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Compute `pagerank` for every vertex of a directed edge list using a fixed number of iterations.

    Rank is distributed in proportion to edge weight. The rank of dangling accounts (no out-edges) is not
    redistributed and the scores are not normalised, so they may sum to less than 1.
    """
    with linked(edges) as links:
        accounts = _init_accounts(links)
        num_accounts = max(accounts.count, 1)
        initial_ranks = accounts.rows.withColumn("rank", lit(1 / num_accounts))
        restart = (1 - damping) / num_accounts
        ranks = iterate(
            initial_ranks,
            lambda ranks: _update_ranks(links, ranks, accounts.rows, restart, damping),
            max_iter,
        )
    return ranks.select("user_id", col("rank").alias("pagerank"))


def pagerank_undirected(
    edges: DataFrame, damping: float = DAMPING, tol: float = 1e-6, max_iter: int = 100
) -> DataFrame:
    """Compute the PageRank `score` of every account in an undirected edge list. Scores sum to 1.

    Stops once the L1 change between iterations is less than `tol` times the number of accounts.
    This threshold grows with the graph, so lower `tol` for graphs with millions of accounts.
    """
    with linked(edges.withColumn("weight", lit(1))) as links:
        accounts = _init_accounts(links)
        num_accounts = max(accounts.count, 1)
        state, ranks = accounts, accounts.rows.withColumn("rank", lit(1 / num_accounts))
        for _ in range(max_iter):
            ranks = _update_ranks(
                links,
                ranks,
                _as_previous_ranks(ranks),
                (1 - damping) / num_accounts,
                damping,
            )
            state = state.then(ranks, change=F.sum(F.abs(_rank_delta())))
            ranks = state.rows
            if (state["change"] or 0) < num_accounts * tol:
                return ranks.select("user_id", col("rank").alias("score"))
    raise ConvergenceError(f"PageRank did not converge in {max_iter} iterations")


def pagerank_converged(
    edges: DataFrame,
    damping: float = DAMPING,
    relative_error: float = 1e-3,
    max_iter: int = 500,
) -> DataFrame:
    """Compute directed `pagerank` to convergence, redistributing dangling rank uniformly. Scores sum to 1.

    Redistribution only scales the restart term, so the result is the normalised solution for any constant
    term b. Iteration stops when all rank deltas are within e * b of each other, which puts every rank within a factor
    1 +- e of that solution. Between checkpoints, b is chosen to preserve the total rank.

    The error in closed cycles decays only by the damping factor per iteration. Once it dominates, it is
    cancelled in one step (power extrapolation; Haveliwala et al., 2003).
    """
    dangling_rank = F.sum(when(col("out_degree") == 0, col("rank")).otherwise(0.0))
    metrics = {
        "lowest": F.min(_rank_delta()),
        "highest": F.max(_rank_delta()),
        "total": F.sum("rank"),
        "dangling": dangling_rank,
    }
    with linked(edges) as links:
        accounts = _init_accounts(links)
        state, ranks = accounts, accounts.rows.withColumn("rank", lit(1.0))
        for iteration in range(OSCILLATION_PERIOD, max_iter + 1, OSCILLATION_PERIOD):
            restart = (
                (1 - damping) * state["total"] + damping * state["dangling"]
            ) / max(accounts.count, 1)
            period_start_ranks = ranks
            for _ in range(OSCILLATION_PERIOD - 1):
                ranks = _update_ranks(links, ranks, accounts.rows, restart, damping)
            # Materialize because the last iteration of the period reads these ranks twice.
            ranks = materialize(ranks)
            state = Saved(
                _update_ranks(
                    links, ranks, _as_previous_ranks(ranks), restart, damping
                ),
                **metrics,
            )
            ranks = state.rows
            if not state.count or state["highest"] - state[
                "lowest"
            ] <= relative_error * (restart - state["highest"]):
                return ranks.select(
                    "user_id", (col("rank") / (state["total"] or 1.0)).alias("pagerank")
                )
            if iteration == EXTRAPOLATE_AFTER:
                decay = damping**OSCILLATION_PERIOD
                joined = ranks.select("user_id", "rank").join(
                    _as_previous_ranks(period_start_ranks), "user_id"
                )
                ranks = materialize(
                    joined.withColumn(
                        "rank", (col("rank") - decay * col("previous")) / (1 - decay)
                    )
                )
    raise ConvergenceError(f"PageRank did not converge in {max_iter} iterations")


def pagerank_personalized(
    edges: DataFrame, seeds: DataFrame, max_iter: int = 10, damping: float = DAMPING
) -> DataFrame:
    """Compute the personalized PageRank `score` of every account reached from each of a small set of seeds.

    All seeds are processed together. The output is sparse: an account has a row only once a seed's rank reaches it.
    """
    restarts = materialize(seeds.select(col("user_id").alias("seed_id"), "user_id"))
    with linked(
        transition_weights(materialize(edges)).select("src", "dst", "transition"),
        cost=10,
    ) as links:

        def propagate_ranks(ranks: DataFrame) -> DataFrame:
            inflow = links.send(ranks).selectExpr(
                "seed_id", "dst", f"{damping}D * score * transition"
            )
            contributions = restarts.withColumn("score", lit(1 - damping)).union(inflow)
            return contributions.groupBy("seed_id", "user_id").agg(
                F.sum("score").alias("score")
            )

        return iterate(
            restarts.withColumn("score", lit(1.0)), propagate_ranks, max_iter
        )
