"""Exact top-k without enumerating every candidate, using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are stored in shared lists, sorted so that a group's score upper bound never increases along a list. Each
group stops scanning a list once the next entry cannot enter its top k. `dst` is the candidate id, `merit` is
its score, and ties are broken by the lower id.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, isnull, struct

from kithnet.operators.ranking import top_n
from kithnet.operators.skew import skew_safe_many_to_many_join, skew_safe_lookup
from kithnet.sources.scratch import Saved, materialize

# The first pass scans FIRST_PASS * k entries. Each later pass multiplies the scan depth by GROWTH.
FIRST_PASS, GROWTH = 4, 8


def top_k_candidates(
    candidates: DataFrame, group_keys: Sequence[str], k: int
) -> DataFrame:
    """Return the top k candidates per group, with `list_position`."""
    return top_n(candidates, group_keys, [desc("merit"), "dst"], k)


def refine_top_k_from_lists(
    top_k: DataFrame,
    group_keys: Sequence[str],
    k: int,
    group_lists: DataFrame,
    entries: DataFrame,
    upper_bound: Column,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Scan the sorted lists to refine `top_k`, the result of `top_k_candidates` on the candidates known so far.

    `group_lists` has one row per group and `list` it may scan, and `entries` has `list`, a 1-based `place` and
    `dst`. `upper_bound` is an expression over the columns of both that gives the highest possible `merit`.
    `score_fn` maps the joined rows to candidates with their exact `merit`, filtering out ineligible ones.
    """
    group_keys, finalized = list(group_keys), []
    can_enter_top_k = isnull("last") | (
        struct(-upper_bound, "dst") < struct(-col("last.merit"), "last.dst")
    )
    agg_exprs = [
        F.max(name).alias(name)
        for name in top_k.columns
        if name not in (*group_keys, "dst", "list_position")
    ]
    top_k, start, end = materialize(top_k), 1, FIRST_PASS * k
    while True:
        kth_best = top_k.filter(col("list_position") == k).select(
            *group_keys, struct("merit", "dst").alias("last")
        )
        next_entries = skew_safe_lookup(
            skew_safe_lookup(group_lists, kth_best, group_keys, "left"),
            entries.filter(col("place") == start),
            "list",
        )
        active_scans = Saved(
            next_entries.filter(can_enter_top_k).select(*group_lists.columns, "last")
        )
        if not active_scans.count:
            return reduce(lambda acc, df: acc.unionByName(df), finalized, top_k)
        active_groups = active_scans.rows.select(*group_keys)
        finalized.append(top_k.join(active_groups, group_keys, "left_anti"))
        joined = skew_safe_many_to_many_join(
            active_scans.rows,
            entries.filter(col("place").between(start, end)),
            "list",
            group_keys,
        )
        candidates = score_fn(joined.filter(can_enter_top_k)).unionByName(
            top_k.join(active_groups, group_keys, "left_semi").drop("list_position")
        )
        top_k = materialize(
            top_k_candidates(
                candidates.groupBy(*group_keys, "dst").agg(*agg_exprs), group_keys, k
            )
        )
        group_lists = active_scans.rows.drop("last")
        start = end + 1
        end = end * GROWTH


def tier(count_column: str) -> Column:
    """Bucket a count so that similar groups share a few lists: exact up to 8, then rounded up to a power of two."""
    return expr(
        f"IF({count_column} <= 8, {count_column}, bigint(pow(2, ceil(log2({count_column})))))"
    )
