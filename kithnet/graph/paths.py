"""Two-hop paths in a directed edge list, used to generate friend-of-friend recommendations.

These functions scan the edge list several times, so pass one that is stored or materialized.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    first,
    inline_outer,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kithnet.graph.edges import degrees
from kithnet.operators.skew import (
    MIN_ROWS_PER_TASK,
    HotKeys,
    skew_safe_many_to_many_join,
    skew_safe_lookup,
    prefilter_by_join_key,
    rows_per_task,
    task_count,
)
from kithnet.sources.scratch import Saved, materialize

PAIR_COLUMNS = ["src", "dst"]

# Adjacency lists are shuffled in pages of approximately this many out-edges.
PAGE_LENGTH = 256

# Approximate memory cost of aggregating and ranking one path, relative to a plain row.
PATH_COST = 4

_DEGREE_COLUMNS = ["in_degree", "own_degree", "out_degree"]


def drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("src") != col("dst"))


def two_hop_paths(edges: DataFrame, onward: DataFrame | None = None) -> DataFrame:
    """Return every path (`src`, `mid`, `dst`), with the product of its two edge weights as `paths`.

    The second hop comes from `onward` if provided. Extra columns from either input are preserved.
    """
    first_hop = edges.withColumnsRenamed({"dst": "mid", "weight": "first_weight"})
    second_hop = (
        edges.select(*PAIR_COLUMNS, "weight") if onward is None else onward
    ).withColumnRenamed("src", "mid")
    paths = skew_safe_many_to_many_join(
        first_hop, second_hop, "mid", keep_together=["src"]
    )
    extra_cols = [
        name
        for name in paths.columns
        if name not in (*PAIR_COLUMNS, "mid", "first_weight", "weight")
    ]
    return paths.selectExpr(
        "src", "mid", "dst", "first_weight * weight AS paths", *extra_cols
    )


def exclude_connected(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Drop self-pairs and pairs with an edge from `src` to `dst`. Reverse edges are ignored."""
    return drop_self_loops(pairs).join(
        edges.select(*PAIR_COLUMNS), PAIR_COLUMNS, "left_anti"
    )


def path_degree_stats(edges: DataFrame, onward: DataFrame | None = None) -> Saved:
    """Compute each account's `in_degree` and out-degree (`own_degree`) in `edges`, and its `out_degree` in `onward`.

    The saved aggregates are each degree's maximum, under the same name, and `paths`, the total of paths and first-hop edges.
    """
    sizes = degrees(edges.withColumn("weight", lit(1))).selectExpr(
        "user_id", "in_degree", "out_degree AS own_degree"
    )
    if onward is None:
        sizes = sizes.withColumn("out_degree", col("own_degree"))
    else:
        out_degrees = onward.groupBy(col("src").alias("user_id")).agg(
            count("*").alias("out_degree")
        )
        sizes = sizes.join(out_degrees, "user_id", "full").fillna(0, _DEGREE_COLUMNS)
    return Saved(
        sizes,
        **{name: zeroifnull(F.max(name)) for name in _DEGREE_COLUMNS},
        paths=expr("zeroifnull(sum(double(in_degree) * (out_degree + 1)))"),
    )


def find_hot_accounts(sizes: Saved, degree_col: str, key: str) -> HotKeys:
    """Return the accounts, in column `key`, whose `degree_col` in `path_degree_stats` is too large for one task."""
    return HotKeys.among(
        sizes.rows.withColumnRenamed("user_id", key), key, degree_col, sizes[degree_col]
    )


def _find_skewed_sources(
    edges: DataFrame, sizes: Saved, high_degree_accounts: DataFrame
) -> DataFrame | None:
    """Return the sources with too many paths for one task, or None if there are none.

    `high_degree_accounts` holds the length of each adjacency list longer than a page. Exact path counts are
    computed only for the few sources that would exceed the limit if every shorter list were a full page.
    """
    max_rows = rows_per_task(edges.sparkSession)
    edges = edges.select(*PAIR_COLUMNS)
    if sizes["own_degree"] * (sizes["out_degree"] + 1) <= max_rows:
        return None

    def find_sources_over_limit(loads: DataFrame) -> Saved:
        return Saved(
            loads.groupBy("src")
            .agg(F.sum("load").alias("load"))
            .filter(col("load") > max_rows)
            .select("src")
        )

    full_page_loads = sizes.rows.selectExpr(
        "user_id AS src", f"own_degree * {PAGE_LENGTH + 1} AS load"
    )
    candidates = find_sources_over_limit(
        full_page_loads.unionByName(
            skew_safe_lookup(
                edges, high_degree_accounts.toDF("dst", "load"), "dst"
            ).drop("dst")
        )
    )
    if not candidates.count:
        return None
    candidate_edges = materialize(
        skew_safe_lookup(edges, candidates.rows, "src", "left_semi")
    )
    skewed_sources = find_sources_over_limit(
        skew_safe_lookup(
            candidate_edges,
            sizes.rows.selectExpr("user_id AS dst", "out_degree + 1 AS load"),
            "dst",
        )
    )
    return skewed_sources.rows if skewed_sources.count else None


def _paths_by_source(
    edges: DataFrame, onward: DataFrame, markers: DataFrame, sizes: Saved | None = None
) -> Iterator[DataFrame]:
    """Yield the union of `two_hop_paths` (without `mid`) and `markers` as DataFrames with disjoint sources.

    Second-hop edges are shuffled as arrays and exploded only after partitioning by source. The last DataFrame can
    therefore be grouped by pair and ranked by source without a shuffle, with partitions sized by path count. Sources
    with too many paths for one task are joined row by row and yielded in a separate DataFrame.
    """
    spark = edges.sparkSession
    payload_cols = onward.drop("src").columns
    sizes = sizes or path_degree_stats(edges, onward)
    out_degrees = sizes.rows.selectExpr("user_id AS src", "out_degree AS _length")
    high_degree_accounts = materialize(out_degrees.filter(col("_length") > PAGE_LENGTH))
    first_hop = edges.withColumnsRenamed({"dst": "mid", "weight": "first_weight"})
    if (
        skewed_sources := _find_skewed_sources(edges, sizes, high_degree_accounts)
    ) is not None:
        onward = materialize(onward)
        skewed_paths = two_hop_paths(
            materialize(skew_safe_lookup(edges, skewed_sources, "src", "left_semi")),
            onward,
        ).drop("mid")
        yield skewed_paths.unionByName(
            skew_safe_lookup(markers, skewed_sources, "src", "left_semi"),
            allowMissingColumns=True,
        )
        first_hop, markers = (
            skew_safe_lookup(df, skewed_sources, "src", "left_anti")
            for df in (first_hop, markers)
        )

    hot_src_keys = find_hot_accounts(sizes, "out_degree", "src")
    pages = (
        hot_src_keys.join(onward, high_degree_accounts, "src", "left")
        .withColumn("_page", pmod(xxhash64("dst"), ceil(col("_length") / PAGE_LENGTH)))
        # Without hot keys, partition by the join key alone so the first-hop join can reuse the partitioning.
        .repartition(*(["src"] if hot_src_keys.slices is None else ["src", "_page"]))
        .groupBy(col("src").alias("mid"), "_page")
        .agg(collect_list(struct(*payload_cols)).alias("page"))
        .select(
            "mid",
            struct(*(col("page")[name].alias(name) for name in payload_cols)).alias(
                "page"
            ),
        )
    )
    total_paths = sizes["paths"]
    hot_mid_keys = find_hot_accounts(sizes, "in_degree", "mid")
    num_partitions = max(
        task_count(spark, total_paths),
        math.ceil(
            total_paths / max(rows_per_task(spark) / PATH_COST, MIN_ROWS_PER_TASK)
        ),
    )
    joined = hot_mid_keys.join(first_hop, pages, "mid").drop("mid")
    combined = joined.unionByName(
        markers.withColumnRenamed("dst", "marked"), allowMissingColumns=True
    )
    page_entries = inline_outer(
        arrays_zip(*(col("page")[name] for name in payload_cols))
    ).alias(*payload_cols)
    yield (
        combined.repartition(num_partitions, "src")
        .sortWithinPartitions("src")
        .select(*combined.drop("page").columns, page_entries)
        .withColumns(
            {"dst": coalesce("dst", "marked"), "paths": expr("first_weight * weight")}
        )
        .drop("marked", "first_weight", "weight")
    )


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def _aggregate_unconnected_pairs(
    edges: DataFrame, onward: DataFrame, markers: DataFrame, *aggs: Column
) -> DataFrame:
    """Aggregate paths and `markers` by pair, excluding self-pairs and pairs marked as `connected`."""
    aggregated_dfs = (
        drop_self_loops(paths)
        .groupBy(*PAIR_COLUMNS)
        .agg(*aggs, F.max("connected").alias("connected"))
        for paths in _paths_by_source(edges, onward, markers)
    )
    return _union(aggregated_dfs).filter("connected IS NOT TRUE").drop("connected")


def _build_pair_markers(edges: DataFrame, hidden: DataFrame | None) -> DataFrame:
    """Build marker rows with `connected` set to true for edges and false for hidden pairs."""
    markers = edges.selectExpr(*PAIR_COLUMNS, "true AS connected")
    return (
        markers
        if hidden is None
        else markers.union(hidden.selectExpr(*PAIR_COLUMNS, "false"))
    )


def _count_candidate_paths(paths: DataFrame, include_hidden: bool) -> DataFrame:
    extra_cols = (
        name
        for name in paths.columns
        if name not in (*PAIR_COLUMNS, "paths", "connected")
    )
    pairs = paths.groupBy(*PAIR_COLUMNS).agg(
        expr("IF(src = dst OR max(connected), NULL, sum(paths)) AS mutual_friends"),
        *(first(name, ignorenulls=True).alias(name) for name in extra_cols),
        expr("min(connected) IS FALSE AS hidden"),
    )
    is_candidate = col("mutual_friends").isNotNull()
    return (
        pairs.filter(is_candidate | col("hidden"))
        if include_hidden
        else pairs.filter(is_candidate).drop("hidden")
    )


def mutual_counts(
    edges: DataFrame,
    onward: DataFrame | None = None,
    hidden: DataFrame | None = None,
    sizes: Saved | None = None,
) -> DataFrame:
    """Count two-hop paths, as `mutual_friends`, for each pair with at least one path but no direct edge.

    Attributes of `src` in `edges` and of `dst` in `onward` are passed through, which avoids joining them to the
    much larger set of pairs. Pairs in `hidden` are flagged in a column of that name and are returned with a null count
    if they aren't candidates. Each source's pairs are contiguous in the output, unless there are too many for one task.

    `sizes` is the `path_degree_stats` of these edges or of a supergraph. If provided, `onward` needn't be materialized.
    """
    sizes = sizes or path_degree_stats(edges, onward)
    onward = edges.select(*PAIR_COLUMNS, "weight") if onward is None else onward
    path_dfs = _paths_by_source(
        edges, onward, _build_pair_markers(edges, hidden), sizes
    )
    return _union(
        _count_candidate_paths(paths, hidden is not None) for paths in path_dfs
    )


def _reverse_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "dst AS src", "src AS dst", *pairs.drop(*PAIR_COLUMNS).columns
    )


def mutual_counts_by_target(
    edges: DataFrame,
    target_attributes: DataFrame,
    onward: DataFrame | None = None,
    hidden: DataFrame | None = None,
) -> DataFrame:
    """Return the pairs of `mutual_counts` joined to `target_attributes` on `dst`.

    Paths are traversed in reverse and partitioned by target, so they carry only ids and weights, and attributes are
    shuffled once per target instead of once per path. Each target's pairs are contiguous, which also reduces size on disk.
    """
    markers = _reverse_pairs(_build_pair_markers(edges, hidden))
    reversed_edges = _reverse_pairs(edges)
    reversed_onward = _reverse_pairs(
        edges.select(*PAIR_COLUMNS, "weight") if onward is None else onward
    )
    path_dfs = _paths_by_source(
        reversed_onward,
        reversed_edges,
        markers,
        path_degree_stats(reversed_onward, None if onward is None else reversed_edges),
    )
    *skewed_dfs, colocated_pairs = (
        _reverse_pairs(_count_candidate_paths(paths, hidden is not None))
        for paths in path_dfs
    )
    target_attributes = materialize(target_attributes)
    joined_skewed_dfs = (
        skew_safe_lookup(materialize(pairs), target_attributes, "dst")
        for pairs in skewed_dfs
    )
    joined = _union(
        [
            colocated_pairs.join(target_attributes.hint("shuffle_hash"), "dst"),
            *joined_skewed_dfs,
        ]
    )
    return joined.select(
        *colocated_pairs.columns, *target_attributes.drop("dst").columns
    )


def paths_between(
    pairs: DataFrame, edges: DataFrame, sizes: DataFrame | None = None
) -> DataFrame:
    """Return the rows of `two_hop_paths` for only the given distinct (`src`, `dst`) pairs.

    Each pair expands the shorter of the source's out-edges and the target's in-edges, then joins to the other.
    A high-degree account at one end therefore adds no cost. `sizes` is an optional precomputed `degrees(edges)`.
    """
    sizes = materialize(degrees(edges)) if sizes is None else sizes
    pairs = pairs.select(*PAIR_COLUMNS)
    in_degrees = prefilter_by_join_key(
        sizes.selectExpr("user_id AS dst", "in_degree"), pairs, "dst"
    )
    with_out_degree = skew_safe_lookup(
        pairs, sizes.selectExpr("user_id AS src", "out_degree"), "src"
    )
    with_degrees = HotKeys.of(pairs, "dst").join(with_out_degree, in_degrees, "dst")
    with_direction = materialize(
        with_degrees.selectExpr(*PAIR_COLUMNS, "out_degree <= in_degree AS forward")
    )
    first_hop = prefilter_by_join_key(
        edges.selectExpr("src", "dst AS mid", "weight AS first_weight"),
        with_direction,
        "src",
    )
    second_hop = prefilter_by_join_key(
        edges.selectExpr("src AS mid", "dst", "weight"), with_direction, "dst"
    )
    forward = skew_safe_many_to_many_join(
        with_direction.filter("forward"), first_hop, "src", PAIR_COLUMNS
    ).join(second_hop, ["mid", "dst"])
    backward = skew_safe_many_to_many_join(
        with_direction.filter("NOT forward"), second_hop, "dst", PAIR_COLUMNS
    ).join(first_hop, ["src", "mid"])
    return forward.unionByName(backward).selectExpr(
        "src", "mid", "dst", "first_weight * weight AS paths"
    )


def sources_with_candidates(edges: DataFrame) -> DataFrame:
    """Return the `user_id` of each account with another account exactly two hops away. May contain duplicates.

    An account must have a candidate if a neighbour's out-degree exceeds its own. Paths are enumerated
    only for the remaining accounts, whose neighbours' adjacency lists are no longer than their own.
    """
    edges = drop_self_loops(edges)
    out_degrees = materialize(edges.groupBy("src").count())
    neighbour_degrees = skew_safe_lookup(
        edges, out_degrees.selectExpr("src AS dst", "count AS onward"), "dst"
    )
    max_neighbour_degrees = neighbour_degrees.groupBy("src").agg(
        F.max("onward").alias("onward")
    )
    guaranteed_sources = materialize(
        max_neighbour_degrees.join(out_degrees, "src")
        .filter("onward > count")
        .select("src")
    )
    enumerated_pairs = mutual_counts(
        skew_safe_lookup(edges, guaranteed_sources, "src", "left_anti"), edges
    )
    return guaranteed_sources.union(enumerated_pairs.select("src").distinct()).toDF(
        "user_id"
    )


def _lookup_count_changes(
    source_edges: DataFrame,
    added_source_edges: DataFrame,
    edges: DataFrame,
    added_edges: DataFrame,
) -> DataFrame:
    """Return pairs that gain a path or edge, with their previous counts, given some sources' old and added edges."""
    new_paths = two_hop_paths(
        added_source_edges, edges.unionByName(added_edges)
    ).unionByName(two_hop_paths(source_edges, added_edges))
    affected_pairs = (
        new_paths.selectExpr(*PAIR_COLUMNS, "paths", "false AS linked")
        .union(added_source_edges.selectExpr(*PAIR_COLUMNS, "0L", "true"))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("paths").alias("gained"), F.max("linked").alias("linked"))
    )
    affected_pairs = materialize(exclude_connected(affected_pairs, source_edges))
    previous_counts = (
        paths_between(affected_pairs, edges)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("paths").alias("before"))
    )
    return affected_pairs.join(previous_counts, PAIR_COLUMNS, "left")


def mutual_count_changes(edges: DataFrame, added_edges: DataFrame) -> DataFrame:
    """Incrementally compute the changes to `mutual_counts` caused by inserting `added_edges`.

    A new path has either a new first hop, or an old first hop and a new second hop. An affected source's existing paths
    are counted in the same pass. If it has a neighbour with more than a page of out-edges, they are instead
    looked up only for the pairs that gain a path or an edge.
    """
    old_edges, new_edges = (
        df.selectExpr(*PAIR_COLUMNS, "weight", f"{is_new} AS is_new")
        for df, is_new in ((edges, False), (added_edges, True))
    )
    all_edges = old_edges.union(new_edges)
    flag_aggs = F.max("is_new").alias("gains"), (
        count_if(~col("is_new")) > PAGE_LENGTH
    ).alias("is_wide")
    flagged_accounts = materialize(
        all_edges.groupBy(col("src").alias("dst"))
        .agg(*flag_aggs)
        .filter("gains OR is_wide")
    )
    neighbour_flags = skew_safe_lookup(
        edges.select(*PAIR_COLUMNS), flagged_accounts, "dst"
    ).select("src", "gains", "is_wide")
    sources = neighbour_flags.union(
        added_edges.selectExpr("src", "true", "false")
    ).groupBy("src")
    sources = materialize(
        sources.agg(*(F.max(name).alias(name) for name in ("gains", "is_wide"))).filter(
            "gains"
        )
    )
    first_hop = materialize(skew_safe_lookup(all_edges, sources.drop("gains"), "src"))
    onward = all_edges.withColumnRenamed("is_new", "then_new")

    low_fanout_edges = first_hop.filter("NOT is_wide").drop("is_wide")
    deltas = _aggregate_unconnected_pairs(
        low_fanout_edges,
        onward,
        low_fanout_edges.selectExpr(
            *PAIR_COLUMNS, "NOT is_new AS connected", "is_new AS linked"
        ),
        expr("zeroifnull(sum(IF(is_new OR then_new, paths, 0))) AS gained"),
        expr("count_if(linked) > 0 AS linked"),
        expr("sum(IF(is_new OR then_new, 0, paths)) AS before"),
    )
    if (high_fanout_edges := Saved(first_hop.filter("is_wide"))).count:
        source_edge_dfs = (
            high_fanout_edges.rows.filter(condition).select(*PAIR_COLUMNS, "weight")
            for condition in ("NOT is_new", "is_new")
        )
        deltas = deltas.unionByName(
            _lookup_count_changes(*source_edge_dfs, edges, added_edges)
        )
    counts = deltas.selectExpr(
        "src AS user_id",
        "dst AS recommended_user_id",
        "zeroifnull(before) AS old_mutual_friends",
        "IF(linked, 0, zeroifnull(before) + gained) AS new_mutual_friends",
    )
    old_count = col("old_mutual_friends")
    new_count = col("new_mutual_friends")
    change_type = (
        when(old_count == 0, "insert")
        .when(new_count == 0, "delete")
        .otherwise("update")
    )
    return counts.filter(old_count != new_count).withColumn("change_type", change_type)
