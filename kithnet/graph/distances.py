"""Shortest-path distances and two-hop reach estimates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from kithnet.graph.edges import degrees, linked
from kithnet.operators.skew import (
    skew_safe_many_to_many_join,
    skew_safe_lookup,
    rows_per_task,
)
from kithnet.sources.scratch import Saved, materialize, row_count

# Social graphs have a small diameter. A BFS that exceeds this many steps is on long chains, so try a longer stride.
STEPS_PER_STRIDE = 6

# 2^11 HyperLogLog registers give a standard error of about 2%.
REACH_PRECISION = 11


def _add_shortcut_edges(edges: DataFrame, max_paths: int) -> DataFrame | None:
    """Add a shortcut edge for each two-edge path, or return None if there are more than `max_paths` such paths."""
    vertex_degrees = degrees(edges.withColumn("weight", lit(1.0)))
    if (
        vertex_degrees.selectExpr("sum(in_degree * out_degree)").first()[0] or 0
    ) > max_paths:
        return None
    paths = skew_safe_many_to_many_join(
        edges.toDF("src", "mid", "first"),
        edges.toDF("mid", "dst", "second"),
        "mid",
        ["src"],
    )
    shortcuts = paths.filter("src != dst").selectExpr("src", "dst", "first + second")
    return (
        edges.union(shortcuts)
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )


def nearest_seed(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the nearest `seed_id` and its distance in `hops` for each vertex with a directed path to a seed.

    Runs a multi-source breadth-first search on the reversed edges, breaking ties by lowest `seed_id`. Every few steps,
    the stride doubles on the remaining graph if the edge list stays small, so long chains don't need one job per hop.
    """
    visited = Saved(seeds.selectExpr("user_id", "0 AS hops", "user_id AS seed_id"))
    reversed_edges = edges.filter("src != dst").selectExpr(
        "dst AS src", "src AS dst", "1 AS length"
    )
    depth = 0
    stride = 1
    max_paths = rows_per_task(edges.sparkSession)
    while True:
        with linked(reversed_edges) as links:
            for _ in range(STEPS_PER_STRIDE):
                newly_visited = (
                    links.send(visited.rows.filter(col("hops") == depth))
                    .groupBy(col("dst").alias("user_id"))
                    .agg(expr("min(struct(hops + length AS hops, seed_id)) AS nearest"))
                    .join(visited.rows, "user_id", "left_anti")
                )
                depth += stride
                all_visited = visited.rows.union(
                    newly_visited.select("user_id", "nearest.*")
                )
                visited = visited.then(
                    all_visited, frontier=count_if(col("hops") == depth)
                )
                if not visited["frontier"]:
                    return visited.rows
        max_paths = max(max_paths, row_count(links.edges))
        remaining_edges = skew_safe_lookup(
            links.edges, visited.rows.selectExpr("user_id AS dst"), "dst", "left_anti"
        )
        reversed_edges = materialize(remaining_edges.select("src", "dst", "length"))
        if (
            edges_with_shortcuts := _add_shortcut_edges(reversed_edges, max_paths)
        ) is not None:
            reversed_edges = edges_with_shortcuts
            stride = 2 * stride


def estimate_reach(edges: DataFrame) -> DataFrame:
    """Return each vertex's `degree` and `reach`, the approximate number of other vertices within two hops.

    Expects an undirected edge list without self-loops. Sends one bounded-size HyperLogLog sketch along each edge,
    which avoids expanding a hub's adjacency list for each of its neighbours.
    """
    edges = materialize(edges)
    sketch = hll_sketch_agg("dst", REACH_PRECISION).alias("people")
    one_hop = materialize(edges.groupBy("src").agg(count("*").alias("degree"), sketch))
    two_hop = skew_safe_many_to_many_join(
        edges, one_hop, "src", keep_together=["dst"]
    ).selectExpr("dst", "0L", "people")
    estimated_reach = hll_sketch_estimate(hll_union_agg("people")) - 1
    return (
        one_hop.toDF("user_id", "degree", "people")
        .union(two_hop)
        .groupBy("user_id")
        .agg(
            F.max("degree").alias("degree"),
            greatest(estimated_reach, F.max("degree")).alias("reach"),
        )
    )
