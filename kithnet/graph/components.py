"""Connected components."""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from kithnet.graph.edges import (
    PartitionedEdges,
    explode_both_directions,
    linked,
    canonicalize_labels,
)
from kithnet.operators.skew import HotKeys, skew_safe_lookup
from kithnet.sources.scratch import (
    iterate,
    leaves_only_its_result,
    materialize,
    row_count,
)

HOPS_PER_CONTRACTION = 4

# Arrow batches that a task processes per union-find pass: two million edges at the default batch size.
BATCHES_IN_MEMORY = 200


def relabel_edges(edges: DataFrame, labels: DataFrame, hubs: HotKeys) -> DataFrame:
    """Replace both endpoints of each undirected edge with their `label`."""
    for endpoint in ("src", "dst"):
        edges = hubs.join(
            edges, labels.selectExpr(f"user_id AS {endpoint}", "label"), endpoint
        )
        edges = edges.withColumn(endpoint, col("label")).drop("label")
    return edges


def compose_labels(levels: list[DataFrame]) -> DataFrame:
    """Resolve each `user_id` through successive label mappings. A label missing from the next level is final."""
    *lower_levels, labels = levels
    for level in reversed(lower_levels):
        joined = skew_safe_lookup(
            level,
            labels.selectExpr("user_id AS label", "label AS final"),
            "label",
            "left",
        )
        labels = joined.selectExpr("user_id", "coalesce(final, label) AS label")
    return materialize(labels)


def _min_neighbour_labels(links: PartitionedEdges, labels: DataFrame) -> DataFrame:
    messages = links.send(labels).selectExpr(
        "explode(array(src, dst)) AS user_id", "label"
    )
    return messages.groupBy("user_id").agg(F.min("label").alias("label"))


def _partition_local_roots(edges: DataFrame) -> DataFrame:
    """Return one row per vertex and partition chunk, with `root` set to the minimum id reachable within that chunk."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(batches, BATCHES_IN_MEMORY):
            endpoints = np.concatenate(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            ids, indices = np.unique(endpoints, return_inverse=True)
            roots = np.arange(len(ids))
            unmerged_edges = indices.reshape(2, len(endpoints) // 2)
            while unmerged_edges.size:
                np.minimum.at(
                    roots, unmerged_edges.max(axis=0), unmerged_edges.min(axis=0)
                )
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                unmerged_edges = roots[unmerged_edges]
                unmerged_edges = unmerged_edges[
                    :, unmerged_edges[0] != unmerged_edges[1]
                ]
            yield pa.record_batch({"user_id": ids, "root": ids[roots]})

    return edges.selectExpr("bigint(src)", "bigint(dst)").mapInArrow(
        find_roots, "user_id long, root long"
    )


def component_labels(edges: DataFrame) -> DataFrame:
    """Return each vertex's `user_id` and a `label` unique to its component, treating edges as undirected.

    Edges are first contracted within each partition. Each round then rehashes the vertices, labels each with the
    minimum hash within a few hops, and contracts the graph again (Bögeholz, Brand and Todor, 2020). The number of
    rounds is logarithmic in the graph size, regardless of diameter, and each round runs on a smaller graph.
    """
    roots = materialize(_partition_local_roots(edges))
    levels = [materialize(roots.groupBy("user_id").agg(F.min("root").alias("label")))]
    if row_count(roots) == row_count(levels[0]):
        return levels[0]
    cross_chunk_edges = roots.join(levels[0], "user_id").filter("root != label")
    graph = materialize(
        cross_chunk_edges.select(explode_both_directions("root", "label")).distinct()
    )
    while row_count(graph):
        with linked(graph) as links:
            hashes = graph.select(
                col("src").alias("user_id"),
                xxhash64(lit(len(levels)), "src").alias("label"),
            )
            levels.append(
                iterate(
                    hashes.distinct(),
                    partial(_min_neighbour_labels, links),
                    HOPS_PER_CONTRACTION,
                )
            )
        graph = materialize(
            relabel_edges(graph, levels[-1], links.hubs).filter("src != dst").distinct()
        )
    return compose_labels(levels)


@leaves_only_its_result
def connected_components(edges: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return each vertex's `component_id` (the minimum id in its component) and `component_size`.

    Edges are treated as undirected. Any `users` without edges are added as singleton components.
    """
    labels = component_labels(edges)
    components = canonicalize_labels(labels, "component_id", "component_size")
    if users is None:
        return components
    isolated_users = users.join(labels, "user_id", "left_anti")
    return components.union(isolated_users.selectExpr("user_id", "user_id", "1L"))
