"""Edge list utilities and the message-passing step shared by the iterative graph algorithms.

A directed edge list has `src`, `dst` and `weight`; duplicate connections are aggregated into one weighted edge.
An undirected edge list has `src` and `dst`, and stores each pair of neighbours once in each direction.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    struct,
)

from kithnet.operators.skew import (
    HotKeys,
    is_broadcastable,
    skew_safe_lookup,
    task_count,
)
from kithnet.sources.scratch import materialize, row_count


def drop_null_endpoints(connections: DataFrame) -> DataFrame:
    """Drop connections or edge events where either user id is null."""
    return connections.filter(col("user_a").isNotNull() & col("user_b").isNotNull())


def unit_weight_edges(connections: DataFrame) -> DataFrame:
    """Return one directed edge of weight 1 per connection. Unlike `directed_edges`, this needs no shuffle."""
    return drop_null_endpoints(connections).selectExpr(
        "user_a AS src", "user_b AS dst", "1L AS weight"
    )


def directed_edges(connections: DataFrame) -> DataFrame:
    """Return one edge per ordered pair, weighted by its row count."""
    return (
        unit_weight_edges(connections)
        .groupBy("src", "dst")
        .agg(count("*").alias("weight"))
    )


def materialize_edges(connections: DataFrame) -> DataFrame:
    """Materialize `directed_edges`, range-partitioned and sorted, for jobs that read them repeatedly.

    A vertex's out-edges are contiguous, so aggregating by source shuffles one row per vertex instead of one per edge.
    A hub's out-edges span multiple partitions.
    """
    pairs = drop_null_endpoints(connections).select("user_a", "user_b")
    return materialize(
        directed_edges(pairs.repartitionByRange(*pairs.columns)).sortWithinPartitions(
            "src", "dst"
        )
    )


def explode_both_directions(left: str, right: str) -> Column:
    """Generate the rows (src, dst) = (left, right) and (right, left) in a single table scan."""
    edges = [
        struct(col(a).alias("src"), col(b).alias("dst"))
        for a, b in [(left, right), (right, left)]
    ]
    return inline(array_distinct(array(*edges)))


def undirected_edges(connections: DataFrame, keep_self_loops: bool = True) -> DataFrame:
    """Return deduplicated edges in both directions. Self-loops, if kept, appear once."""
    df = drop_null_endpoints(connections)
    if not keep_self_loops:
        df = df.filter(col("user_a") != col("user_b"))
    pairs = df.select(
        least("user_a", "user_b").alias("low"),
        greatest("user_a", "user_b").alias("high"),
    )
    return pairs.distinct().select(explode_both_directions("low", "high"))


def with_self_loops(edges: DataFrame) -> DataFrame:
    """Add a self-loop to every vertex. Expects an undirected edge list without self-loops."""
    return edges.select("src", "dst").union(
        edges.select("src").distinct().select("src", "src")
    )


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct endpoints as `user_id`."""
    return edges.select(explode(array("src", "dst")).alias("user_id")).distinct()


def degrees(edges: DataFrame) -> DataFrame:
    """Return each vertex's weighted out-degree, weighted in-degree and their sum. A self-loop counts towards both."""
    endpoints = edges.selectExpr(
        "stack(2, src, weight, weight * 0, dst, weight * 0, weight) AS (user_id, sent, got)"
    )
    totals = endpoints.groupBy("user_id").agg(
        F.sum("sent").alias("out_degree"), F.sum("got").alias("in_degree")
    )
    return totals.withColumn("total_connections", col("out_degree") + col("in_degree"))


def neighbour_counts(edges: DataFrame) -> DataFrame:
    """Return the `degree` of each `user_id` in an undirected edge list."""
    return edges.groupBy(col("src").alias("user_id")).agg(count("*").alias("degree"))


def transition_weights(edges: DataFrame) -> DataFrame:
    """Add the `transition` probability: each edge's weight divided by its source's total outgoing weight."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("_total"))
    probability = (col("weight") / col("_total")).alias("transition")
    return skew_safe_lookup(edges, totals, "src").select(*edges.columns, probability)


def canonicalize_labels(
    labels: DataFrame, id_column: str, size_column: str
) -> DataFrame:
    """Replace each vertex's `label` with its group's minimum `user_id` and size."""
    groups = labels.groupBy("label").agg(
        F.min("user_id").alias(id_column), count("*").alias(size_column)
    )
    return skew_safe_lookup(labels, groups, "label").select(
        "user_id", id_column, size_column
    )


@dataclass(frozen=True)
class PartitionedEdges:
    """An edge list prepared for repeated joins on `src`. Create instances with `linked`."""

    edges: DataFrame
    hubs: HotKeys
    by_source: DataFrame
    _tasks: int | None = None

    def send(self, vertex_values: DataFrame) -> DataFrame:
        """Join each row of `vertex_values`, keyed by `user_id`, to that vertex's outgoing edges."""
        src_values = self.hubs.replicate(
            vertex_values.withColumnRenamed("user_id", "src"), "src"
        )
        join_keys = self.hubs.join_columns("src")
        if self._tasks:
            src_values = src_values.repartition(self._tasks, *join_keys)
        return self.by_source.join(src_values, join_keys).drop(*join_keys[1:])


@contextmanager
def linked(edges: DataFrame, cost: float = 1.0) -> Iterator[PartitionedEdges]:
    """Partition, sort and cache an edge list once for reuse across iterations, salting hub keys to reduce skew.

    Only the per-vertex values then move between executors. Lost cache blocks are recomputed from a materialized
    copy. `cost` is the work per edge per iteration, relative to summing a single number.
    """
    edges = materialize(edges)
    if cost <= 1 and is_broadcastable(edges):
        yield PartitionedEdges(edges, HotKeys(), edges)
        return
    hubs = HotKeys.of(edges, "src")
    join_keys = hubs.join_columns("src")
    num_tasks = task_count(edges.sparkSession, row_count(edges) * cost)
    by_source = (
        hubs.scatter(edges, "src")
        .repartition(num_tasks, *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    # If the vertex values had more partitions than the edges, Spark would reshuffle the edges to match.
    has_fewer_partitions = num_tasks < int(
        edges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    try:
        by_source.count()
        yield PartitionedEdges(
            edges,
            hubs,
            by_source,
            num_tasks if has_fewer_partitions and not is_broadcastable(edges) else None,
        )
    finally:
        by_source.unpersist()
