"""Triangle counts and clustering coefficients for an undirected edge list without self-loops.

Vertices are ordered by degree, and each triangle is enumerated only from its lowest-ranked vertex. In a graph
with m edges, no vertex has more than sqrt(2m) higher-ranked neighbours, and a high-degree vertex has almost
none, so hubs are counted exactly without generating all pairs of their neighbours.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from kithnet.functions.hashing import SEED, hash_to_uniform
from kithnet.functions.scores import or_zero
from kithnet.graph.edges import neighbour_counts
from kithnet.operators.skew import HotKeys, task_count
from kithnet.sources.scratch import Saved, materialize

# An estimate is accepted when its error tolerance is at least this many standard errors.
CONFIDENCE_Z_SCORE = 4

# Minimum number of sampled vertices with a triangle for the standard error to be reliable.
MIN_NONZERO_SAMPLES = 500


def _wedge_count(degree: Column) -> Column:
    return degree * (degree - 1) / 2


def _edges_to_higher_degree(
    edges: DataFrame, sources: DataFrame, degrees: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Return the edges from `sources` to higher-degree neighbours, with `dst_degree`. Ties are broken by id."""
    source_edges = hot_keys.join(
        edges, sources.withColumnRenamed("user_id", "src"), "src"
    )
    with_degrees = hot_keys.join(
        source_edges,
        degrees.selectExpr("user_id AS dst", "degree AS dst_degree"),
        "dst",
    )
    return with_degrees.filter(
        "degree < dst_degree OR degree = dst_degree AND src < dst"
    )


def clustering_coefficient(edges: DataFrame) -> DataFrame:
    """Compute each account's `degree`, `triangles` and `coefficient` (the fraction of connected neighbour pairs)."""
    edges = materialize(edges)
    degrees = materialize(neighbour_counts(edges))
    hot_keys = HotKeys.of(edges, "src")
    oriented_edges = _edges_to_higher_degree(edges, degrees, degrees, hot_keys)
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    joined = hot_keys.join(
        adjacency.withColumn("dst", explode("above")),
        adjacency.toDF("dst", "above_dst"),
        "dst",
    )
    triangle_counts = (
        joined.selectExpr(
            "src", "dst", "explode(array_intersect(above, above_dst)) AS top"
        )
        .selectExpr("explode(array(src, dst, top)) AS user_id")
        .groupBy("user_id")
        .agg(count("*").alias("triangles"))
    )
    counts = degrees.join(triangle_counts, "user_id", "left").select(
        "user_id", "degree", or_zero("triangles")
    )
    return counts.withColumn(
        "coefficient", zeroifnull(try_divide("triangles", _wedge_count(col("degree"))))
    )


def _sampled_triangle_stats(
    edges: DataFrame, degrees: DataFrame, hot_keys: HotKeys, probability: Column
) -> DataFrame:
    """Sample vertices and aggregate the triangles in which each is the lowest-ranked vertex.

    Returns the inclusion probability (`chance`), the number of `triangles`, and their contribution to the sum of
    clustering `coefficients`.
    """
    sample = degrees.withColumn("chance", probability).filter(
        hash_to_uniform(SEED, "corner", "user_id") < col("chance")
    )
    adjacency = Saved(
        _edges_to_higher_degree(edges, sample, degrees, hot_keys)
        .groupBy(col("src").alias("corner"), "degree", "chance")
        .agg(collect_list(struct("dst", "dst_degree")).alias("above")),
        wedges=F.sum(_wedge_count(size("above").cast("long"))),
    )
    triangles = (
        adjacency.rows.selectExpr("*", "posexplode(above) AS (place, one)")
        .repartition(
            task_count(edges.sparkSession, adjacency["wedges"] or 0), "corner", "place"
        )
        .selectExpr(
            "corner",
            "degree",
            "chance",
            "one",
            "explode(slice(above, 1, place)) AS other",
        )
        .join(edges, expr("src = one.dst AND dst = other.dst"), "left_semi")
    )
    contribution = sum(
        1 / _wedge_count(col(degree))
        for degree in ("degree", "one.dst_degree", "other.dst_degree")
    )
    return triangles.groupBy("corner", "chance").agg(
        count("*").alias("triangles"), F.sum(contribution).alias("coefficients")
    )


def estimate_clustering(
    edges: DataFrame,
    triangle_error: float = 0.1,
    coefficient_error: float = 0.01,
    sample_size: int = 20_000,
) -> DataFrame:
    """Return one row with exact vertex and wedge counts and estimates of the triangle count and mean coefficient.

    Triangles are enumerated only from a sample of lowest-ranked vertices, biased towards high degrees, and
    weighted by inverse inclusion probability. The sample grows until its standard errors are well within the
    tolerances: `triangle_error` is relative and `coefficient_error` is absolute.
    """
    graph = Saved(edges)
    wedges = expr("zeroifnull(sum(degree * (degree - 1) DIV 2))")
    degrees = Saved(neighbour_counts(graph.rows), wedges=wedges)
    hot_keys = HotKeys.of(graph.rows, "src")
    num_vertices = max(degrees.count, 1)
    sample_rate = sample_size / num_vertices
    relative_degree = col("degree") * (num_vertices / max(graph.count, 1))
    while True:
        probability = least(sample_rate * greatest(relative_degree, lit(1.0)), lit(1.0))
        stats = (
            _sampled_triangle_stats(graph.rows, degrees.rows, hot_keys, probability)
            .selectExpr(
                "count(*) AS corners",
                "zeroifnull(sum(triangles / chance)) AS triangles",
                "zeroifnull(sum(coefficients / chance)) AS coefficients",
                "sum((1 - chance) * pow(triangles / chance, 2)) AS triangle_variance",
                "sum((1 - chance) * pow(coefficients / chance, 2)) AS coefficient_variance",
            )
            .first()
        )
        if sample_rate >= 1 or (
            stats.corners >= MIN_NONZERO_SAMPLES
            and CONFIDENCE_Z_SCORE * math.sqrt(stats.triangle_variance)
            <= triangle_error * stats.triangles
            and CONFIDENCE_Z_SCORE * math.sqrt(stats.coefficient_variance)
            <= coefficient_error * num_vertices
        ):
            break
        sample_rate *= 8
    return edges.sparkSession.range(1).select(
        lit(degrees.count).cast("long").alias("vertex_count"),
        lit(degrees["wedges"]).cast("long").alias("wedge_count"),
        lit(round(stats.triangles)).cast("long").alias("triangles"),
        lit(stats.coefficients / num_vertices).alias("mean_coefficient"),
    )
