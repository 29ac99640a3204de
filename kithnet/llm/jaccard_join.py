"""An exact Jaccard self-join of documents on their word shingles, using parity sketches.

1. Sketch every text in one pass. Documents with identical sets are deduplicated into one *node*, identified by the
   smallest id.
2. Bucket nodes by block key. Each node drops its most frequent keys, up to its number of spare keys, so boilerplate
   shared by many documents does not generate candidate pairs.
3. Pick the node with the highest typicality (sum of shared key frequencies) as each bucket's pivot, and merge buckets
   with the same pivot into a candidate group, or *circle*. Any two similar nodes share at least one circle.
4. Filter pairs within each circle by the Hamming distance of their sketches, then verify the rest on the full sets.

Shingles are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    lit,
    row_number,
    struct,
    zip_with,
)

from kithnet.graph.components import connected_components
from kithnet.llm.batches import make_text_udf
from kithnet.llm.corpus import document_key
from kithnet.llm.parity_sketch import SKETCH_SCHEMA, ParityScheme
from kithnet.operators.skew import (
    HotKeys,
    skew_safe_many_to_many_join,
    skew_safe_lookup,
)
from kithnet.sources.scratch import Saved, leaves_only_its_result, materialize

# Comparing two sketches takes about as long as joining this many rows.
SCREENING_COST = 100


def _alias_join_side(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Suffix every column except the join keys with `side`."""
    return df.withColumnsRenamed(
        {name: f"{name}_{side}" for name in df.columns if name not in join_keys}
    )


@leaves_only_its_result
def _circles(nodes: DataFrame) -> DataFrame:
    """Return one row per candidate group member: `circle`, `pivot`, pivot `typicality`, `node`, `size`, `sketch`."""
    node_keys = nodes.select("node", "band", explode("keys").alias("key"))
    key_counts = node_keys.groupBy("key").agg(count("*").alias("crowd"))
    shared_keys = Saved(key_counts.filter("crowd > 1"), most=F.max("crowd"))
    hot_keys = HotKeys.among(shared_keys.rows, "key", "crowd", shared_keys["most"])

    window = Window.partitionBy("node", "band")
    entries = hot_keys.join(node_keys, shared_keys.rows, "key").join(
        nodes.select("node", "band", "spare"), ["node", "band"]
    )
    entries = entries.withColumns(
        {
            "place": row_number().over(window.orderBy(desc("crowd"), "key")),
            "typicality": F.sum("crowd").over(window),
        }
    )
    buckets = materialize(
        entries.filter("place > spare").select("key", "band", "node", "typicality")
    )

    best_pivot = F.max(struct("typicality", col("node").alias("pivot"))).alias("best")
    pivots = (
        buckets.groupBy("key")
        .agg(best_pivot, count("*").alias("members"))
        .filter("members > 1")
    )
    members = hot_keys.join(
        buckets.drop("typicality"), materialize(pivots.select("key", "best.*")), "key"
    )
    members = (
        members.drop("key")
        .distinct()
        .join(nodes.select("node", "band", "size", "sketch"), ["node", "band"])
    )
    return members.withColumn("circle", concat_ws("/", "pivot", "band")).drop("band")


class JaccardJoin:
    """Near-duplicate candidates among a set of documents, from which `links` or `components` are computed.

    `members` has one row per input row: `doc_id`, `n_shingles`, its `node`, and `n_copies`, the number of other
    rows with an identical shingle set.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        self._scheme = scheme = ParityScheme.of(width, threshold)
        docs = docs.select(document_key().alias("doc_id"), "text")
        sketch = make_text_udf(scheme.sketches, SKETCH_SCHEMA)(col("text"))
        sketches = Saved(
            docs.select("doc_id", sketch.alias("sketched")).select(
                "doc_id", "sketched.*"
            )
        )
        self.members = materialize(self._members(sketches.rows))

        duplicate_ids = materialize(
            self.members.filter("doc_id != node").select("doc_id")
        )
        deduplicated = sketches.rows.join(duplicate_ids, "doc_id", "left_anti")
        self._circles = _circles(
            deduplicated.selectExpr(
                "doc_id AS node", "n_shingles AS size", "inline(bands)"
            )
        )
        sketches.free()

        candidate_ids = materialize(
            self._circles.select(col("node").alias("doc_id")).distinct()
        )
        shingles = make_text_udf(scheme.sets, "array<long>")(col("text")).alias(
            "shingles"
        )
        candidate_docs = docs.join(candidate_ids, "doc_id", "left_semi")
        self._sets = materialize(
            candidate_docs.select(col("doc_id").alias("node"), shingles)
        )

    def links(self) -> DataFrame:
        """Return each pair of similar nodes once: `node_a`, the larger `node_b`, and their `similarity`.

        Together with `members`, this covers all matching document pairs. The pair count is quadratic in the size of a
        near-duplicate group, a cost that `components` avoids.
        """
        members = self._circles.select("circle", "node", "size", "sketch")
        return self._verified(
            self._screened(members, members, col("node_a") < col("node_b"))
        )

    def components(self) -> DataFrame:
        """Return `members` with `node` replaced by `component_id`, the smallest id in its connected component.

        Nodes are first matched to pivots, which takes one verification each and connects most of a near-duplicate
        group. After that, only nodes not yet connected to a pivot are compared with the rest of its circle.
        """
        members = self._circles.drop("pivot", "typicality")
        pivots = self._circles.filter("node = pivot").drop("pivot")
        pivot_pairs = skew_safe_lookup(
            _alias_join_side(members, "a", "circle"),
            _alias_join_side(pivots, "b", "circle"),
            "circle",
        )
        best_pivot = F.max(struct("typicality_b", "node_b"))["node_b"].alias("node_b")
        pivot_pairs = pivot_pairs.filter(
            (col("node_a") != col("node_b")) & self._sketches_agree()
        )
        pivot_links = materialize(
            self._verified(pivot_pairs.groupBy("node_a").agg(best_pivot))
        )

        labelled = self._labelled(self._circles, pivot_links)
        pivot_components = labelled.filter("node = pivot").selectExpr(
            "circle", "component_id AS of_pivot"
        )
        unconnected = skew_safe_lookup(labelled, pivot_components, "circle").filter(
            "component_id != of_pivot"
        )
        # Compare unconnected nodes with each other in one order only, and always with the pivot's component.
        needs_comparison = expr(
            "component_id_a < component_id_b OR component_id_b = of_pivot_a"
        )
        remaining_links = self._verified(
            self._screened(materialize(unconnected), labelled, needs_comparison)
        )
        return self._labelled(self.members, pivot_links.union(remaining_links)).drop(
            "node"
        )

    @staticmethod
    def _members(sketches: DataFrame) -> DataFrame:
        non_empty = sketches.filter("n_shingles > 0").select(
            "doc_id", "n_shingles", "fingerprint"
        )
        groups = non_empty.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("equals")
        )
        duplicate_groups = Saved(groups.filter("equals > 1"), most=F.max("equals"))
        hot_keys = HotKeys.among(
            duplicate_groups.rows, "fingerprint", "equals", duplicate_groups["most"]
        )
        members = hot_keys.join(non_empty, duplicate_groups.rows, "fingerprint", "left")
        members = members.unionByName(
            sketches.filter("n_shingles = 0").select("doc_id", "n_shingles"), True
        )
        return members.selectExpr(
            "doc_id",
            "n_shingles",
            "nvl(node, doc_id) AS node",
            "nvl(equals - 1, 0) AS n_copies",
        )

    @staticmethod
    def _labelled(df: DataFrame, links: DataFrame) -> DataFrame:
        """Add `component_id`, the smallest id in the connected component of each `node`."""
        components = connected_components(
            links.selectExpr("node_a AS src", "node_b AS dst")
        )
        labelled = skew_safe_lookup(
            df, components.selectExpr("user_id AS node", "component_id"), "node", "left"
        )
        return materialize(
            labelled.withColumn("component_id", coalesce("component_id", "node"))
        )

    def _sketches_agree(self) -> Column:
        """Check that the Hamming distance and the size difference are within the bound implied by the threshold."""
        differing_bits = zip_with(
            "sketch_a", "sketch_b", lambda a, b: bit_count(a.bitwiseXOR(b))
        )
        distance = aggregate(
            differing_bits, lit(0).cast("long"), lambda acc, bits: acc + bits
        )
        numer = self._scheme.shared
        denom = self._scheme.total
        size_a = col("size_a")
        size_b = col("size_b")
        bound = (size_a + size_b) * (denom - numer)
        return (F.abs(size_a - size_b) * (denom + numer) <= bound) & (
            distance * (denom + numer) <= bound
        )

    def _screened(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """Return same-circle pairs that pass `condition` and the sketch filter, tiling large circles across tasks."""
        pairs = skew_safe_many_to_many_join(
            _alias_join_side(left, "a", "circle"),
            _alias_join_side(right, "b", "circle"),
            "circle",
            ["node_a"],
            SCREENING_COST,
        )
        return (
            pairs.filter(condition & self._sketches_agree())
            .select("node_a", "node_b")
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs)
        hot_keys = {side: HotKeys.of(pairs, f"node_{side}") for side in "ab"}
        for side in "ab":
            pairs = hot_keys[side].join(
                pairs, _alias_join_side(self._sets, side), f"node_{side}"
            )
        overlaps = pairs.selectExpr(
            "node_a",
            "node_b",
            "bigint(size(array_intersect(shingles_a, shingles_b))) AS common",
            "size(shingles_a) + size(shingles_b) AS together",
        )
        numer = self._scheme.shared
        denom = self._scheme.total
        matches = overlaps.filter(
            col("common") * (denom + numer) >= col("together").cast("long") * numer
        )
        return matches.selectExpr(
            "node_a", "node_b", "common / (together - common) AS similarity"
        ).distinct()


@leaves_only_its_result
def near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group the documents whose sets of `width`-word shingles have a Jaccard similarity of `threshold` or more.

    Returns, for each row, `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and
    `n_copies` (the number of other rows with an identical set). There are no false negatives, and the threshold is
    inclusive. Words are split on ASCII whitespace, and only A to Z are lowercased.

    A text of fewer than `width` words is one shingle, and long texts are not truncated. A null or empty text has an
    empty set and matches nothing. Rows with the same `doc_id` are assumed to be duplicates, and a null `doc_id` falls
    back to the row's `document_key`. Empty input returns no rows. Other columns are not read.
    """
    return (
        JaccardJoin(docs, width, threshold)
        .components()
        .select("doc_id", "n_shingles", "component_id", "n_copies")
    )
