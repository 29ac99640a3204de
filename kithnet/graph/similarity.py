"""Exact Jaccard similarity of neighbour sets in an undirected edge list, without enumerating a hub's neighbour pairs.

Pairs with a common non-hub neighbour are enumerated, producing at most `hub_degree` rows per edge, and their common
hubs are added afterwards. Pairs that share only hubs are too numerous to enumerate. However, two accounts of
degrees a and b that share c hubs score c / (a + b - c), so only a hub's low-degree neighbours can qualify,
and an upper bound allows the search to terminate early.

Even the enumerated pairs far outnumber the edges, so they aren't shuffled. Instead, adjacency lists are shuffled by
each account's partition key (`home`), and its pairs are generated, aggregated and pruned within that partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from kithnet.graph.edges import explode_both_directions, neighbour_counts
from kithnet.graph.paths import PAIR_COLUMNS, exclude_connected, drop_self_loops
from kithnet.operators.ranking import top_n_unseen_within_depth, with_row_number, top_n
from kithnet.operators.skew import (
    MIN_ROWS_PER_TASK,
    HotKeys,
    skew_safe_many_to_many_join,
    is_broadcastable,
    skew_safe_lookup,
    prefilter_by_join_key,
    rows_per_task,
    task_count,
)
from kithnet.operators.threshold import top_k_candidates, refine_top_k_from_lists, tier
from kithnet.sources.scratch import Saved, leaves_only_its_result, materialize

# Accounts with more neighbours than this are hubs. The value affects performance only, not results.
HUB_DEGREE = 256

# Approximate memory cost of aggregating and sorting one pair, relative to a plain row.
PAIR_COST = 8

_PAIR_ATTRIBUTES = ["connected", "src_degree", "degree_sum", "src_hubs", "dst_hubs"]


def _jaccard(intersection_size: Column, degree_sum: Column) -> Column:
    return intersection_size / (degree_sum - intersection_size)


def _with_jaccard(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("jaccard", _jaccard(col("shared"), col("degree_sum")))


def _estimate_num_partitions(
    spark: SparkSession, num_pairs: float, cost: int = 1
) -> int:
    """Return a partition count that keeps the number of pairs per task constant as the graph grows."""
    return max(
        task_count(spark, num_pairs),
        math.ceil(num_pairs / max(rows_per_task(spark) / cost, MIN_ROWS_PER_TASK)),
    )


def _build_account_stats(edges: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Compute each account's `hubs`, `degree` and `anchor`, a MinHash that accounts with common neighbours tend to share.

    Hubs are never used as anchors for their neighbours, since that would cause skew.
    """
    neighbour_hashes = edges.selectExpr(
        "src AS user_id", "hash(dst) AS draw", "false AS is_hub"
    )
    neighbour_hashes = neighbour_hashes.union(
        hub_edges.selectExpr("user_id", "hash(hub)", "true")
    )
    return neighbour_hashes.groupBy("user_id").agg(
        count_if("is_hub").alias("hubs"),
        count_if(~col("is_hub")).alias("degree"),
        expr(
            "least(hash(user_id), nullif(min(draw), min(IF(is_hub, draw, NULL)))) AS anchor"
        ),
    )


def _save_with_pair_stats(accounts: DataFrame, hub_degree: int) -> Saved:
    """Save the accounts with their max degree (`highest`), max neighbourhood size (`widest`) and total `pairs`."""
    neighbourhood_size = when(col("degree") <= hub_degree, col("degree")).otherwise(1)
    metrics = {
        "highest": F.max("degree"),
        "widest": F.max(neighbourhood_size),
        "pairs": F.sum(col("degree") * neighbourhood_size),
    }
    return Saved(
        accounts, **{name: zeroifnull(value) for name, value in metrics.items()}
    )


def _max_neighbourhood_load(account_stats: Saved) -> float:
    """Return the maximum number of pairs one neighbourhood generates per member, as a fraction of task capacity."""
    return account_stats["widest"] / rows_per_task(account_stats.rows.sparkSession)


def _salt_bucket(account_col: str, load: Column) -> Column:
    """Hash accounts into enough salt buckets for `load`, which is measured in tasks."""
    return pmod(xxhash64(account_col), floor(load) + 1)


def _assign_partition_keys(
    accounts: DataFrame, neighbour_anchors: DataFrame, neighbourhood_load: float
) -> DataFrame:
    """Assign partition keys (`home`) that co-locate accounts in the same neighbourhoods to reduce replication.

    `neighbour_anchors` has one `anchor` per neighbour of each non-hub `user_id`, which is assigned the most frequent one.
    Groups that might exceed task capacity are salted across several keys. An account that might exceed it alone
    gets a null key. Partition keys never affect results.
    """
    anchor_counts = neighbour_anchors.groupBy("user_id", "anchor").count()
    top_anchors = top_n(
        anchor_counts, ["user_id"], [desc("count"), "anchor"], 1
    ).select("user_id", "anchor")
    with_anchor = accounts.drop("anchor").join(top_anchors, "user_id", "left")
    with_anchor = with_anchor.withColumn(
        "anchor", coalesce("anchor", F.hash("user_id"))
    )
    load = col("degree") * neighbourhood_load
    partition_key = F.hash(
        "anchor",
        _salt_bucket(
            "user_id",
            F.sum("degree").over(Window.partitionBy("anchor")) * neighbourhood_load,
        ),
    )
    return with_anchor.withColumn("home", when(load <= 1, partition_key)).drop("anchor")


def _replicate_neighbourhoods(neighbourhoods: DataFrame) -> DataFrame:
    """Replicate each neighbourhood once per distinct member `home`, with the matching members' indices in `places`."""
    member_cols = (
        f"members.{name} AS {name}" for name in ("user_id", "degree", "hubs")
    )
    return (
        neighbourhoods.selectExpr("centre", *member_cols, "members.home AS homes")
        .withColumn("home", explode(array_distinct("homes")))
        .withColumn(
            "places",
            expr("filter(sequence(0, size(homes) - 1), place -> homes[place] = home)"),
        )
        .drop("homes")
    )


def _expand_neighbour_pairs(replicas: DataFrame) -> DataFrame:
    """Pair each member indexed by `places` with every other member, and with the centre (marked as `connected`)."""
    exploded = replicas.withColumn("one", explode("places"))
    pairs = exploded.selectExpr(
        "*", "posexplode(concat(user_id, array(centre))) AS (other, dst)"
    ).selectExpr(
        "home",
        "user_id[one] AS src",
        "dst",
        "int(other < size(user_id)) AS shared",
        "other = size(user_id) AS connected",
        "degree[one] AS src_degree",
        "degree[one] + get(degree, other) AS degree_sum",
        "hubs[one] AS src_hubs",
        "get(hubs, other) AS dst_hubs",
    )
    return drop_self_loops(pairs)


def _aggregate_and_filter_pairs(
    cooccurrences: DataFrame, predicate: Column
) -> DataFrame:
    """Sum `shared` by `home` and pair, and keep the pairs that satisfy `predicate`."""
    attribute_aggs = (F.max(name).alias(name) for name in _PAIR_ATTRIBUTES)
    pairs = cooccurrences.groupBy("home", *PAIR_COLUMNS).agg(
        F.sum("shared").alias("shared"), *attribute_aggs
    )
    return (
        _with_jaccard(pairs)
        .withColumn("matters", predicate)
        .filter("matters")
        .drop("home", "jaccard", "matters")
    )


def _max_shared_hubs() -> Column:
    return least("src_hubs", "dst_hubs")


def _jaccard_upper_bound() -> Column:
    """Bound a pair's similarity by assuming it shares as many hubs as possible on top of its `shared` non-hubs."""
    return _jaccard(
        least(col("shared") + _max_shared_hubs(), col("degree_sum") / 2),
        col("degree_sum"),
    )


def _can_reach_top_k(k: int) -> Column:
    """Return whether a non-neighbour is in a source's current top k, or could be once common hubs are counted."""
    window = Window.partitionBy("src", "home").orderBy(
        "connected", desc("jaccard"), "dst"
    )
    kth_score = nth_value("jaccard", max(k, 1)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return ~col("connected") & (
        (row_number().over(window) <= k)
        | ((_max_shared_hubs() > 0) & (_jaccard_upper_bound() >= kth_score))
    )


@dataclass(frozen=True)
class _Neighbourhoods:
    """An adjacency-list representation of a graph, with hubs handled separately.

    Attributes:
        accounts: Accounts eligible for pairing: `user_id`, `degree`, `hubs` (number of hub neighbours) and
            `scope`, which must match within a pair.
        hub_edges: Account-to-hub edges: `user_id`, `hub` and `hub_degree`.
        circles: The neighbours of each `centre` per scope, as a `members` array. A hub's neighbours are
            split into single-member arrays.
        everyone: All accounts, with the metrics from `_save_with_pair_stats`.
        hot: Accounts with too many edges for one task.
    """

    accounts: DataFrame
    hub_edges: Saved
    circles: DataFrame
    everyone: Saved
    hot: HotKeys

    @classmethod
    def of(
        cls,
        edges: DataFrame,
        hub_degree: int,
        scopes: DataFrame | None = None,
        min_degree: int = 1,
    ) -> "_Neighbourhoods":
        hot_keys = HotKeys.of(edges, "src")
        account_degrees = neighbour_counts(edges)
        # Materialize the hubs so their size is known. A small table is broadcast; a large one needs one shuffle.
        hubs = materialize(
            account_degrees.filter(col("degree") > hub_degree).toDF("src", "hub_degree")
        )
        flagged_edges = hot_keys.join(edges, hubs, "src", "left")
        if not is_broadcastable(hubs):
            flagged_edges = materialize(flagged_edges)
        hub_edges = Saved(
            flagged_edges.filter("hub_degree > 0").selectExpr(
                "dst AS user_id", "src AS hub", "hub_degree"
            )
        )
        account_stats = _save_with_pair_stats(
            _build_account_stats(edges, hub_edges.rows), hub_degree
        )
        accounts = account_stats.rows.filter(col("degree") >= min_degree).withColumn(
            "scope", lit(0)
        )
        if scopes is not None:
            accounts = accounts.drop("scope").join(scopes, "user_id")

        memberships = flagged_edges.selectExpr(
            "src AS centre",
            "dst AS user_id",
            "IF(hub_degree IS NULL, NULL, dst) AS alone",
        )
        num_partitions = _estimate_num_partitions(
            edges.sparkSession, account_stats["pairs"]
        )
        neighbour_anchors = hot_keys.join(
            memberships.filter("alone IS NULL").drop("alone"),
            account_stats.rows,
            "user_id",
        )
        neighbour_anchors = neighbour_anchors.selectExpr(
            "centre AS user_id", "anchor"
        ).repartition(num_partitions, "user_id")
        accounts = materialize(
            _assign_partition_keys(
                accounts, neighbour_anchors, _max_neighbourhood_load(account_stats)
            )
        )
        neighbourhoods = (
            hot_keys.join(memberships, accounts, "user_id")
            .withColumn("home", coalesce("home", F.hash("centre")))
            .repartition(num_partitions, "centre", "alone")
            .groupBy("centre", "alone", "scope")
            .agg(
                expr(
                    "sort_array(collect_list(struct(hubs, degree, user_id, home))) AS members"
                )
            )
        )
        return cls(
            accounts.drop("home"), hub_edges, neighbourhoods, account_stats, hot_keys
        )

    def around(self, user_ids: Sequence[int]) -> "_Neighbourhoods":
        """Keep only the neighbourhoods that contain at least one of the given accounts."""
        contains_user = exists(
            "members", lambda member: member["user_id"].isin(list(user_ids))
        )
        return replace(self, circles=self.circles.filter(contains_user))

    def close_pairs(self, predicate: Column) -> DataFrame:
        """Return pairs with a common non-hub neighbour: `src`, `dst`, `shared` and `degree_sum`.

        `_aggregate_and_filter_pairs` applies `predicate` to both directions of each pair before common hubs are counted.
        A pair that passes in one direction may be returned in both.
        """
        predicate = (col("shared") > 0) & predicate
        neighbourhood_load = _max_neighbourhood_load(self.everyone)
        num_partitions = _estimate_num_partitions(
            self.accounts.sparkSession, self.everyone["pairs"], PAIR_COST
        )
        load = col("src_degree") * neighbourhood_load
        has_skewed_accounts = self.everyone["highest"] * neighbourhood_load > 1
        pairs = _aggregate_and_filter_pairs(
            _expand_neighbour_pairs(
                _replicate_neighbourhoods(self.circles).repartition(
                    num_partitions, "home"
                )
            ),
            (load > 1) | predicate,
        )
        if has_skewed_accounts or self.hub_edges.count:
            pairs = materialize(pairs)
        if has_skewed_accounts:
            # Accounts with no partition key have partial counts in many tasks. Merge and filter them per salt bucket.
            salted_pairs = pairs.filter(load > 1).withColumn(
                "home", _salt_bucket("dst", load)
            )
            pairs = pairs.filter(load <= 1).unionByName(
                materialize(_aggregate_and_filter_pairs(salted_pairs, predicate))
            )

        metric_cols = ["shared", "degree_sum"]
        exact_counts = pairs.filter(_max_shared_hubs() == 0).select(
            *PAIR_COLUMNS, *metric_cols
        )
        if not self.hub_edges.count:
            return exact_counts
        # Count common hubs once per remaining pair, starting from the endpoint with fewer hubs.
        is_canonical = "(src_hubs, src) < (dst_hubs, dst)"
        endpoint_exprs = (
            f"IF({is_canonical}, src, dst) AS src",
            f"IF({is_canonical}, dst, src) AS dst",
        )
        partial_counts = (
            pairs.filter(_max_shared_hubs() > 0)
            .selectExpr(*endpoint_exprs, *metric_cols)
            .distinct()
        )
        counts_with_hubs = self.plus_hubs(
            partial_counts.withColumn("walker", col("src"))
        )
        return exact_counts.unionByName(
            counts_with_hubs.select(
                explode_both_directions(*PAIR_COLUMNS), *metric_cols
            )
        )

    def plus_hubs(self, pairs: DataFrame) -> DataFrame:
        """Add the common hub count to `shared` for distinct pairs, by checking the hubs of the endpoint in `walker`."""
        hub_edges = self.hub_edges.rows
        pair_hubs = skew_safe_many_to_many_join(
            materialize(pairs),
            hub_edges.selectExpr("user_id AS walker", "hub"),
            "walker",
            PAIR_COLUMNS,
        )
        joined = pair_hubs.withColumn(
            "user_id", expr("IF(walker = src, dst, src)")
        ).join(hub_edges, ["user_id", "hub"], "left")
        return joined.groupBy(*PAIR_COLUMNS).agg(
            expr("max(shared) + count(hub_degree) AS shared"),
            F.max("degree_sum").alias("degree_sum"),
        )

    def hub_followers(self) -> DataFrame:
        """Return one row per account and `hub`, with `left` ranking the account's hubs by descending degree.

        For a pair's lowest-degree common hub, each account's `left` is an upper bound on the number of hubs they share.
        """
        ranked_hubs = with_row_number(
            self.hub_edges.rows, ["user_id"], [desc("hub_degree"), "hub"], "left"
        )
        return skew_safe_lookup(
            ranked_hubs.drop("hub_degree"), self.accounts, "user_id"
        )

    def hub_only_pairs(self, candidates: DataFrame) -> DataFrame:
        """Count only the common hubs of candidate pairs, which need the `_alias_as_endpoint` columns for both ends.

        This undercounts pairs that also appear in `close_pairs`, so callers keep the higher of the two results.
        """
        probe_endpoint = "IF(src_hubs <= dst_hubs, src, dst) AS walker"
        pairs = candidates.filter("src != dst").selectExpr(
            *PAIR_COLUMNS, "src_degree + dst_degree AS degree_sum", probe_endpoint
        )
        return self.plus_hubs(pairs.distinct().withColumn("shared", lit(0)))


def _alias_as_endpoint(
    followers: DataFrame, endpoint: str, *extra_cols: str
) -> DataFrame:
    prefixed_cols = (
        f"{name} AS {endpoint}_{name}" for name in ("degree", "hubs", "left")
    )
    return followers.selectExpr(f"user_id AS {endpoint}", *prefixed_cols, *extra_cols)


def _score_unconnected_pairs(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    return _with_jaccard(exclude_connected(pairs, edges)).selectExpr(
        *PAIR_COLUMNS, "jaccard AS merit"
    )


def _add_hub_only_candidates(
    graph: _Neighbourhoods,
    edges: DataFrame,
    top_k: DataFrame,
    source_filter: Column,
    k: int,
) -> DataFrame:
    """Refine the top k by scanning each hub's follower lists, one per tier of `left`, sorted by degree and id."""
    with_list_key = graph.hub_followers().withColumn(
        "list", struct("hub", "scope", tier("left").alias("tier"))
    )
    followers = materialize(
        with_row_number(
            materialize(with_list_key), ["list"], ["degree", "user_id"], "place"
        )
    )
    entries = _alias_as_endpoint(followers, "dst", "list", "place")
    lists_by_hub = (
        entries.filter("place = 1")
        .groupBy("list.hub", "list.scope")
        .agg(collect_list("list").alias("lists"))
    )
    source_lists = _alias_as_endpoint(
        skew_safe_lookup(followers, lists_by_hub, ["hub", "scope"]),
        "src",
        "explode(lists) AS list",
    ).filter(source_filter)
    upper_bound = _jaccard(
        least("src_left", "list.tier"), col("src_degree") + col("dst_degree")
    )

    def score_candidates(candidates: DataFrame) -> DataFrame:
        # The set of active sources only shrinks, so each pass needs a subset of the previous pass's edges.
        nonlocal edges
        edges = materialize(
            graph.hot.join(
                edges,
                materialize(candidates.select("src").distinct()),
                "src",
                "left_semi",
            )
        )
        return _score_unconnected_pairs(graph.hub_only_pairs(candidates), edges)

    return refine_top_k_from_lists(
        top_k, ["src"], k, source_lists, entries, upper_bound, score_candidates
    )


def _padded(
    accounts: DataFrame,
    edges: DataFrame,
    top_k: DataFrame,
    source_filter: Column,
    k: int,
) -> DataFrame:
    """Pad recommendation lists to length k with the lowest-id non-neighbours that have zero similarity."""
    combined = (
        accounts.selectExpr("user_id AS src", "degree")
        .filter(source_filter)
        .union(top_k.selectExpr("src", "NULL"))
    )
    list_lengths = combined.groupBy(col("src").alias("user_id")).agg(
        expr("int(count(*) - 1) AS filled"), (F.max("degree") + 1 + k).alias("depth")
    )
    users_to_pad = Saved(list_lengths.filter(col("filled") < k), deepest=F.max("depth"))
    if not users_to_pad.count:
        return top_k
    excluded_pairs = (
        users_to_pad.rows.selectExpr("user_id", "user_id AS dst")
        .union(edges.select(*PAIR_COLUMNS))
        .union(top_k.select(*PAIR_COLUMNS))
    )
    candidates = accounts.selectExpr("user_id AS dst")
    padding = top_n_unseen_within_depth(
        users_to_pad,
        candidates,
        "dst",
        ["dst"],
        prefilter_by_join_key(excluded_pairs, users_to_pad.rows, "user_id"),
        k,
    )
    padding = padding.selectExpr(
        "user_id AS src",
        "dst",
        "0D AS merit",
        "filled + list_position AS list_position",
    )
    return top_k.unionByName(padding.filter(col("list_position") <= k))


@leaves_only_its_result
def recommend_jaccard(
    edges: DataFrame,
    user_ids: Sequence[int] | None = None,
    k: int = 10,
    pad_zeros: bool = True,
    scopes: DataFrame | None = None,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return the k most similar non-neighbours for `user_ids` (default: all accounts), breaking ties by lowest id.

    With `pad_zeros`, accounts with no common neighbour also qualify, with a score of 0. With `scopes`, a table of
    `user_id` and `scope`, only accounts in the same scope are paired, but all neighbours count towards the score.
    """
    if pad_zeros and scopes is not None:
        raise ValueError("lists within scopes can't be padded")
    edges = materialize(edges)
    graph = _Neighbourhoods.of(edges, hub_degree, scopes)
    source_filter = lit(True)
    if user_ids is not None:
        graph = graph.around(user_ids)
        source_filter = col("src").isin(list(user_ids))
    candidates = _with_jaccard(
        graph.close_pairs(source_filter & _can_reach_top_k(k))
    ).selectExpr(*PAIR_COLUMNS, "jaccard AS merit")
    top_k = materialize(top_k_candidates(candidates.filter(source_filter), ["src"], k))
    if graph.hub_edges.count:
        top_k = _add_hub_only_candidates(graph, edges, top_k, source_filter, k)
    if pad_zeros:
        top_k = _padded(graph.accounts, edges, top_k, source_filter, k)
    return top_k.selectExpr(
        "src AS user_id",
        "list_position",
        "dst AS recommended_user_id",
        "merit AS jaccard",
    )


def recommend_within_communities(
    edges: DataFrame, communities: DataFrame, k: int = 10
) -> DataFrame:
    """Return each account's k most similar non-neighbours in its community, or one row at position 0 if it has none."""
    members = materialize(communities.select("user_id", "community_id"))
    recommendations = recommend_jaccard(
        edges, k=k, pad_zeros=False, scopes=members.toDF("user_id", "scope")
    )
    return members.join(recommendations, "user_id", "left").selectExpr(
        "user_id",
        "zeroifnull(list_position) AS list_position",
        "community_id",
        "recommended_user_id",
        "jaccard",
    )


def similar_pairs(
    edges: DataFrame,
    threshold: float = 0.4,
    min_degree: int = 5,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return all pairs with similarity of at least `threshold` among accounts with at least `min_degree` neighbours.

    A pair that shares only hubs can qualify only if they make up a large fraction of both neighbour sets. Such pairs
    are found by joining on their lowest-degree common hub (prefix filtering; Bayardo, Ma and Srikant, 2007).
    """
    graph = _Neighbourhoods.of(materialize(edges), hub_degree, min_degree=min_degree)
    pairs = graph.close_pairs(
        (col("src") < col("dst")) & (_jaccard_upper_bound() >= threshold)
    )
    if graph.hub_edges.count:
        followers = materialize(graph.hub_followers())
        remaining_hubs = col("left")
        degree = col("degree")
        src_prefixes = _alias_as_endpoint(
            followers.filter(_jaccard(remaining_hubs, 2 * degree) >= threshold),
            "src",
            "hub",
        )
        dst_prefixes = _alias_as_endpoint(
            followers.filter(remaining_hubs / degree >= threshold), "dst", "hub"
        )
        candidates = skew_safe_many_to_many_join(
            src_prefixes, dst_prefixes, "hub", keep_together=["src"]
        ).filter("src_degree <= dst_degree")
        upper_bound = _jaccard(
            least("src_left", "dst_left"), col("src_degree") + col("dst_degree")
        )
        pairs = pairs.unionByName(
            graph.hub_only_pairs(candidates.filter(upper_bound >= threshold))
        )
    return (
        _with_jaccard(pairs)
        .filter(col("jaccard") >= threshold)
        .groupBy(
            least(*PAIR_COLUMNS).alias("low_id"),
            greatest(*PAIR_COLUMNS).alias("high_id"),
        )
        .agg(
            F.max("shared").alias("shared_neighbours"),
            F.max("jaccard").alias("jaccard"),
        )
    )
