"""Tests that skew-safe joins and windows match the standard operations and spread hot keys across tasks."""

import random
from itertools import accumulate
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, spark_partition_id

from kithnet.operators import ranking
from kithnet.operators.skew import (
    ROWS_PER_TASK_SETTING,
    HotKeys,
    skew_safe_many_to_many_join,
    is_broadcastable,
    skew_safe_lookup,
    prefilter_by_join_key,
    repartition_if_small,
)
from tests.support import assert_same_rows, make_dataframe, rows

HOT_KEY = 7


def max_partition_fraction(df) -> float:
    partition_sizes = [
        count for _, count in rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture(scope="module")
def facts(crowded):
    keys = [HOT_KEY] * 600 + [None] * 60 + list(range(10, 50))
    return make_dataframe(
        crowded,
        "key long, serial long",
        [(key, serial) for serial, key in enumerate(keys)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(crowded, facts, how):
    lookup_df = make_dataframe(
        crowded,
        "key long, name string",
        [(HOT_KEY, "hot"), (HOT_KEY, "hot again"), (10, "ten"), (99, "unused")],
    )
    assert_same_rows(
        skew_safe_lookup(facts, lookup_df, "key", how),
        rows(facts.join(lookup_df, "key", how)),
    )


def test_lookup_spreads_hot_key_across_partitions(crowded, facts):
    lookup_df = make_dataframe(crowded, "key long, name string", [(HOT_KEY, "hot")])
    assert max_partition_fraction(facts.join(lookup_df, "key", "left")) > 0.85
    assert (
        max_partition_fraction(skew_safe_lookup(facts, lookup_df, "key", "left")) < 0.55
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_table_is_prefiltered_by_join_keys_of_small_batch(spark, how):
    batch_df = spark.range(-1, 3).selectExpr("nullif(id, 0) AS key", "id AS serial")
    large_df = spark.range(3_000_000).selectExpr("id * 2 AS value", "id AS key")
    assert_same_rows(prefilter_by_join_key(large_df, batch_df, "key"), [(2, 1), (4, 2)])
    assert_same_rows(
        skew_safe_lookup(batch_df, large_df, "key", how),
        rows(batch_df.join(large_df.filter("key < 9"), "key", how)),
    )


def test_hot_key_salt_buckets_are_sized_by_rows_per_task(facts):
    assert_same_rows(HotKeys.of(facts, "key").slices, [(HOT_KEY, 24), (None, 3)])


def test_broadcast_requires_size_estimate_within_threshold(spark, crowded):
    assert is_broadcastable(spark.range(1_000))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(crowded.range(1))


@pytest.mark.parametrize(("left_rows", "right_rows"), [(40, 40), (1, 400), (400, 1)])
def test_many_to_many_join_splits_high_fanout_key(crowded, left_rows, right_rows):
    left_df = make_dataframe(
        crowded,
        "key long, a long",
        [(HOT_KEY, a) for a in range(left_rows)] + [(1, 0), (2, 0), (None, 0)],
    )
    right_df = make_dataframe(
        crowded,
        "key long, b long",
        [(HOT_KEY, b) for b in range(right_rows)] + [(1, 0), (1, 1), (None, 0)],
    )
    joined_df = skew_safe_many_to_many_join(
        left_df, right_df, "key", keep_together=["a"]
    )
    assert_same_rows(joined_df, rows(left_df.join(right_df, "key")))
    assert max_partition_fraction(joined_df) < 0.6


def test_many_to_many_join_spreads_hot_key_when_one_side_is_broadcastable(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set(ROWS_PER_TASK_SETTING, "5000")
    left_df = session.range(4_000, numPartitions=4).selectExpr(
        f"IF(id < 1000, {HOT_KEY}, id) AS key", "id AS a"
    )
    right_df = session.range(40).selectExpr(f"{HOT_KEY}L AS key", "id AS b")
    assert (
        is_broadcastable(right_df)
        and not is_broadcastable(left_df)
        and max_partition_fraction(left_df.join(right_df, "key")) == 1
    )
    joined_df = skew_safe_many_to_many_join(
        left_df, right_df, "key", keep_together=["a"]
    )
    assert (
        joined_df.distinct().count() == joined_df.count() == 40_000
        and max_partition_fraction(joined_df) < 0.2
    )


def test_repartitions_only_tables_smaller_than_input_split(spark):
    large_df = spark.range(10**9)
    assert repartition_if_small(large_df) is large_df
    repartitioned_df = repartition_if_small(spark.range(1_000, numPartitions=1))
    assert (
        repartitioned_df.select(spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


def test_table_without_size_estimate_is_not_broadcastable():
    assert not is_broadcastable(SimpleNamespace())


def test_running_aggregates_carry_across_range_partitions(crowded):
    rng = random.Random(1)
    values_by_key = {
        key: [rng.randint(-9, 9) for _ in range(size)]
        for key, size in [(None, 90), (1, 3), (HOT_KEY, 200), (9, 1)]
    }
    records = [
        (key, step, value)
        for key in values_by_key
        for step, value in enumerate(values_by_key[key])
    ]
    df = make_dataframe(
        crowded, "key long, step long, value long", rng.sample(records, len(records))
    )
    for running_aggregate, combine in [
        (ranking.running_sum, None),
        (ranking.running_max, max),
    ]:
        result_df = running_aggregate(df, ["key"], ["step"], col("value"), "so_far")
        expected = [
            (key, *entry)
            for key in values_by_key
            for entry in enumerate(accumulate(values_by_key[key], combine))
        ]
        assert_same_rows(result_df.drop("value"), expected)


def test_ties_share_a_rank(crowded):
    scores_df = make_dataframe(
        crowded,
        "id long, score double",
        [(1, 2.0), (2, 5.0), (3, 2.0), (4, 0.0), (5, -0.0), (6, -1.0)],
    )
    ranks_df = ranking.with_rank(scores_df, col("score"), "place").drop("score")
    assert_same_rows(ranks_df, [(2, 1), (1, 2), (3, 2), (4, 4), (5, 4), (6, 6)])


@pytest.mark.parametrize("n", [3, ranking.PARTIAL_LIMIT + 1])
def test_top_n_below_and_above_partial_limit(crowded, n):
    top_df = ranking.top_n(
        crowded.range(2_400).selectExpr("id % 2 AS key", "id"), ["key"], ["id"], n
    )
    assert_same_rows(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * n)])


def test_top_n_unseen_skips_all_seen_items(crowded):
    seen = (
        [(1, item) for item in range(97)]
        + [(2, 1), (2, 500)]
        + [(3, item) for item in range(100) if item != 50]
    )
    users_df = crowded.range(1, 5).toDF("user_id")
    items_df = crowded.range(100).toDF("item")
    unseen_df = ranking.top_n_unseen(
        users_df,
        items_df,
        "item",
        ["item"],
        make_dataframe(crowded, "user_id long, item long", seen),
        2,
    )
    assert_same_rows(
        unseen_df,
        [
            (1, 1, 97),
            (1, 2, 98),
            (2, 1, 0),
            (2, 2, 2),
            (3, 1, 50),
            (4, 1, 0),
            (4, 2, 1),
        ],
    )
