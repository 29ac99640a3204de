"""Tests for the synthetic data generators."""

import math
from collections import Counter
from datetime import timedelta

import pytest

from kithnet.operators.synthetic import synth_connections, synth_posts, synth_users
from kithnet.queries import ingest
from kithnet.queries.trial import AS_OF
from tests.support import parametrize_query, rows


def assert_uniform(values: list[int], upper_bound: int) -> None:
    decile_counts = Counter(10 * value // upper_bound for value in values)
    assert all(0 <= value < upper_bound for value in values)
    for decile in range(10 if values else 0):
        expected_fraction = (
            math.ceil((decile + 1) * upper_bound / 10)
            - math.ceil(decile * upper_bound / 10)
        ) / upper_bound
        assert (
            abs(decile_counts[decile] - expected_fraction * len(values))
            <= 5 * math.sqrt(expected_fraction * len(values)) + 5
        )


@parametrize_query(ingest.synth_users)
def test_users(outcome):
    n_users = len(outcome["users"])
    assert sorted(row[0] for row in outcome.rows) == list(range(n_users))
    for _, name, username, email in outcome.rows:
        assert len(name.split()) == 2 and username.split() == [username.lower()]
        assert email.split("@")[1:] in (
            ["example.com"],
            ["example.net"],
            ["example.org"],
        )
    assert all(
        len({row[column] for row in outcome.rows}) >= min(n_users, 1000) / 2
        for column in (1, 2, 3)
    )


@parametrize_query(ingest.synth_connections)
def test_connections(outcome):
    n_users = len(outcome["users"])
    n_edges = len(outcome["connections"])
    chain_edges = sorted(outcome.rows)[:9]
    random_edges = sorted(outcome.rows)[9:]
    assert chain_edges == [(i, i, i + 1) for i in range(9 if n_users else 0)]
    assert all(a != b and edge_id < n_edges for edge_id, a, b in random_edges)
    assert (
        not n_users
        or abs(n_edges - len(outcome.rows) - (n_edges - 9) / n_users)
        <= 5 * math.sqrt((n_edges - 9) / n_users) + 5
    )
    for column in (1, 2):
        assert_uniform([row[column] for row in random_edges], n_users)


@parametrize_query(ingest.synth_posts)
def test_posts(outcome):
    assert sorted(row[0] for row in outcome.rows) == list(range(len(outcome["posts"])))
    assert all(
        6 <= len(text.split()) <= 14 and text.endswith(".")
        for _, _, text, _ in outcome.rows
    )
    assert_uniform([row[1] for row in outcome.rows], len(outcome["users"]))
    assert_uniform(
        [(AS_OF - row[3]) // timedelta(seconds=1) for row in outcome.rows],
        365 * 86_400 + 1,
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda session, seed: synth_users(session, 50, seed),
        lambda session, seed: synth_connections(session, 50, 200, seed),
        lambda session, seed: synth_posts(session, 50, 80, AS_OF, seed),
    ],
    ids=["users", "connections", "posts"],
)
def test_output_depends_on_seed_but_not_partitioning(spark, make):
    single_partition_session = spark.newSession()
    single_partition_session.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    assert (
        rows(make(spark, 1))
        == rows(make(single_partition_session, 1))
        != rows(make(spark, 2))
    )


@pytest.mark.parametrize(
    ("n_users", "expected"), [(1, []), (3, [(0, 0, 1), (1, 1, 2)])]
)
def test_chain_requires_two_users_but_no_random_edges(spark, n_users, expected):
    assert rows(synth_connections(spark, n_users, 1)) == expected
