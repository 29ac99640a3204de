"""Test that in-order propagation gives the same recommendations using parallel rounds, sequential replay or both."""

import random
from threading import get_ident

import pytest
from pyspark import TaskContext

from kithnet import schemas
from kithnet.operators import inheritance
from kithnet.operators.inheritance import propagate_in_order
from kithnet.operators.live import accumulate_recommendations, with_inheritance_share
from kithnet.operators.skew import ROWS_PER_TASK_SETTING
from tests import brute_force
from tests.support import assert_same_rows, make_timestamp, make_dataframe

pytestmark = pytest.mark.concurrent


def assert_matches_brute_force(
    spark, pairs: list[tuple[int, int]], rows_per_task: int
) -> None:
    rng = random.Random(8)
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, str(rows_per_task))
    accounts = {account for pair in pairs for account in pair}
    scores = [None, 1.0, 1.0, -2.0, 0.3, 0.25]
    initial_rows = [
        (user, other, rng.choice(scores))
        for user in accounts
        for other in rng.sample(range(12), 7)
    ]
    events = [
        (f"{999 - n}", make_timestamp(30, minute=n // 2), *pair)
        for n, pair in enumerate(pairs)
    ]
    recs = make_dataframe(session, schemas.SERVING_RECOMMENDATIONS, initial_rows)
    additions = propagate_in_order(
        recs,
        with_inheritance_share(make_dataframe(session, schemas.EDGE_EVENTS, events)),
    )
    assert_same_rows(
        accumulate_recommendations(recs, additions),
        brute_force.live_updates(initial_rows, events, accounts),
    )


def test_propagates_without_replay_when_recommendations_exceed_task_limit(spark):
    pairs = [
        (1, 2),
        (3, 1),
        (1, 4),
        (5, 1),
        (2, 2),
        (6, 2),
        (7, 2),
        (2, 5),
        (4, 3),
        (8, 2),
        (8, 4),
        (1, 1),
    ]
    assert_matches_brute_force(spark, pairs, rows_per_task=2)


@pytest.mark.parametrize("rows_per_task", [1_000, 100_000])
def test_long_dependency_chain_is_replayed_in_chunks(spark, rows_per_task):
    rng = random.Random(9)
    assert_matches_brute_force(
        spark, [(rng.randrange(4), rng.randrange(4)) for _ in range(130)], rows_per_task
    )


def test_independent_chains_are_replayed_in_multiple_tasks(
    spark, monkeypatch, tmp_path
):
    replay = inheritance._replayer(5)
    test_thread_id = get_ident()

    def spy_replay(batches):
        for additions in replay(batches):
            (tmp_path / str(TaskContext.get().partitionId())).touch()
            yield additions

    monkeypatch.setattr(
        inheritance,
        "_replayer",
        lambda n: spy_replay if get_ident() == test_thread_id else replay,
    )
    # All chains first read user 0's recommendations. No event updates those, so the chains remain independent.
    chains = [
        [(start, 0), *((start + step + 1, start + step) for step in range(5))]
        for start in range(10, 1_000, 10)
    ]
    assert_matches_brute_force(
        spark, [pair for step in zip(*chains) for pair in step], rows_per_task=100_000
    )
    assert len(list(tmp_path.iterdir())) > 1
