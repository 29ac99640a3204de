"""Tests for streaming queries with multiple input batches, restarts between batches, and replay after a crash."""

import json
import os
import random
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithnet import schemas, tables
from kithnet.plans.service import (
    refresh_while_streaming,
    serve_requests,
    start_live_updates,
)
from kithnet.queries import posts
from kithnet.queries.trial import create_scratch_path
from kithnet.sources.dataset import TABLES, Dataset
from kithnet.sources.events import write_edge_events
from kithnet.sources.store import Snapshot, Store, Table
from kithnet.sources.weight_files import save_weights
from kithnet.streaming import activity, edges, live
from kithnet.streaming.runner import Sink
from kithnet.weights import TREATMENT, ArmWeights, Weights
from tests import brute_force
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    make_dataframe,
    parametrize_datasets,
    rows,
)
from tests.test_against_brute_force import expected_screened_event_texts
from tests.test_jobs import RAW_FILES, EXPECTED_SCORES, write

pytestmark = pytest.mark.concurrent


class CrashingStore(Store):
    """A store that fails right after a commit, before Spark records the batch as complete in its checkpoint."""

    def transact(self, plan) -> None:
        super().transact(plan)
        if self.snapshot().progress:
            raise RuntimeError("power cut")


@dataclass(frozen=True)
class CrashRecoveryQuery:
    """A query that streams a table in three batches and simulates a crash after the first.

    `run` is called with the streaming DataFrame, then the tables named in `static`, then the sink.
    """

    table: str
    run: Callable[..., StreamingQuery]
    result: Table | Callable[[Snapshot], DataFrame]
    static: tuple[str, ...] = ()
    in_order: bool = False

    def __call__(self, spark: SparkSession, dataset_dir: str) -> DataFrame:
        dataset = Dataset(spark, dataset_dir)
        work_dir = Path(create_scratch_path(spark))
        (work_dir / "inbox").mkdir(parents=True)
        store = Store(spark, f"{work_dir}/store")
        schema = TABLES[self.table]
        records = rows(dataset[self.table])
        store.add(
            {
                tables.PROFILES: dataset["serving_users"],
                tables.RECOMMENDATIONS: dataset["serving_recommendations"],
            }
        )
        if self.in_order:
            records.sort(key=lambda event: (event[1], event[0]))
        else:
            random.Random(3).shuffle(records)
        stream_df = spark.readStream.schema(schema).parquet(f"{work_dir}/inbox")
        start_query = partial(
            self.run, stream_df, *(dataset[name] for name in self.static)
        )
        sink = Sink(store, f"{work_dir}/progress")
        midpoint = len(records) // 2
        for batch_index, batch in enumerate(
            [records[:midpoint], records[midpoint:-3], records[-3:]]
        ):
            pq.write_table(
                make_arrow_table(schema, batch),
                work_dir / f"inbox/{batch_index}.parquet",
            )
            if batch_index == 0 and batch:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_query(
                        replace(sink, store=CrashingStore(spark, store.path))
                    ).awaitTermination()
            elif batch:
                start_query(sink).awaitTermination()
        return (
            store.read(self.result)
            if isinstance(self.result, Table)
            else self.result(store.snapshot())
        )


def make_edge_event_query(
    run: Callable[..., StreamingQuery], result, *static_tables: str
) -> CrashRecoveryQuery:
    return CrashRecoveryQuery("edge_events", run, result, static_tables)


with_edge_case_dataset = parametrize_datasets("awkward")


def screen_edge_lines(
    lines: DataFrame, profiles: DataFrame, sink: Sink
) -> StreamingQuery:
    return edges.run_event_validation(lines.filter("feed = 'edges'"), profiles, sink)


def screened_lines(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(edges.VALID_LINES).union(
        snapshot.read(edges.REJECTED_LINES).drop("line")
    )


@with_edge_case_dataset
@pytest.mark.parametrize(
    "query",
    [
        CrashRecoveryQuery(
            "raw_lines", screen_edge_lines, screened_lines, ("serving_users",)
        )
    ],
)
def test_raw_events_are_validated_exactly_once_across_restarts(outcome):
    assert_same_rows(outcome.rows, expected_screened_event_texts(outcome))


def make_recommendation_update_query(
    run: Callable, in_order: bool
) -> CrashRecoveryQuery:
    return CrashRecoveryQuery(
        "edge_events",
        partial(run, weights=ArmWeights),
        tables.RECOMMENDATIONS,
        in_order=in_order,
    )


@with_edge_case_dataset
@pytest.mark.parametrize(
    ("query", "daily"),
    [
        pytest.param(
            make_recommendation_update_query(live.run_live_updates, in_order=True),
            False,
            id="one_by_one",
        ),
        pytest.param(
            make_recommendation_update_query(live.run_live_updates, in_order=False),
            False,
            id="one_by_one_shuffled",
        ),
        pytest.param(
            make_recommendation_update_query(live.run_daily_updates, in_order=True),
            True,
            id="daily",
        ),
        pytest.param(
            make_recommendation_update_query(live.run_daily_updates, in_order=False),
            True,
            id="daily_shuffled",
        ),
    ],
)
def test_late_events_and_restarts_do_not_change_live_updates(outcome, daily):
    known_user_ids = {row[0] for row in outcome["serving_users"]}
    expected = brute_force.live_updates(
        outcome["serving_recommendations"],
        outcome["edge_events"],
        known_user_ids,
        daily,
    )
    assert_same_rows(outcome.rows, expected)


def seed_serving_store(
    workspace, user_ids: range, recommendations: list[tuple]
) -> Store:
    profiles_df = make_dataframe(
        workspace.spark,
        schemas.SERVING_USERS,
        [(user, "", "", 0.0) for user in user_ids],
    )
    recommendations_df = make_dataframe(
        workspace.spark, schemas.SERVING_RECOMMENDATIONS, recommendations
    )
    workspace.store().add(
        {tables.PROFILES: profiles_df, tables.RECOMMENDATIONS: recommendations_df}
    )
    return workspace.store()


@pytest.mark.parametrize(("daily", "most"), [(False, 7), (True, 11)])
def test_replay_size_stays_bounded_with_late_event_in_every_batch(
    spark, workspace, daily, most
):
    rng, user_ids = random.Random(4), range(14)
    recommendations = [
        (user, candidate, rng.choice([None, 1.0, 2.0, 3.5]))
        for user in user_ids
        for candidate in rng.sample(range(30), 5)
    ]
    store = seed_serving_store(workspace, user_ids, recommendations)
    events = [
        (
            f"{n:02}",
            make_timestamp(1 + n // 5, minute=n),
            rng.choice(user_ids),
            rng.choice(user_ids),
        )
        for n in range(50)
    ]
    events_by_arrival = list(events)
    for boundary in range(5, 50, 5):
        events_by_arrival[boundary - 1 : boundary + 1] = (
            events[boundary],
            events[boundary - 1],
        )
    for start in range(0, 50, 5):
        write_edge_events(
            make_dataframe(
                spark, schemas.EDGE_EVENTS, events_by_arrival[start : start + 5]
            ),
            f"{workspace.events}/{start}",
        )
        start_live_updates(workspace, daily=daily).awaitTermination()
    progress_history = (
        store.snapshot(version).progress.items()
        for version in range(store.snapshot().version + 1)
    )
    event_counts = [
        metadata["events"]
        for progress in progress_history
        for name, metadata in progress
        if name.endswith("journal")
    ]
    assert len(event_counts) >= 10 and max(event_counts) <= most
    assert_same_rows(
        store.read(tables.RECOMMENDATIONS),
        brute_force.live_updates(recommendations, events, set(user_ids), daily),
    )


def test_late_event_can_retract_propagated_recommendation(spark, workspace):
    recommendations = [
        (2, 9, 1.0),
        *((3, candidate, 100.0) for candidate in range(10, 15)),
    ]
    store = seed_serving_store(workspace, range(4), recommendations)
    events = [("b", make_timestamp(30, 2), 1, 2), ("a", make_timestamp(30, 1), 2, 3)]
    for event in events:
        write_edge_events(
            make_dataframe(spark, schemas.EDGE_EVENTS, [event]),
            f"{workspace.events}/{event[0]}",
        )
        start_live_updates(workspace).awaitTermination()
    assert_same_rows(
        store.read(tables.RECOMMENDATIONS).filter("user_id = 1"),
        [(1, n, 20.0) for n in range(10, 15)],
    )


def test_ingested_requests_are_applied_in_line_order(spark, workspace):
    recommendations = [(0, 99, 4096.0)]
    chain_edges = [(user + 1, user) for user in range(20)]
    store = seed_serving_store(workspace, range(100), recommendations)
    lines = [
        (n - 3, "edges", "a", n, json.dumps({"user_a": a, "user_b": b}))
        for n, (a, b) in enumerate(chain_edges)
    ]
    for batch_id, batch_lines in [(9, lines[:18]), (16, lines[18:])]:
        served_df = serve_requests(
            workspace,
            make_dataframe(spark, schemas.RAW_LINES, batch_lines[::-1]),
            make_timestamp(30),
            batch_id,
        )
    expected = brute_force.live_updates(
        recommendations,
        [(n, make_timestamp(30), *pair) for n, pair in enumerate(chain_edges)],
        set(range(100)),
    )
    assert len(expected) == 21
    for result_df in (
        store.read(tables.RECOMMENDATIONS),
        served_df.select("user_id", "recommended_user_id", "score"),
    ):
        assert_same_rows(result_df, expected)


def test_live_stream_accepts_only_single_json_object_with_two_integer_ids(workspace):
    # One valid event followed by synthetic malformed variants.
    valid_payload = '{"user_a": 1, "user_b": 2}'
    payloads = [
        valid_payload,
        f"[{valid_payload}, {valid_payload}]",
        f"[{valid_payload}]",
        f"{valid_payload} junk",
        valid_payload * 2,
        '{"user_a": "1", "user_b": 2}',
    ]
    store = seed_serving_store(workspace, range(3), [])
    for event_id, payload in enumerate(payloads):
        Path(workspace.events, f"event_{event_id}.json").write_text(payload)
    start_live_updates(workspace).awaitTermination()
    assert rows(store.read(tables.APPLIED_EVENTS).select("event_id")) == [("0",)]
    rejected_df = store.read(tables.REJECTED_EVENTS).select("event_id", "status")
    assert_same_rows(rejected_df, [(event_id, "null_id") for event_id in "12345"])


def test_concurrent_refreshes_do_not_lose_score_updates(spark, workspace):
    # The refreshes write nothing that event processing reads, so every interleaving gives the same scores.
    for table, text in RAW_FILES.items():
        write(workspace.raw_path(table), text)
    recommendations = [(20, 7, 8.0), (21, 7, 1.0)]
    events = [("a", make_timestamp(30), 21, 20), ("b", make_timestamp(30, 1), 1, 21)]
    seed_serving_store(workspace, range(22), recommendations)
    write_edge_events(
        make_dataframe(spark, schemas.EDGE_EVENTS, events),
        f"{workspace.events}/backlog",
    )
    final_state = refresh_while_streaming(
        workspace, [make_timestamp(10).date()] * 2, pause_seconds=1
    )
    expected = [*EXPECTED_SCORES, (20, 7, 8), (21, 7, 4.2), (1, 7, 1.68)]
    assert_same_rows(final_state.read(tables.RECOMMENDATIONS), expected, tolerance=1e-6)
    updated_scores_df = (
        final_state.read(tables.PROFILES)
        .filter("user_id >= 20")
        .select("user_id", "pagerank_score")
    )
    assert_same_rows(updated_scores_df, [(20, 0.02), (21, 0.02)])


def test_event_files_update_all_serving_tables_with_current_weights(spark, workspace):
    def write_event_file(event_id: str, hour: int, payload: str) -> None:
        event_path = Path(workspace.events, f"event_{event_id}.json")
        event_path.write_text(payload)
        os.utime(event_path, (make_timestamp(30, hour).timestamp(),) * 2)

    store = workspace.store()
    scores = {1: 0.9, 2: 0.8, 3: 0.5, 4: None}
    profiles_df = make_dataframe(
        spark,
        schemas.SERVING_USERS,
        [(user, "", "", score) for user, score in scores.items()],
    )
    recommendations_df = make_dataframe(
        spark, schemas.SERVING_RECOMMENDATIONS, [(1, 2, 85.0), (1, 3, 40.0)]
    )
    store.add(
        {tables.PROFILES: profiles_df, tables.RECOMMENDATIONS: recommendations_df}
    )
    write_event_file("z", 1, '{"user_a": 3, "user_b": 1}')
    write_event_file("y", 2, '{"user_a": 4, "user_b": 3}')
    write_event_file("x", 3, '{"user_a": 9, "user_b": 1}')
    # Simulate a truncated file.
    write_event_file("w", 4, '{"user_a": 3, "us')
    start_live_updates(workspace).awaitTermination()
    assert_same_rows(
        store.read(tables.RECOMMENDATIONS).filter("user_id > 1"),
        [(3, 2, 34.0), (4, 2, 17.0)],
    )
    expected_stale_keys = [
        ("recs:1", 1, make_timestamp(30, 1)),
        ("recs:3", 2, make_timestamp(30, 2)),
        ("recs:4", 1, make_timestamp(30, 2)),
    ]
    assert_same_rows(store.read(tables.STALE_KEYS), expected_stale_keys)
    rejected_df = store.read(tables.REJECTED_EVENTS).select("event_id", "status")
    assert_same_rows(rejected_df, [("x", "unknown_user"), ("w", "null_id")])
    assert store.snapshot().version == 2

    write_event_file("empty", 5, "")
    start_live_updates(workspace).awaitTermination()
    assert store.snapshot().version == 2

    save_weights(spark, Weights(w_mutual=0.2), workspace.weights_path(TREATMENT))
    write_event_file("v", 6, '{"user_a": 3, "user_b": 1}')
    start_live_updates(workspace).awaitTermination()
    assert_same_rows(
        store.read(tables.RECOMMENDATIONS).filter("user_id > 1"),
        [(3, 2, 51.0), (4, 2, 17.0)],
    )
    assert_same_rows(
        store.read(tables.PROFILES).drop("name", "username"),
        [(1, 0.94), (2, 0.8), (3, 0.52), (4, None)],
    )

    store.add(
        {
            tables.RECOMMENDATIONS: make_dataframe(
                spark, schemas.SERVING_RECOMMENDATIONS, [(3, 2, 10.0)]
            )
        }
    )
    write_event_file("before_the_load", 0, '{"user_a": 4, "user_b": 3}')
    start_live_updates(workspace).awaitTermination()
    assert_same_rows(
        store.read(tables.RECOMMENDATIONS).filter("user_id > 1"),
        [(3, 2, 10.0), (4, 2, 22.0)],
    )


def test_running_stream_reads_new_files_and_drops_events_behind_watermark(
    spark, tmp_path
):
    def append_impression(engagement_id: int, event_time) -> None:
        impression_df = make_dataframe(
            spark,
            schemas.ENGAGEMENTS,
            [(engagement_id, 1, 2, "control", "impression", event_time)],
        )
        impression_df.write.parquet(f"{tmp_path}/engagements.parquet", mode="append")

    append_impression(1, make_timestamp(20))
    sink = Sink(
        Store(spark, f"{tmp_path}/store"),
        f"{tmp_path}/progress",
        interval="100 milliseconds",
    )
    query = activity.run_hourly_ctr(
        Dataset(spark, str(tmp_path)).stream("engagements"), sink, max_lateness="1 day"
    )
    try:
        query.processAllAvailable()
        for engagement_id, event_time in [
            (2, make_timestamp(20, minute=5)),
            (3, make_timestamp(10)),
        ]:
            append_impression(engagement_id, event_time)
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(
        sink.store.read(activity.HOURLY_CTR),
        [(make_timestamp(20), "control", 2, 0, 0.0)],
    )
