"""Test that a multi-day backlog is split into batches once and yields the same tables as day-by-day processing."""

import pytest

from kithnet import schemas, tables
from kithnet.operators.skew import ROWS_PER_TASK_SETTING
from kithnet.plans.service import start_live_updates
from kithnet.sources import scratch, store
from kithnet.sources.events import write_edge_events
from kithnet.workspace import Workspace
from tests import brute_force
from tests.support import assert_same_rows, make_timestamp, make_dataframe, rows
from tests.test_streams import seed_serving_store

RECOMMENDATION_ROWS = [
    (1, 7, None),
    (2, 7, 8.0),
    (2, 1, 4.0),
    (3, 8, 2.0),
    *((5, other, 1.0) for other in range(10, 50)),
]

# Covers a duplicate, null ids, an unknown user, a day of only rejected events, a self-loop and two-hop propagation.
DAILY_EDGES = [
    (1, 1, 2),
    (1, 1, 2),
    (1, 3, 2),
    (1, None, 2),
    (2, 9, 2),
    (2, 1, None),
    (3, 4, 3),
    (3, 3, 3),
    (3, 0, 5),
]
EVENTS = [
    (str(n), make_timestamp(day, minute=n), a, b)
    for n, (day, a, b) in enumerate(DAILY_EDGES)
]


def process_backlog(workspace: Workspace) -> None:
    write_edge_events(
        make_dataframe(workspace.spark, schemas.EDGE_EVENTS, EVENTS),
        f"{workspace.events}/backlog",
    )
    start_live_updates(workspace, daily=True).awaitTermination()


def test_seeded_tables_are_not_rescanned_after_first_day(workspace, monkeypatch):
    serving_store = seed_serving_store(workspace, range(6), RECOMMENDATION_ROWS)
    original_write = scratch.write_measured
    versions = set()
    seeded_files = {
        file
        for table in (tables.PROFILES, tables.RECOMMENDATIONS)
        for file in serving_store.read(table).inputFiles()
    }

    def spy_write(result, path, **aggregates):
        if seeded_files.intersection(result.inputFiles()):
            versions.add(serving_store.snapshot().version)
        return original_write(result, path, **aggregates)

    for module in (scratch, store):
        monkeypatch.setattr(module, "write_measured", spy_write)
    process_backlog(workspace)
    assert serving_store.snapshot().version == 4 and versions <= {1}


@pytest.mark.concurrent
@pytest.mark.parametrize(
    "lists", [RECOMMENDATION_ROWS, []], ids=["long_list", "no_lists"]
)
def test_backlog_with_edge_cases_updates_all_tables(spark, tmp_path, lists):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(ROWS_PER_TASK_SETTING, "25")
    workspace = Workspace.under(session, str(tmp_path)).create()
    serving_store = seed_serving_store(workspace, range(6), lists)
    process_backlog(workspace)
    assert_same_rows(
        serving_store.read(tables.RECOMMENDATIONS),
        brute_force.live_updates(lists, EVENTS, set(range(6)), True),
    )
    pagerank_scores = serving_store.read(tables.PROFILES).select(
        "user_id", "pagerank_score"
    )
    assert_same_rows(pagerank_scores, enumerate([0, 0, 0.06, 0.04, 0, 0.02]))
    rejected = serving_store.read(tables.REJECTED_EVENTS).select("event_id", "status")
    assert_same_rows(
        rejected, [("3", "null_id"), ("4", "unknown_user"), ("5", "null_id")]
    )
    assert serving_store.read(tables.STALE_KEYS).count() == 7


@pytest.mark.concurrent
def test_table_subset_reflects_duplicates_updates_deletes_and_compaction(
    spark, workspace
):
    table = tables.RECOMMENDATIONS
    serving_store = seed_serving_store(
        workspace,
        range(1),
        [(1, 2, 1.0), (1, 3, None)] * 2 + [(1, 4, 2.0), (2, 3, 3.0)],
    )
    [part] = serving_store.snapshot().parts(table)
    subset = store.TableSubset(
        part, serving_store.scan(table, [part]).filter("user_id = 1")
    )
    for changes in (
        [(1, 2, 5.0, None)] * 2 + [(1, 5, 6.0, None)],
        [(1, 4, None, True), (1, 5, 7.0, None)],
        [],
    ):
        serving_store.add({table: make_dataframe(spark, table.stored_schema, changes)})
        if not changes:
            serving_store.compact(table)
        snapshot = serving_store.snapshot()
        actual = snapshot.read_with(table, subset).filter("user_id = 1")
        assert_same_rows(actual, rows(serving_store.read(table).filter("user_id = 1")))
        assert snapshot.tables_read == {table}
