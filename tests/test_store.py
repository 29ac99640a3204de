"""Tests for atomic commits, upserts and concurrent writers."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from kithnet.schemas import LONG, TEXT, columns
from kithnet.session import run_concurrently
from kithnet.sources.store import MAX_PARTS, RETENTION_SETTING, Change, Store, Table
from tests.support import assert_same_rows, make_dataframe, rows

pytestmark = pytest.mark.concurrent

BALANCES = Table(
    "balances", columns(name=TEXT, amount=LONG), key=("name",), nullable_key=True
)
NOTES = Table("notes", columns(note=TEXT))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "a store"))


def put(store: Store, *balances: tuple) -> None:
    store.add({BALANCES: make_dataframe(store.spark, BALANCES.schema, balances)})


def raise_all(snapshot) -> Change:
    return Change(
        {BALANCES: snapshot.read(BALANCES).withColumn("amount", col("amount") + 1)}
    )


def test_unwritten_table_is_empty(store):
    assert (
        store.read(BALANCES).schema.names == ["name", "amount"]
        and rows(store.read(BALANCES)) == []
    )


def test_upsert_keeps_latest_row_per_key_and_old_versions_stay_readable(store):
    put(store, ("a", 1), ("b", 1), ("c", 1), (None, 1))
    put(store, ("b", 2), ("c", 2), (None, 2))
    put(store, ("c", None), ("d", 3))
    latest_rows = [("a", 1), ("b", 2), ("c", None), ("d", 3), (None, 2)]
    assert_same_rows(Store(store.spark, store.path).read(BALANCES), latest_rows)
    assert_same_rows(
        store.snapshot(2).read(BALANCES), [("a", 1), ("b", 2), ("c", 2), (None, 2)]
    )

    store.compact(BALANCES)
    assert_same_rows(store.read(BALANCES), latest_rows)
    assert len(store.snapshot().parts(BALANCES)) == 1
    assert [Path(folder).is_dir() for folder in store.unused_folders(BALANCES)] == [
        True
    ] * 3


def test_failed_write_leaves_all_tables_unchanged(store):
    put(store, ("a", 1))
    failing_df = store.spark.range(1).select(raise_error("disk full").alias("note"))
    with pytest.raises(PySparkException, match="disk full"):
        store.add(
            {
                BALANCES: make_dataframe(store.spark, BALANCES.schema, [("a", 2)]),
                NOTES: failing_df,
            }
        )
    assert rows(store.read(BALANCES)) == [("a", 1)] and rows(store.read(NOTES)) == []


@pytest.mark.parametrize(
    ("rival_table", "rival_row", "plans", "amount"),
    [(BALANCES, ("a", 10), 2, 11), (NOTES, ("x",), 1, 2)],
)
def test_transaction_retries_only_on_read_conflict(
    store, rival_table, rival_row, plans, amount
):
    put(store, ("a", 1))
    read_versions = []

    def plan_with_concurrent_commit(snapshot) -> Change:
        if not read_versions:
            Store(store.spark, store.path).add(
                {
                    rival_table: make_dataframe(
                        store.spark, rival_table.schema, [rival_row]
                    )
                }
            )
        read_versions.append(snapshot.version)
        return raise_all(snapshot)

    store.transact(plan_with_concurrent_commit)
    assert (len(read_versions), rows(store.read(BALANCES))) == (plans, [("a", amount)])
    assert len(rows(store.read(NOTES))) == (rival_table is NOTES)


def test_concurrent_writers_do_not_lose_updates(store):
    put(store, ("a", 0))
    run_concurrently(
        store.spark,
        *(
            partial(Store(store.spark, store.path).transact, raise_all)
            for _ in range(4)
        ),
    )
    assert rows(store.read(BALANCES)) == [("a", 4)]


def test_compaction_merges_small_recent_parts_without_rewriting_base(store):
    put(store, *((str(n), -1) for n in range(100)))
    [base_part] = store.snapshot().parts(BALANCES)
    for step in range(MAX_PARTS):
        put(store, (str(step % 2), step))
    assert [part == base_part for part in store.snapshot().parts(BALANCES)] == [
        True,
        False,
    ]
    assert_same_rows(
        store.read(BALANCES).filter("amount >= 0"),
        [("0", MAX_PARTS - 2), ("1", MAX_PARTS - 1)],
    )


def test_tombstone_hides_key_until_reinserted(store):
    table = replace(BALANCES, deletable=True)
    store.add(
        {
            table: make_dataframe(
                store.spark, table.schema, [("a", 1), ("b", 1), ("c", 1)]
            )
        }
    )
    store.add(
        {
            table: make_dataframe(
                store.spark, table.stored_schema, [("a", None, True), ("b", None, True)]
            )
        }
    )
    store.add({table: make_dataframe(store.spark, table.schema, [("b", 2)])})
    for _ in range(2):
        assert_same_rows(store.read(table), [("b", 2), ("c", 1)])
        store.compact(table)


def count_stored_rows(store: Store) -> int:
    return store.spark.read.parquet(f"{store.path}/{BALANCES.name}/*").count()


def test_load_writes_each_row_once_and_keeps_old_parts_for_retention_period(store):
    put(store, ("a", 1), ("b", 1), (None, 1))
    pre_load_df = store.read(BALANCES)
    store.load(
        {
            BALANCES: make_dataframe(
                store.spark, BALANCES.schema, [("b", 2), ("c", 2), (None, 2)]
            )
        }
    )
    assert count_stored_rows(store) == 3 + 4 and pre_load_df.count() == 3
    put(store, ("a", 3))
    assert_same_rows(store.read(BALANCES), [("a", 3), ("b", 2), ("c", 2), (None, 2)])


def test_repeated_loads_retain_only_current_data_and_parts_from_other_runs(
    spark, store, tmp_path
):
    put(store, ("old", 0), ("a", 0))
    session = spark.newSession()
    session.conf.set(RETENTION_SETTING, "0")
    copied_store = Store(session, shutil.copytree(store.path, f"{tmp_path}/inherited"))
    for amount in range(3):
        copied_store.load(
            {
                BALANCES: make_dataframe(
                    session, BALANCES.schema, [("a", amount), ("b", amount)]
                )
            }
        )
        assert_same_rows(
            copied_store.read(BALANCES), [("old", 0), ("a", amount), ("b", amount)]
        )
        assert (
            count_stored_rows(copied_store) == 2 + 3
            and len(copied_store.unused_folders(BALANCES)) == 1
        )
