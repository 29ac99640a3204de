"""Partition an event backlog by day, so daily batches avoid full scans of the backlog and the serving tables."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

from kithnet.operators import live
from kithnet.operators.skew import HotKeys
from kithnet.sources.files import read_snapshot
from kithnet.sources.scratch import materialize, scratch_folder
from kithnet.sources.store import TableSubset, Snapshot, Table
from kithnet.tables import PROFILES, RECOMMENDATIONS


class EventBatch(NamedTuple):
    """Events to commit together. A daily backlog batch also has the hot keys (`busy`) and its accounts' stored rows."""

    events: DataFrame
    busy: HotKeys | None = None
    profiles: TableSubset | None = None
    lists: TableSubset | None = None


def _partition_by_day(df: DataFrame, days: list[int]) -> dict[int, DataFrame]:
    """Write `df` partitioned by `day`, and return a DataFrame for each partition."""
    path = scratch_folder(df.sparkSession, "days").path
    df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
    partitioned_df = read_snapshot(df.sparkSession, path, df.schema)
    return {day: partitioned_df.filter(col("day") == day).drop("day") for day in days}


def _daily_table_subsets(
    snapshot: Snapshot,
    table: Table,
    user_days: DataFrame,
    days: list[int],
    hot_keys: HotKeys,
) -> dict[int, TableSubset]:
    """Return each day's subset of a table's oldest part, which is by far its largest.

    `user_days` lists the `days` on which each `user_id` has events.
    """
    if not (parts := snapshot.parts(table)):
        return {}
    matched_df = live.account_lookup(
        snapshot.store.scan(table, parts[:1]), user_days, "user_id", "inner", hot_keys
    )
    partitions = _partition_by_day(
        matched_df.withColumn("day", explode("days")).drop("days"), days
    )
    return {day: TableSubset(parts[0], day_df) for day, day_df in partitions.items()}


def iter_daily_batches(
    events: DataFrame, snapshot: Snapshot
) -> Iterator[tuple[int, EventBatch]]:
    """Yield `(day, batch)` for each UTC arrival day, in chronological order."""
    days = live.list_arrival_days(events)
    if len(days) < 2:
        yield from (
            (day, EventBatch(events.filter(live.arrival_day() == day))) for day in days
        )
        return
    dated_df = events.withColumn("day", live.arrival_day())
    endpoints_df = dated_df.selectExpr(
        "explode(array(user_a, user_b)) AS user_id", "day"
    )
    user_days = materialize(
        endpoints_df.groupBy("user_id").agg(collect_set("day").alias("days"))
    )
    hot_keys = live.find_skewed_accounts(snapshot.read(RECOMMENDATIONS), events)
    profiles, recommendations = (
        _daily_table_subsets(snapshot, table, user_days, days, hot_keys)
        for table in (PROFILES, RECOMMENDATIONS)
    )
    for day, day_df in _partition_by_day(dated_df, days).items():
        yield day, EventBatch(
            day_df, hot_keys, profiles.get(day), recommendations.get(day)
        )
