"""Concurrent batch refreshes and streaming updates on the same serving tables."""

from collections.abc import Iterable
from datetime import date, datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit
from pyspark.sql.streaming import StreamingQuery

from kithnet import tables
from kithnet.plans.ingest import ingest_edges
from kithnet.plans.refresh import renew, served_lists
from kithnet.session import run_concurrently
from kithnet.sources.events import read_edge_stream
from kithnet.sources.store import Snapshot
from kithnet.streaming.live import run_daily_updates, run_live_updates
from kithnet.streaming.runner import Sink
from kithnet.workspace import Workspace


def start_live_updates(
    workspace: Workspace, interval: str | None = None, daily: bool = False
) -> StreamingQuery:
    """Start or resume the stream from the events directory to the serving tables, updating per event or per day."""
    events = read_edge_stream(workspace.spark, workspace.events)
    sink = Sink(workspace.store(), workspace.checkpoint("live_updates"), interval)
    return (run_daily_updates if daily else run_live_updates)(
        events, sink, workspace.weights
    )


def serve_requests(
    workspace: Workspace, lines: DataFrame, ingest_time: datetime, delivery: int
) -> DataFrame:
    """Ingest a batch of connection requests, apply them via the stream, and return each user's top recommendations."""
    ingest_edges(workspace, lines, ingest_time, delivery)
    start_live_updates(workspace).awaitTermination()
    return served_lists(workspace.store().snapshot())


def refresh_while_streaming(
    workspace: Workspace, run_dates: Iterable[date], pause_seconds: float = 5
) -> Snapshot:
    """Run one refresh per date concurrently with the streaming query, then process any remaining events.

    Neither blocks the other. A refresh commits its upserts on top of the stream's writes, and a micro-batch that
    conflicts with a refresh is recomputed from the new snapshot, so the commits are serializable. The stream
    terminates once it has caught up, and restarts from its checkpoint after `pause_seconds`.
    """
    refresh_done = Event()

    def run_refreshes() -> None:
        try:
            for as_of in run_dates:
                renew(workspace, as_of)
        finally:
            refresh_done.set()

    def run_stream() -> None:
        start_live_updates(workspace).awaitTermination()
        while not refresh_done.wait(pause_seconds):
            start_live_updates(workspace).awaitTermination()

    run_concurrently(workspace.spark, run_refreshes, run_stream)
    start_live_updates(workspace).awaitTermination()
    return workspace.store().snapshot()


def reconcile(snapshot: Snapshot, events: DataFrame) -> DataFrame:
    """Return each account's serving state and its counts of delivered, applied and rejected inbound events.

    `is_consistent` is true if every delivered event was processed exactly once and no duplicate pairs are stored.
    """
    event_statuses = events.selectExpr("event_id", "user_b", "'delivered' AS fate")
    for table, status in (
        (tables.APPLIED_EVENTS, "applied"),
        (tables.REJECTED_EVENTS, "rejected"),
    ):
        event_statuses = event_statuses.union(
            snapshot.read(table).select("event_id", "user_b", lit(status))
        )
    statuses = ["delivered", "applied", "rejected"]
    event_counts = (
        event_statuses.groupBy("event_id", col("user_b").alias("user_id"))
        .agg(*(count_if(col("fate") == status).alias(status) for status in statuses))
        .groupBy("user_id")
        .agg(
            *(F.sum(status).alias(status) for status in statuses),
            expr("every(delivered = applied + rejected) AS balanced"),
        )
    )
    rec_counts = snapshot.read(tables.RECOMMENDATIONS).groupBy("user_id")
    rec_counts = rec_counts.agg(
        count("*").alias("stored"), count_distinct("recommended_user_id").alias("pairs")
    )
    accounts = (
        snapshot.read(tables.PROFILES)
        .join(rec_counts, "user_id", "left")
        .join(event_counts, "user_id", "left")
    )
    return accounts.selectExpr(
        "user_id",
        "pagerank_score",
        "zeroifnull(stored) AS recommendations",
        *(f"zeroifnull({status}) AS events_{status}" for status in statuses),
        "coalesce(balanced, true) AND stored <=> pairs AS is_consistent",
    )
