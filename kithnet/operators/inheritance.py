"""Sequential recommendation inheritance, in which each event sees the effect of all earlier events.

An event reads the recommendation list of `user_b` and writes that of `user_a`, so it depends only on earlier events
that write the list it reads. Each iteration uses joins to resolve all events with no pending dependencies, which
unblocks the next set. These sets shrink quickly, so after each one the remaining events are grouped into independent
dependency chains. A chain is inherently sequential, but all chains are replayed in parallel, in chunks of bounded size.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from kithnet.graph.components import component_labels
from kithnet.operators.live import (
    INHERITANCE_DECIMALS,
    INHERITED_ROWS,
    inherit_recommendations,
    collect_top_recommendations,
    get_target_recommendations,
    total_score,
)
from kithnet.operators.ranking import with_row_number, top_n
from kithnet.operators.serving import PAIR_KEY
from kithnet.operators.skew import (
    skew_safe_many_to_many_join,
    skew_safe_lookup,
    rows_per_task,
    task_count,
)
from kithnet.sources.scratch import ITERATIONS_PER_SAVE, Saved, materialize

# Recommendation rows budgeted per event when sizing a replay chunk.
ROWS_PER_REPLAYED_EVENT = 20

# Approximate cost of replaying a row in Python, relative to joining one.
REPLAY_COST = 20


def _resolve_ready_events(
    pending: DataFrame, events: DataFrame, ledger: DataFrame, n: int
) -> Saved:
    """Mark events with no pending dependencies as `settled`, and attach the recommendations to inherit as `legacy`.

    Each list is built once, as of its first pending read. That snapshot is reused for all reads up to the next
    write, however many there are.
    """
    accesses = pending.selectExpr(
        "turn", "stack(2, user_b, true, user_a, false) AS (user_id, reads)"
    )
    readable = (
        accesses.groupBy("user_id")
        .agg(
            expr("min(IF(reads, turn, NULL)) AS first_read"),
            F.min("turn").alias("first_use"),
        )
        .filter("first_read = first_use")
        .drop("first_use")
    )
    writes = events.selectExpr("user_a AS user_id", "turn")
    later_writes = skew_safe_lookup(writes, readable, "user_id").filter(
        "turn >= first_read"
    )
    next_write = later_writes.groupBy("user_id").agg(F.min("turn").alias("next_write"))
    snapshots = (
        skew_safe_lookup(ledger, readable, "user_id")
        .filter("turn < first_read")
        .groupBy(*PAIR_KEY)
        .agg(total_score())
    )
    versions = readable.join(next_write, "user_id", "left").withColumnRenamed(
        "user_id", "user_b"
    )
    outcomes = skew_safe_lookup(
        pending,
        versions.join(collect_top_recommendations(snapshots, n), "user_b", "left"),
        "user_b",
        "left",
    ).selectExpr(
        *pending.columns,
        "first_read IS NOT NULL AND turn <= coalesce(next_write, turn) AS settled",
        "legacy"
    )
    return Saved(outcomes, waiting=expr("count_if(NOT settled)"))


def _replayer(n: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that replays each chain's known score deltas and events, and yields new deltas.

    A null score is represented as NaN, which propagates through addition and is excluded from ranking.
    """
    scale = 10.0**INHERITANCE_DECIMALS

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, rankings, current_chain = {}, defaultdict(list), None

        def increment_score(user: int, item: int, delta: float) -> None:
            ranking = rankings[user]
            old_score = scores.get((user, item))
            if old_score is not None and not math.isnan(old_score):
                del ranking[bisect_left(ranking, (-round(old_score * scale, 0), item))]
            new_score = scores[user, item] = (old_score or 0.0) + delta
            if not math.isnan(new_score):
                insort(ranking, (-round(new_score * scale, 0), item))

        for batch in batches:
            deltas = []
            for turn, user, target, value, is_event, chain in zip(
                *batch.to_pydict().values(), strict=True
            ):
                if chain != current_chain:
                    scores, rankings, current_chain = {}, defaultdict(list), chain
                if not is_event:
                    increment_score(user, target, math.nan if value is None else value)
                    continue
                for item, score in [
                    (item, scores[target, item])
                    for _, item in rankings[target][:n]
                    if item != user
                ]:
                    increment_score(user, item, score * value)
                    deltas.append((turn, user, item, score * value))
            if deltas:
                yield pa.record_batch(
                    list(zip(*deltas, strict=True)), names=batch.schema.names[:4]
                )

    return replay


def _with_dependency_chains(pending: DataFrame) -> DataFrame:
    """Add a `chain` id that each event shares with all the events it depends on."""
    first_writes = pending.groupBy(col("user_a").alias("user_b")).agg(
        F.min("turn").alias("first_write")
    )
    blocked = skew_safe_lookup(pending, first_writes, "user_b").filter(
        "first_write < turn"
    )
    labels = component_labels(
        blocked.selectExpr("user_a AS src", "user_b AS dst").distinct()
    )
    chained = skew_safe_lookup(
        pending, labels.toDF("user_a", "chain"), "user_a", "left"
    )
    return chained.withColumn("chain", coalesce("chain", "user_a"))


def _save_timelines(df: DataFrame) -> Saved:
    return Saved(
        df.select("turn", *PAIR_KEY, "score", "is_event", "chain"),
        events=count_if("is_event"),
    )


def _build_timelines(events: DataFrame, ledger: DataFrame) -> Saved:
    """Build each chain's timeline from the given events and the ledger entries for the lists they read."""
    read_ranges = events.groupBy("chain", col("user_b").alias("user_id"))
    read_ranges = read_ranges.agg(
        F.min("turn").alias("first_read"), F.max("turn").alias("last_read")
    )
    ledger_entries = (
        skew_safe_many_to_many_join(
            ledger, read_ranges, "user_id", keep_together=PAIR_KEY
        )
        .filter("turn < last_read")
        .groupBy(expr("IF(turn < first_read, 0, turn) AS turn"), *PAIR_KEY, "chain")
        .agg(total_score(), lit(False).alias("is_event"))
    )
    return _save_timelines(
        ledger_entries.union(
            events.selectExpr("turn", "user_a", "user_b", "chain", "share", "true")
        )
    )


def _filter_timelines_by_size(timelines: Saved, limit: int) -> Saved:
    """Keep the timelines with at most `limit` rows, so that each fits in a single task."""
    if timelines.count <= limit:
        return timelines
    small_chains = timelines.rows.groupBy("chain").count().filter(col("count") <= limit)
    return _save_timelines(
        skew_safe_lookup(timelines.rows, small_chains, "chain", "left_semi")
    )


def _replay_timelines(timelines: Saved, n: int) -> DataFrame:
    """Replay the timelines and return their events' score deltas. The partition count scales with the input size."""
    df = timelines.rows
    by_chain = df.repartition(
        task_count(df.sparkSession, timelines.count * REPLAY_COST), "chain"
    )
    output_schema = df.select("turn", *PAIR_KEY, "score").schema
    return materialize(
        by_chain.sortWithinPartitions("chain", "turn").mapInArrow(
            _replayer(n), output_schema
        )
    )


def additions_in_order(
    recommendations: DataFrame, events: DataFrame, n: int = INHERITED_ROWS
) -> DataFrame:
    """Compute score deltas by applying events, which must have a `share`, in order of `landed_at` and `event_id`.

    Returns one row per event and pair: the event's `landed_at`, the pair, and the `score` delta.
    """
    spark = events.sparkSession
    order = ["landed_at", "event_id"]
    event_cols = ["user_a", "user_b", "share"]
    queue = Saved(
        with_row_number(events.select(*order, *event_cols), [], order, "turn").select(
            "turn", "landed_at", *event_cols
        )
    )
    # `turn` is the event sequence number. The ledger holds stored rows at turn 0 and each delta at its event's turn.
    ledger = materialize(
        get_target_recommendations(queue.rows, recommendations).selectExpr(
            "0L AS turn", *PAIR_KEY, "score"
        )
    )
    pending = queue.rows.drop("landed_at")
    pending_count = queue.count
    iteration = 0
    chunk_size = rows_per_task(spark) // ROWS_PER_REPLAYED_EVENT
    while pending_count:
        outcomes = _resolve_ready_events(pending, queue.rows, ledger, n)
        ledger = ledger.union(
            inherit_recommendations(outcomes.rows.filter("settled"), "turn")
        )
        pending = outcomes.rows.filter("NOT settled").select(*pending.columns)
        pending_count = outcomes["waiting"]
        # Skip single-event chunks: the next iteration resolves each chain's oldest event anyway.
        if pending_count and chunk_size > 1:
            chained = _with_dependency_chains(pending)
            oldest = (
                chained
                if pending_count <= chunk_size
                else materialize(top_n(chained, ["chain"], ["turn"], chunk_size))
            )
            timelines = _build_timelines(oldest, ledger)
            replayable = _filter_timelines_by_size(timelines, rows_per_task(spark))
            if replayable["events"] < timelines["events"]:
                chunk_size //= 4
            ledger = ledger.union(_replay_timelines(replayable, n))
            pending = pending.join(
                replayable.rows.filter("is_event"), "turn", "left_anti"
            )
            pending_count = pending_count - replayable["events"]
        iteration += 1
        if iteration % ITERATIONS_PER_SAVE == 0:
            ledger = materialize(ledger)
    return (
        ledger.filter("turn > 0")
        .join(queue.rows, "turn")
        .select("landed_at", *PAIR_KEY, "score")
    )


def propagate_in_order(
    recommendations: DataFrame, events: DataFrame, n: int = INHERITED_ROWS
) -> DataFrame:
    """Sum the score deltas from `additions_in_order` for each pair."""
    return (
        additions_in_order(recommendations, events, n)
        .groupBy(*PAIR_KEY)
        .agg(total_score())
    )
