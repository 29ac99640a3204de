"""Streaming jobs that apply new connections to the serving tables."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, map_from_arrays, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.scores import or_zero
from kithnet.functions.times import DAY, time_bucket_start
from kithnet.operators import live
from kithnet.operators.inheritance import additions_in_order
from kithnet.operators.parsing import is_ok
from kithnet.operators.serving import PAIR_KEY, cache_key, upsert_recommendations
from kithnet.operators.skew import HotKeys
from kithnet.schemas import DOUBLE, LONG, columns
from kithnet.sources.scratch import Saved, materialize, row_count
from kithnet.sources.store import Change, Snapshot, Table
from kithnet.streaming.backlog import EventBatch, iter_daily_batches
from kithnet.streaming.runner import MicroBatch, Sink, merge_aggregates
from kithnet.tables import (
    APPLIED_EVENTS,
    PROFILES,
    RECOMMENDATIONS,
    REJECTED_EVENTS,
    STALE_KEYS,
)
from kithnet.weights import ArmWeights

EVENT_COUNTS = Table(
    "event_counts", columns(user_id=LONG, events_applied=LONG), key=("user_id",)
)

# Score deltas per batch, pair and event time (`moment`). A row with a null `moment` holds the score before the batch.
SCORE_JOURNAL = Table(
    "score_journal",
    columns(
        applied_to=LONG,
        moment=LONG,
        user_id=LONG,
        recommended_user_id=LONG,
        score=DOUBLE,
    ),
)

_MAX_MOMENT = (1 << 63) - 1


def _batches_reaching(
    snapshot: Snapshot, progress_key: str, event_time: int
) -> dict[int, int]:
    """Find the batches since the last bulk load whose latest event time is at or after `event_time`.

    Maps the version each batch was applied to onto the event time from which a later batch superseded its deltas.
    """
    cutoffs, earliest = {}, _MAX_MOMENT
    while (state := snapshot.progress.get(progress_key)) and state[
        "revision"
    ] == snapshot.revision(RECOMMENDATIONS):
        if state["latest"] < event_time:
            break
        cutoffs[state["applied_to"]], earliest = earliest, min(
            earliest, state["earliest"]
        )
        snapshot = snapshot.store.snapshot(state["applied_to"])
    return cutoffs


def _scores_before(
    journal: DataFrame, cutoffs: dict[int, int], event_time: int
) -> DataFrame:
    """Return the prior `score` of each pair changed at or after `event_time`, or a tombstone if it didn't exist."""
    cutoff_map = map_from_arrays(lit(list(cutoffs)), lit(list(cutoffs.values()))).cast(
        "map<long, long>"
    )
    is_current = col("moment").isNull() | (
        col("moment") < cutoff_map[col("applied_to")]
    )
    entries = journal.filter(col("applied_to").isin(*cutoffs) & is_current)
    is_reverted = col("moment") >= event_time
    reverted_df = (
        entries.filter(is_reverted)
        .groupBy(*PAIR_KEY)
        .agg(F.min("applied_to").alias("applied_to"))
    )
    prior_df = entries.filter(col("moment").isNull() | ~is_reverted).join(
        reverted_df, [*PAIR_KEY, "applied_to"], "left_semi"
    )
    restored_df = prior_df.groupBy(*PAIR_KEY).agg(
        live.total_score(), lit(False).alias("deleted")
    )
    return (
        reverted_df.select(*PAIR_KEY)
        .join(restored_df, PAIR_KEY, "left")
        .fillna(True, "deleted")
    )


@dataclass(frozen=True)
class _EventApplier:
    """Applies events in event-time (`moment`) order, even if they arrive out of order.

    For a late event, the journal is used to roll scores back to just before it, and only the events from that point
    on are replayed. The extra work therefore depends on how late the event is, not on how long the stream has run.
    Rollback never goes past a bulk load, whose scores supersede all earlier events.
    """

    weights: Callable[[], ArmWeights]
    moment: Column
    additions: Callable[[DataFrame, DataFrame, HotKeys | None], DataFrame]

    def change(self, stream_id: str, batch: EventBatch, snapshot: Snapshot) -> Change:
        progress_key = f"{stream_id} journal"
        version = lit(snapshot.version)
        profiles = snapshot.read_with(PROFILES, batch.profiles)
        validated_df = live.with_inheritance_share(
            live.validate_events(batch.events, profiles, batch.busy), self.weights()
        )
        saved = Saved(
            validated_df,
            earliest=F.min(self.moment),
            latest=F.max(self.moment),
            ok=count_if(is_ok()),
        )
        accepted_df = (
            saved.rows.filter(is_ok()).drop("status").withColumn("applied_to", version)
        )
        earliest = saved["earliest"]
        revision = snapshot.revision(RECOMMENDATIONS) + 1
        state = {"earliest": earliest, "latest": saved["latest"], "events": saved["ok"]}

        pending = batch._replace(events=accepted_df)
        stale_keys_df = live.stale_keys(accepted_df)
        restored_df = None
        if replay_batches := _batches_reaching(snapshot, progress_key, earliest):
            replay_df = snapshot.read(APPLIED_EVENTS).filter(
                col("applied_to").isin(*replay_batches)
            )
            replay_df = replay_df.filter(self.moment >= earliest)
            replay_keys_df = replay_df.groupBy(cache_key("user_a")).agg(
                lit(0), F.max("landed_at")
            )
            # This batch's precomputed hot keys and table subsets don't cover accounts from earlier batches.
            pending = EventBatch(materialize(accepted_df.unionByName(replay_df)))
            stale_keys_df = stale_keys_df.union(replay_keys_df)
            restored_df = materialize(
                _scores_before(snapshot.read(SCORE_JOURNAL), replay_batches, earliest)
            )
            state |= {
                "latest": max(
                    saved["latest"], snapshot.progress[progress_key]["latest"]
                ),
                "events": row_count(pending.events),
            }

        changed_df, journal_df = self._apply(
            pending, snapshot.read_with(RECOMMENDATIONS, pending.lists), restored_df
        )
        updates = {
            RECOMMENDATIONS: changed_df,
            SCORE_JOURNAL: journal_df.withColumn("applied_to", version),
            PROFILES: live.increment_influence(profiles, accepted_df).filter(
                "events_applied > 0"
            ),
            STALE_KEYS: stale_keys_df,
            APPLIED_EVENTS: accepted_df,
            REJECTED_EVENTS: saved.rows.filter(~is_ok()),
        }
        return Change(
            updates,
            progress={
                progress_key: {
                    **state,
                    "applied_to": snapshot.version,
                    "revision": revision,
                }
            },
        )

    def _apply(
        self, batch: EventBatch, stored_df: DataFrame, restored_df: DataFrame | None
    ) -> tuple[DataFrame, DataFrame]:
        """Return the changed recommendations and the new journal entries, scanning the stored table only once."""
        users = batch.events.selectExpr(
            "explode(array(user_a, user_b)) AS user_id"
        ).distinct()
        recommendations = live.account_lookup(
            stored_df, users, "user_id", "left_semi", batch.busy
        )
        if restored_df is not None:
            recommendations = upsert_recommendations(
                recommendations.withColumn("deleted", lit(False)), restored_df
            )
            recommendations = RECOMMENDATIONS.undeleted(recommendations)
        recommendations = materialize(recommendations)
        delta_df = materialize(
            self.additions(recommendations, batch.events, batch.busy)
        )
        delta_df = delta_df.select(self.moment.alias("moment"), *PAIR_KEY, "score")
        prior_df = materialize(recommendations.join(delta_df, PAIR_KEY, "left_semi"))
        changed_df = live.accumulate_recommendations(
            prior_df, delta_df.drop("moment"), changed_only=True
        )
        if restored_df is not None:
            changed_df = changed_df.unionByName(
                restored_df.join(delta_df, PAIR_KEY, "left_anti"),
                allowMissingColumns=True,
            )
        return changed_df, delta_df.unionByName(prior_df, allowMissingColumns=True)


def run_live_updates(
    events: DataFrame, sink: Sink, weights: Callable[[], ArmWeights]
) -> StreamingQuery:
    """Apply events sequentially, in `landed_at` order, to the recommendations, influence scores and stale-key feed.

    `weights` is called for every batch. Each batch's changes, including rejected events, are committed atomically.
    """
    applier = _EventApplier(
        weights,
        unix_micros("landed_at"),
        lambda recs_df, events_df, _: additions_in_order(recs_df, events_df),
    )

    def process_batch(batch: MicroBatch) -> None:
        batch.commit(
            sink.store, partial(applier.change, batch.stream_id, EventBatch(batch.rows))
        )

    return sink.for_each_batch(events, process_batch)


def run_daily_updates(
    events: DataFrame, sink: Sink, weights: Callable[[], ArmWeights]
) -> StreamingQuery:
    """Like `run_live_updates`, but batched by UTC day. Events inherit from the start-of-day recommendations."""
    day_start = unix_micros(time_bucket_start("landed_at", DAY))
    applier = _EventApplier(
        weights,
        day_start,
        lambda recs_df, events_df, hot_keys: live.additions_by_day(
            recs_df, events_df, busy=hot_keys
        ),
    )

    def process_batch(batch: MicroBatch) -> None:
        for day, daily_batch in iter_daily_batches(batch.rows, sink.store.snapshot()):
            batch.commit(
                sink.store,
                partial(applier.change, batch.stream_id, daily_batch),
                step=day,
            )

    return sink.for_each_batch(events, process_batch)


def run_influence_updates(events: DataFrame, sink: Sink) -> StreamingQuery:
    """Increment the influence score and applied event count of each accepted event's target account."""

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        profiles = snapshot.read(PROFILES)
        validated_df = materialize(live.validate_events(batch.rows, profiles))
        updated_df = live.increment_influence(
            profiles, validated_df.filter(is_ok())
        ).filter("events_applied > 0")
        total = F.sum("events_applied").alias("events_applied")
        counts_df = merge_aggregates(
            snapshot.read(EVENT_COUNTS),
            updated_df.select("user_id", "events_applied"),
            ["user_id"],
            total,
        )
        return {
            PROFILES: updated_df,
            EVENT_COUNTS: counts_df,
            REJECTED_EVENTS: validated_df.filter(~is_ok()),
        }

    return sink.fold(events, build_updates)


def live_profiles(snapshot: Snapshot) -> DataFrame:
    """Return the stored profiles with the number of events that `run_influence_updates` has applied to each."""
    joined_df = snapshot.read(PROFILES).join(
        snapshot.read(EVENT_COUNTS), "user_id", "left"
    )
    return joined_df.select(*PROFILES.schema.names, or_zero("events_applied"))


def run_stale_key_feed(
    events: DataFrame, profiles: DataFrame, sink: Sink
) -> StreamingQuery:
    """Append the cache keys invalidated by each batch's accepted events to a change feed."""

    def build_updates(batch: MicroBatch, _: Snapshot) -> dict[Table, DataFrame]:
        return {
            STALE_KEYS: live.stale_keys(
                live.validate_events(batch.rows, profiles).filter(is_ok())
            )
        }

    return sink.fold(events, build_updates)


def stale_key_totals(snapshot: Snapshot) -> DataFrame:
    """Return the total invalidations and latest invalidation time per cache key."""
    grouped = snapshot.read(STALE_KEYS).groupBy("cache_key")
    return grouped.agg(
        F.sum("invalidations").alias("invalidations"),
        F.max("last_invalidated_at").alias("last_invalidated_at"),
    )
