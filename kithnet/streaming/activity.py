"""Streaming jobs over the engagement and reaction logs. Results don't depend on arrival order or batch boundaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.experiment import (
    CLICK,
    IMPRESSION,
    engagement_counts,
    is_interaction_type,
)
from kithnet.functions.times import DAY, HOUR, shift_timestamp, time_bucket_start
from kithnet.operators import experiment
from kithnet.operators.experiment import ARM, ATTRIBUTION_WINDOW, SESSION_GAP
from kithnet.operators.posts import reactions
from kithnet.operators.ranking import top_n
from kithnet.operators.serving import PAIR_KEY
from kithnet.operators.skew import skew_safe_lookup
from kithnet.schemas import DOUBLE, ENGAGEMENTS, FLAG, INT, LONG, TEXT, TIME, columns
from kithnet.sources.scratch import materialize
from kithnet.sources.store import Snapshot, Table
from kithnet.streaming.runner import MicroBatch, Sink

TRENDING_WINDOW, TRENDING_SLIDE = DAY, 6 * HOUR

HOURLY_CTR = Table(
    "hourly_ctr",
    columns(
        window_start=TIME,
        experiment_variant=TEXT,
        impressions=LONG,
        clicks=LONG,
        ctr_percentage=DOUBLE,
    ),
    key=("window_start", ARM),
    nullable_key=True,
)
SLOT_ENGAGEMENT = Table(
    "slot_engagement", columns(slot=TIME, post_id=LONG, engagement=LONG)
)
TRENDING_POSTS = Table(
    "trending_posts",
    columns(window_start=TIME, list_position=INT, post_id=LONG, engagement=LONG),
    key=("window_start", "list_position"),
)
PAIR_TIMELINES = Table("pair_timelines", ENGAGEMENTS)
ATTRIBUTED_CLICKS = Table(
    "attributed_clicks",
    columns(
        click_id=LONG,
        user_id=LONG,
        recommended_user_id=LONG,
        impression_id=LONG,
        delay_seconds=DOUBLE,
    ),
    key=("click_id",),
)
SESSIONS = Table(
    "sessions",
    columns(
        user_id=LONG,
        session_start=TIME,
        session_end=TIME,
        row_count=LONG,
        impressions=LONG,
        clicks=LONG,
        absorbed=FLAG,
    ),
    key=("user_id", "session_start"),
)


def run_hourly_ctr(
    engagements: DataFrame, sink: Sink, max_lateness: str | None = None
) -> StreamingQuery:
    """Maintain impressions, clicks and click-through rate per experiment arm and UTC hour.

    The state is only one row per arm and hour, so by default it is kept indefinitely and no late data is dropped.
    Passing `max_lateness`, such as "7 days", sets a watermark that finalizes older windows.
    """
    timestamped_df = engagements.filter(col("logged_at").isNotNull())
    if max_lateness:
        timestamped_df = timestamped_df.withWatermark("logged_at", max_lateness)
    hourly_df = timestamped_df.groupBy(F.window("logged_at", "1 hour"), ARM).agg(
        *engagement_counts()
    )
    ctr_df = experiment.with_ctr(
        hourly_df.withColumn("window_start", col("window.start")).drop("window")
    )
    return sink.fold(ctr_df, lambda batch, _: {HOURLY_CTR: batch.rows}, mode="update")


def _explode_slot_windows() -> Column:
    starts = (
        shift_timestamp("slot", -step * TRENDING_SLIDE)
        for step in range(TRENDING_WINDOW // TRENDING_SLIDE)
    )
    return explode(array(*starts)).alias("window_start")


def run_trending_posts(
    interactions: DataFrame, sink: Sink, k: int = 10
) -> StreamingQuery:
    """Maintain the top k posts by engagement in 24-hour windows that slide every six hours.

    Reactions are pre-aggregated per six-hour slot, then exploded into the four windows containing that slot. Only
    the windows affected by a batch are re-ranked.
    """
    overlap = TRENDING_WINDOW - TRENDING_SLIDE

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        total_engagement = F.sum("engagement").alias("engagement")
        delta_df = materialize(
            batch.rows.groupBy("slot", "post_id").agg(total_engagement)
        )
        stored_df = snapshot.read(SLOT_ENGAGEMENT).filter(
            batch.around("slot", overlap, overlap)
        )
        windows_df = delta_df.unionByName(stored_df).select(
            _explode_slot_windows(), "post_id", "engagement"
        )
        affected_df = skew_safe_lookup(
            windows_df,
            delta_df.select(_explode_slot_windows()).distinct(),
            "window_start",
            "left_semi",
        )
        totals_df = affected_df.groupBy("window_start", "post_id").agg(total_engagement)
        top_posts_df = top_n(
            totals_df, ["window_start"], [desc("engagement"), "post_id"], k
        )
        return {SLOT_ENGAGEMENT: delta_df, TRENDING_POSTS: top_posts_df}

    timestamped_df = reactions(interactions).filter(col("created_at").isNotNull())
    slot = time_bucket_start("created_at", TRENDING_SLIDE).alias("slot")
    slots_df = timestamped_df.select(slot, "post_id", col("weight").alias("engagement"))
    return sink.fold(slots_df, build_updates, time="slot")


def run_click_attribution(
    engagements: DataFrame, sink: Sink, window: timedelta = ATTRIBUTION_WINDOW
) -> StreamingQuery:
    """Attribute each click to the impression that led to it. Late impressions correct existing attributions."""

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        stored_df = snapshot.read(PAIR_TIMELINES).filter(
            batch.around("logged_at", window, window)
        )
        history_df = skew_safe_lookup(
            stored_df, batch.rows.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
        )
        clicks = experiment.attribute_clicks(batch.rows.unionByName(history_df), window)
        # Skip earlier clicks: their attribution can't have changed, and their impressions may be outside the scan.
        return {
            PAIR_TIMELINES: batch.rows,
            ATTRIBUTED_CLICKS: clicks.filter(batch.around("clicked_at", after=window)),
        }

    return sink.fold(
        experiment.dated_pairs(engagements).filter(
            is_interaction_type(IMPRESSION, CLICK)
        ),
        build_updates,
        time="logged_at",
    )


def run_sessions(
    engagements: DataFrame, sink: Sink, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each user's events. A session that a late event merges into an earlier one is marked `absorbed`."""

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        new_df = experiment.session_fragments(batch.rows, gap)
        in_range = col("session_end") >= shift_timestamp(
            timestamp_micros(lit(batch.span[0])), -gap
        )
        stored_df = (
            sessions(snapshot)
            .filter(in_range)
            .join(new_df.select("user_id").distinct(), "user_id", "left_semi")
        )
        merged_df = materialize(
            experiment.merge_sessions(new_df.unionByName(stored_df), gap)
        )
        absorbed_df = stored_df.join(
            merged_df, list(SESSIONS.key), "left_anti"
        ).withColumn("absorbed", lit(True))
        return {
            SESSIONS: merged_df.withColumn("absorbed", lit(False)).unionByName(
                absorbed_df
            )
        }

    valid_df = engagements.filter("user_id IS NOT NULL AND logged_at IS NOT NULL")
    return sink.fold(
        valid_df.select("user_id", "interaction_type", "logged_at"),
        build_updates,
        time="logged_at",
    )


def sessions(snapshot: Snapshot) -> DataFrame:
    """Return the current sessions written by `run_sessions`, including open ones."""
    return snapshot.read(SESSIONS).filter("NOT absorbed").drop("absorbed")
