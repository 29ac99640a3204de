"""Streaming analytics on new connections. These jobs don't modify the serving tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.scores import or_zero
from kithnet.functions.times import HOUR, time_bucket_start
from kithnet.graph.edges import (
    drop_null_endpoints,
    degrees,
    directed_edges,
    unit_weight_edges,
)
from kithnet.graph.paths import PAIR_COLUMNS, paths_between, drop_self_loops
from kithnet.operators.live import INFLUENCE_STEP, validate_events
from kithnet.operators.parsing import is_ok, parse_edge_events
from kithnet.operators.skew import skew_safe_lookup, prefilter_by_join_key
from kithnet.schemas import DOUBLE, FLAG, LONG, TEXT, TIME, columns
from kithnet.sources.scratch import materialize
from kithnet.sources.store import Change, Snapshot, Table
from kithnet.streaming.runner import MicroBatch, Sink, merge_aggregates

EDGE_KEY = ["user_a", "user_b"]
TREND_STEP = 2 * HOUR

VALID_LINES = Table(
    "usable_event_lines", columns(line_id=LONG, user_a=LONG, user_b=LONG, status=TEXT)
)
REJECTED_LINES = Table(
    "rejected_event_lines",
    columns(line_id=LONG, user_a=LONG, user_b=LONG, status=TEXT, line=TEXT),
)
INFLUENCE_TREND = Table(
    "influence_trend",
    columns(user_id=LONG, window_start=TIME, new_edges=LONG, pagerank_score=DOUBLE),
    key=("user_id", "window_start"),
)
FIRST_EDGES = Table(
    "first_edges",
    columns(user_a=LONG, user_b=LONG, event_id=TEXT, landed_at=TIME, deliveries=LONG),
    key=tuple(EDGE_KEY),
)
CONNECTION_COUNTS = Table(
    "connection_counts",
    columns(
        user_id=LONG, new_out_edges=LONG, new_in_edges=LONG, total_connections=LONG
    ),
    key=("user_id",),
)
TAGGED_EVENTS = Table(
    "tagged_events",
    columns(
        event_id=TEXT,
        user_a=LONG,
        user_b=LONG,
        mutual_people=LONG,
        already_connected=FLAG,
        was_recommended=FLAG,
    ),
)


def run_event_validation(
    lines: DataFrame, profiles: DataFrame, sink: Sink
) -> StreamingQuery:
    """Parse a stream of JSON event lines, and append valid and rejected events to separate tables."""

    def build_updates(batch: MicroBatch, _: Snapshot) -> dict[Table, DataFrame]:
        validated_df = validate_events(batch.rows, profiles)
        return {
            VALID_LINES: validated_df.filter(is_ok()),
            REJECTED_LINES: validated_df.filter(~is_ok()),
        }

    return sink.fold(parse_edge_events(lines.select("line_id", "line")), build_updates)


def run_influence_trend(
    events: DataFrame, profiles: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain each known account's new edge count and resulting influence score per two-hour window.

    The score is cumulative, so a late event also updates subsequent windows.
    """

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        delta_df = materialize(
            validate_events(batch.rows, profiles)
            .filter(is_ok())
            .groupBy(
                col("user_b").alias("user_id"),
                time_bucket_start("landed_at", TREND_STEP).alias("window_start"),
            )
            .agg(count("*").alias("new_edges"), lit(True).alias("changed"))
        )
        stored_df = (
            snapshot.read(INFLUENCE_TREND)
            .drop("pagerank_score")
            .join(delta_df, "user_id", "left_semi")
        )
        window = Window.partitionBy("user_id").orderBy("window_start")
        trend_df = (
            delta_df.unionByName(stored_df, allowMissingColumns=True)
            .groupBy("user_id", "window_start")
            .agg(
                F.sum("new_edges").alias("new_edges"), F.max("changed").alias("changed")
            )
            .withColumns(
                {
                    "edges_so_far": F.sum("new_edges").over(window),
                    "changed": F.max("changed").over(window),
                }
            )
            .filter("changed")
            .join(profiles, "user_id")
        )
        score = col("pagerank_score") + INFLUENCE_STEP * col("edges_so_far")
        return {INFLUENCE_TREND: trend_df.withColumn("pagerank_score", score)}

    return sink.fold(events, build_updates)


def run_first_edges(
    events: DataFrame, connections: DataFrame, sink: Sink
) -> StreamingQuery:
    """Deduplicate edges not already in `connections`, keeping each one's earliest event and delivery count."""
    history_df = materialize(drop_null_endpoints(connections).distinct())

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        earliest_event = F.min(struct("landed_at", "event_id"))
        aggregates = [
            earliest_event[name].alias(name) for name in ("event_id", "landed_at")
        ]
        aggregates.append(F.sum("deliveries").alias("deliveries"))
        deduplicated_df = (
            batch.rows.withColumn("deliveries", lit(1))
            .groupBy(*EDGE_KEY)
            .agg(*aggregates)
        )
        new_df = deduplicated_df.join(
            prefilter_by_join_key(history_df, batch.rows, EDGE_KEY),
            EDGE_KEY,
            "left_anti",
        )
        return {
            FIRST_EDGES: merge_aggregates(
                snapshot.read(FIRST_EDGES), new_df, EDGE_KEY, *aggregates
            )
        }

    return sink.fold(events.filter("user_a != user_b"), build_updates)


def run_connection_counts(
    events: DataFrame, users: DataFrame, connections: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain each user's connection count. The first run initializes the table from `connections`."""

    def initialize_counts(snapshot: Snapshot) -> Change | None:
        if snapshot.revision(CONNECTION_COUNTS):
            return None
        counts_df = users.select("user_id").join(
            degrees(unit_weight_edges(connections)), "user_id", "left"
        )
        zero_columns = (
            lit(0).alias(name) for name in ("new_out_edges", "new_in_edges")
        )
        return Change(
            {
                CONNECTION_COUNTS: counts_df.select(
                    "user_id", *zero_columns, or_zero("total_connections")
                )
            }
        )

    def build_updates(batch: MicroBatch, snapshot: Snapshot) -> dict[Table, DataFrame]:
        delta_df = degrees(unit_weight_edges(batch.rows)).drop("total_connections")
        counts_df = snapshot.read(CONNECTION_COUNTS).join(delta_df, "user_id")
        updated_df = counts_df.selectExpr(
            "user_id",
            "new_out_edges + out_degree AS new_out_edges",
            "new_in_edges + in_degree AS new_in_edges",
            "total_connections + out_degree + in_degree AS total_connections",
        )
        return {CONNECTION_COUNTS: updated_df}

    sink.store.transact(initialize_counts)
    return sink.fold(events, build_updates)


def run_closure_tagging(
    events: DataFrame, connections: DataFrame, recommendations: DataFrame, sink: Sink
) -> StreamingQuery:
    """Tag each event with its mutual friend count and whether the pair was already connected or recommended."""
    edges = materialize(directed_edges(connections))
    degrees_df = materialize(degrees(edges))
    recommended_df = recommendations.selectExpr(
        "user_id AS src", "recommended_user_id AS dst"
    )

    def build_updates(batch: MicroBatch, _: Snapshot) -> dict[Table, DataFrame]:
        pairs = batch.rows.selectExpr("user_a AS src", "user_b AS dst").distinct()
        pair_stats_df = (
            paths_between(pairs, drop_self_loops(edges), degrees_df)
            .selectExpr(*PAIR_COLUMNS, "'mutual' AS finding")
            .union(
                edges.join(pairs, PAIR_COLUMNS, "left_semi").selectExpr(
                    *PAIR_COLUMNS, "'connected'"
                )
            )
            .union(
                recommended_df.join(pairs, PAIR_COLUMNS, "left_semi").selectExpr(
                    *PAIR_COLUMNS, "'recommended'"
                )
            )
            .toDF(*EDGE_KEY, "finding")
            .groupBy(*EDGE_KEY)
            .agg(
                *(
                    count_if(col("finding") == tag).alias(tag)
                    for tag in ("mutual", "connected", "recommended")
                )
            )
        )
        tagged_df = skew_safe_lookup(
            batch.rows, pair_stats_df, EDGE_KEY, "left"
        ).selectExpr(
            "*",
            "zeroifnull(mutual) AS mutual_people",
            "zeroifnull(connected) > 0 AS already_connected",
            "zeroifnull(recommended) > 0 AS was_recommended",
        )
        return {TAGGED_EVENTS: tagged_df}

    return sink.fold(drop_null_endpoints(events), build_updates)
