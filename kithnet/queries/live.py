"""Streaming queries over connection events: live serving table updates and derived feeds."""

from pyspark.sql import DataFrame, SparkSession

from kithnet import tables
from kithnet.graph.edges import directed_edges
from kithnet.graph.pagerank import PUBLISHED_ITERATIONS, pagerank
from kithnet.operators.live import (
    increment_influence,
    propagate_recommendations,
    score_drift,
    validate_events,
    with_inheritance_share,
)
from kithnet.operators.parsing import is_ok
from kithnet.plans import service
from kithnet.queries import shared_sql as sql
from kithnet.queries.trial import (
    RAW_TABLE_NAMES,
    AS_OF,
    RECEIVED_AT,
    SERVING_TABLE_NAMES,
    create_scratch_sink,
    create_scratch_workspace,
)
from kithnet.sources.dataset import Dataset
from kithnet.sources.events import read_edge_stream
from kithnet.streaming import edges, live
from kithnet.streaming.runner import Sink


def _accepted_events(data: Dataset) -> DataFrame:
    return validate_events(data["edge_events"], data["serving_users"]).filter(is_ok())


def live_update_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all events sequentially, each to the latest state, and return the served recommendations."""
    workspace = create_scratch_workspace(
        Dataset(spark, folder), stored=SERVING_TABLE_NAMES, events=True
    )
    service.start_live_updates(workspace).awaitTermination()
    return workspace.store().read(tables.RECOMMENDATIONS)


def live_update_daily_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all events in daily batches and return the served recommendations."""
    workspace = create_scratch_workspace(
        Dataset(spark, folder), stored=SERVING_TABLE_NAMES, events=True
    )
    service.start_live_updates(workspace, daily=True).awaitTermination()
    return workspace.store().read(tables.RECOMMENDATIONS)


def live_serving_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and stream connection requests, apply the live updates and return the served results."""
    data = Dataset(spark, folder)
    workspace = create_scratch_workspace(
        data, raw=["connections"], stored=SERVING_TABLE_NAMES
    )
    return service.serve_requests(
        workspace, data["raw_lines"].filter("feed = 'edges'"), RECEIVED_AT, delivery=1
    )


def inherited_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user pair's score increment, with all events propagating from the same stored recommendations."""
    data = Dataset(spark, folder)
    return propagate_recommendations(
        data["serving_recommendations"], with_inheritance_share(_accepted_events(data))
    )


INHERITED_SCORES_SQL = f"""
WITH {sql.ACCEPTED_EVENTS}, best AS (
    SELECT * FROM serving_recommendations WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, recommended_user_id) <= 5
)
SELECT user_a AS user_id, recommended_user_id, sum(score * CASE WHEN user_a % 2 = 0 THEN 0.5 ELSE 0.4 END) AS score
FROM accepted JOIN best ON best.user_id = user_b WHERE recommended_user_id <> user_a GROUP BY 1, 2"""


def refresh_beside_live_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run two refreshes while the live stream is active, then reconcile each served account with its events."""
    data = Dataset(spark, folder)
    workspace = create_scratch_workspace(
        data, raw=RAW_TABLE_NAMES, stored=SERVING_TABLE_NAMES, events=True
    )
    return service.reconcile(
        service.refresh_while_streaming(workspace, [AS_OF.date()] * 2),
        data["edge_events"],
    )


def live_influence_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Increment the target's influence score for each streamed connection and return the serving users."""
    workspace = create_scratch_workspace(
        Dataset(spark, folder), stored=["serving_users"], events=True
    )
    sink = Sink(workspace.store(), workspace.checkpoint("influence"))
    live.run_influence_updates(
        read_edge_stream(spark, workspace.events), sink
    ).awaitTermination()
    return live.live_profiles(sink.store.snapshot())


LIVE_INFLUENCE_SQL = f"""
WITH {sql.ACCEPTED_EVENTS}
SELECT user_id, name, username, u.pagerank_score + 0.02 * count(user_b) AS pagerank_score,
       count(user_b) AS events_applied
FROM serving_users u LEFT JOIN accepted ON user_b = user_id GROUP BY user_id, name, username, u.pagerank_score"""


def live_score_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the drift between each account's live rank and the rank the next batch refresh would assign."""
    data = Dataset(spark, folder)
    updated_edges = directed_edges(
        data["connections"].union(data["edge_events"].select("user_a", "user_b"))
    )
    live_profiles = increment_influence(data["serving_users"], _accepted_events(data))
    return score_drift(live_profiles, pagerank(updated_edges, PUBLISHED_ITERATIONS))


SCORE_DRIFT_SQL = f"""
WITH {sql.EDGES}, {sql.NEW_EDGES}, grown AS (SELECT * FROM edges UNION ALL SELECT * FROM new_edges),
{sql.ranks("grown")}
SELECT user_id, pagerank_score AS live_score, pagerank AS batch_score,
       rank() OVER (ORDER BY round(pagerank_score, 12) DESC) AS live_position,
       rank() OVER (ORDER BY round(pagerank, 12) DESC) AS batch_position,
       live_position - batch_position AS position_gain
FROM ({LIVE_INFLUENCE_SQL}) JOIN ranks USING (user_id) WHERE pagerank_score IS NOT NULL"""


def stale_cache_keys_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the cache invalidation change feed and aggregate it by cache key."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    live.run_stale_key_feed(
        data.stream("edge_events"), data["serving_users"], sink
    ).awaitTermination()
    return live.stale_key_totals(sink.store.snapshot())


STALE_KEYS_SQL = f"""
WITH {sql.ACCEPTED_EVENTS}
SELECT 'recs:' || id AS cache_key, count(*) AS invalidations, max(landed_at) AS last_invalidated_at
FROM (SELECT event_id, landed_at, user_a AS id FROM accepted UNION SELECT event_id, landed_at, user_b FROM accepted)
GROUP BY id"""


def edge_json_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Validate streamed JSON events and return the IDs and status of each valid or rejected line."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    lines = data.stream("raw_lines").filter("feed = 'edges'")
    edges.run_event_validation(lines, data["serving_users"], sink).awaitTermination()
    return sink.store.read(edges.VALID_LINES).unionByName(
        sink.store.read(edges.REJECTED_LINES).drop("line")
    )


def influence_trend_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each account's live influence score in two-hour tumbling windows."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    edges.run_influence_trend(
        data.stream("edge_events"), data["serving_users"], sink
    ).awaitTermination()
    return sink.store.read(edges.INFLUENCE_TREND)


INFLUENCE_TREND_SQL = f"""
WITH {sql.ACCEPTED_EVENTS}, steps AS (
    SELECT user_b AS user_id, time_bucket(INTERVAL 2 HOUR, landed_at, 'UTC') AS window_start, count(*) AS new_edges
    FROM accepted GROUP BY ALL
)
SELECT steps.*,
       u.pagerank_score + 0.02 * sum(new_edges) OVER (PARTITION BY user_id ORDER BY window_start) AS pagerank_score
FROM steps JOIN serving_users u USING (user_id)"""


def first_time_edges_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate streamed connections, keeping the first event for each edge not already in the history."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    edges.run_first_edges(
        data.stream("edge_events"), data["connections"], sink
    ).awaitTermination()
    return sink.store.read(edges.FIRST_EDGES)


FIRST_EDGES_SQL = """
SELECT user_a, user_b, first(event_id ORDER BY e.landed_at, event_id) AS event_id, min(e.landed_at) AS landed_at,
       count(*) AS deliveries
FROM edge_events e ANTI JOIN connections USING (user_a, user_b) WHERE user_a <> user_b GROUP BY user_a, user_b"""


def connection_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the events and return each user's updated connection count."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    edges.run_connection_counts(
        data.stream("edge_events"), data["users"], data["connections"], sink
    ).awaitTermination()
    return sink.store.read(edges.CONNECTION_COUNTS)


CONNECTION_COUNTS_SQL = f"""
WITH {sql.EDGES}, {sql.NEW_EDGES}, {sql.METRICS}
SELECT user_id, new_out_edges, new_in_edges, total_connections + new_out_edges + new_in_edges AS total_connections
FROM (
    SELECT *, (SELECT count(*) FROM new_edges WHERE src = user_id) AS new_out_edges,
           (SELECT count(*) FROM new_edges WHERE dst = user_id) AS new_in_edges
    FROM metrics
)"""


def triadic_closure_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each streamed connection with its mutual friend count and whether it was recommended."""
    data = Dataset(spark, folder)
    sink = create_scratch_sink(spark)
    events = data.stream("edge_events")
    edges.run_closure_tagging(
        events, data["connections"], data["serving_recommendations"], sink
    ).awaitTermination()
    return sink.store.read(edges.TAGGED_EVENTS)


TAGGED_EVENTS_SQL = f"""
WITH {sql.EDGES}
SELECT event_id, user_a, user_b,
       (SELECT count(DISTINCT a.dst) FROM edges a JOIN edges b ON a.dst = b.src
        WHERE a.src = user_a AND b.dst = user_b AND a.dst NOT IN (a.src, b.dst)) AS mutual_people,
       EXISTS (SELECT 1 FROM edges WHERE src = user_a AND dst = user_b) AS already_connected,
       EXISTS (SELECT 1 FROM serving_recommendations WHERE user_id = user_a AND recommended_user_id = user_b)
           AS was_recommended
FROM edge_events WHERE user_a IS NOT NULL AND user_b IS NOT NULL"""
