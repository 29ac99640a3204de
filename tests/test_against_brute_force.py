"""Compare queries with pure-Python reference implementations where the exact result is hard to express in SQL."""

from collections import Counter, defaultdict
from re import fullmatch

import pytest

from kithnet.queries import influence, ingest, live
from kithnet.queries.trial import RECEIVED_AT
from kithnet.weights import Weights
from tests import brute_force as plain
from tests.support import assert_same_rows, parametrize_query


def get_feed_lines(
    outcome, feed: str, skip_headers: bool = False
) -> list[tuple[int, str]]:
    feed_rows = (
        row
        for row in outcome["raw_lines"]
        if row[1] == feed and row[4] and not (skip_headers and row[3] == 1)
    )
    return sorted((line_id, line) for line_id, _, _, _, line in feed_rows)


def compute_converged_undirected_ranks(outcome) -> dict[int, float]:
    graph = plain.neighbours(outcome["connections"], self_loops=True)
    edges, ranks = [(a, b) for a in graph for b in graph[a]], {
        v: 1 / len(graph) for v in graph
    }
    while ranks:
        prev_ranks, ranks = ranks, plain.pagerank_step(edges, ranks)
        if sum(abs(ranks[v] - prev_ranks[v]) for v in graph) < len(graph) * 1e-6:
            break
    return ranks


@parametrize_query(influence.undirected_influence_job)
def test_undirected_pagerank_stops_at_first_iteration_within_tolerance(outcome):
    assert_same_rows(outcome.rows, compute_converged_undirected_ranks(outcome).items())


@parametrize_query(influence.converged_pagerank)
def test_converged_pagerank_matches_reference_within_tolerance(outcome):
    edges = plain.edges(outcome["connections"])
    ids = {v for edge in edges for v in edge}
    ranks = {v: 1 / len(ids) for v in ids}
    for _ in range(130):
        ranks = plain.pagerank_step(edges, ranks, share_dangling=True)
    assert_same_rows(outcome.rows, ranks.items(), tolerance=1e-3)
    assert sum(rank for _, rank in outcome.rows) == pytest.approx(bool(ids) * 1.0)


@pytest.mark.parametrize(
    ("query", "daily"),
    [(live.live_update_job, False), (live.live_update_daily_batches, True)],
)
def test_live_updates(outcome, daily):
    known_users = {row[0] for row in outcome["serving_users"]}
    expected = plain.live_updates(
        outcome["serving_recommendations"], outcome["edge_events"], known_users, daily
    )
    assert_same_rows(outcome.rows, expected)


@parametrize_query(live.refresh_beside_live_stream)
def test_events_are_processed_exactly_once_during_concurrent_refreshes(outcome):
    served_users = {row[0] for row in outcome["serving_users"]}.union(
        *plain.edges(outcome["connections"])
    )
    event_counts = Counter(event[3] for event in outcome["edge_events"])
    actual = [
        (user, sent, applied + rejected, is_valid)
        for user, _, _, sent, applied, rejected, is_valid in outcome.rows
    ]
    assert_same_rows(
        actual,
        [(user, event_counts[user], event_counts[user], True) for user in served_users],
    )


@pytest.mark.parametrize(
    ("query", "feed", "kinds"),
    [
        (ingest.users_csv_load, "users", "key text text text"),
        (ingest.connections_csv_load, "connections", "id id"),
        (ingest.posts_csv_load, "posts", "key optional_id text time"),
    ],
)
def test_csv_loads(outcome, feed, kinds):
    kinds = kinds.split()
    parsers = {"text": lambda text: text, "time": plain.as_time}

    def parse(line: str) -> tuple:
        fields = plain.parse_csv_fields(line)
        nulls = [None] * len(kinds)
        if fields is None or len(fields) != len(kinds):
            return "malformed", *nulls
        values = [
            parsers.get(kind, plain.as_id)(text)
            for kind, text in zip(kinds, fields, strict=True)
        ]
        for kind, text, value in zip(kinds, fields, values, strict=True):
            if value is None and (text is not None or kind in ("key", "id")):
                return "bad_time" if kind == "time" else "bad_id", *nulls
        return "ok", *values

    parsed = [
        (line_id, *parse(line))
        for line_id, line in get_feed_lines(outcome, feed, skip_headers=True)
    ]
    latest_by_key = {
        key: line_id
        for line_id, status, key, *_ in parsed
        if status == "ok" and "key" in kinds
    }
    expected = [
        (
            row[0],
            "superseded" if row[0] < latest_by_key.get(row[2], row[0]) else row[1],
            *row[2:],
        )
        for row in parsed
    ]
    assert_same_rows(outcome.rows, expected)


@parametrize_query(ingest.csv_schema_inference)
def test_csv_type_inference(outcome):
    type_checks = {
        "bigint": lambda text: plain.as_id(text) is not None,
        "double": lambda text: fullmatch(r"-?[0-9]+(\.[0-9]+)?", text),
        "timestamp": plain.as_time,
    }
    files, expected = defaultdict(dict), []
    for _, feed, file_name, line_no, line in outcome["raw_lines"]:
        if feed in ("users", "connections", "posts") and line:
            files[file_name][line_no] = plain.parse_csv_fields(line) or []
    for file_name, lines in files.items():
        header = lines.pop(1, [])
        for index, column in enumerate(header):
            values = [
                fields[index]
                for fields in lines.values()
                if len(fields) == len(header) and fields[index]
            ]
            dtype = next(
                (
                    dtype
                    for dtype, check in type_checks.items()
                    if values and all(map(check, values))
                ),
                "string",
            )
            expected.append((file_name, index + 1, column or "", dtype, len(values)))
    assert_same_rows(outcome.rows, expected)


def get_accepted_connections(outcome) -> list[tuple[int, int]]:
    requests = (
        plain.parse_json_object(line) or {}
        for _, line in get_feed_lines(outcome, "edges")
    )
    return plain.edges(
        (plain.as_id(r.get("user_a")), plain.as_id(r.get("user_b"))) for r in requests
    )


@parametrize_query(ingest.edge_ingest_job)
def test_connection_requests(outcome):
    streamed = Counter(get_accepted_connections(outcome))
    history = Counter(plain.edges(outcome["connections"])) + streamed
    assert_same_rows(
        outcome.rows,
        [(*pair, count, streamed[pair]) for pair, count in history.items()],
    )


@parametrize_query(live.live_serving_job)
def test_requests_update_served_recommendations_in_line_order(outcome):
    profiles = {
        user: (name, score) for user, name, _, score in outcome["serving_users"]
    }
    events = [
        (index, RECEIVED_AT, *pair)
        for index, pair in enumerate(get_accepted_connections(outcome))
    ]
    inbound_counts = Counter(b for _, _, a, b in events if a in profiles)
    recs = defaultdict(list)
    for user, candidate, score in plain.live_updates(
        outcome["serving_recommendations"], events, set(profiles)
    ):
        if candidate in profiles:
            name, influence_score = profiles[candidate]
            updated_influence = (
                None
                if influence_score is None
                else influence_score + 0.02 * inbound_counts[candidate]
            )
            recs[user].append(
                (
                    score is None,
                    -round(score or 0, 9),
                    candidate,
                    name,
                    updated_influence,
                    score,
                )
            )
    expected = [
        (user, position, *row[2:])
        for user in recs
        for position, row in enumerate(sorted(recs[user])[:10], 1)
    ]
    assert_same_rows(outcome.rows, expected)


def build_extended_log(outcome) -> list[tuple]:
    log = list(outcome["engagements"])
    next_id = max((row[0] for row in log), default=0) + 1
    for _, line in get_feed_lines(outcome, "engagements"):
        request = plain.parse_json_object(line) or {}
        ids = [
            plain.as_id(request.get(key)) for key in ("user_id", "recommended_user_id")
        ]
        labels = [
            request.get(key) for key in ("experiment_variant", "interaction_type")
        ]
        if None not in ids and all(
            isinstance(label, str) and len(label) <= 50 for label in labels
        ):
            log.append((next_id, *ids, *labels, RECEIVED_AT))
            next_id += 1
    return log


@parametrize_query(ingest.engagement_log_job)
def test_engagement_requests(outcome):
    assert_same_rows(outcome.rows, build_extended_log(outcome))


def expected_screened_event_texts(outcome) -> list[tuple]:
    known_users = {row[0] for row in outcome["serving_users"]}
    expected = []
    for line_id, line in get_feed_lines(outcome, "edges"):
        a, b = (
            plain.as_id((plain.parse_json_object(line) or {}).get(key), quoted=False)
            for key in ("user_a", "user_b")
        )
        expected.append(
            (
                line_id,
                a,
                b,
                (
                    "null_id"
                    if None in (a, b)
                    else "ok" if a in known_users else "unknown_user"
                ),
            )
        )
    return expected


@parametrize_query(live.edge_json_stream)
def test_json_edge_events_are_parsed_and_validated(outcome):
    assert_same_rows(outcome.rows, expected_screened_event_texts(outcome))


@parametrize_query(ingest.effective_weights)
def test_effective_weights(outcome):
    expected = []
    for release, *texts in outcome["weight_files"]:
        for arm, text in zip(("control", "treatment"), texts, strict=True):
            parsed = plain.parse_json_object(text or "")
            status = (
                "missing" if text is None else "malformed" if parsed is None else "ok"
            )
            overrides = {
                key: value
                for key, value in (parsed or {}).items()
                if type(value) in (int, float)
            }
            expected.append(
                (
                    release,
                    arm,
                    status,
                    *(overrides.get(key, w) for key, w in Weights()._asdict().items()),
                )
            )
    assert_same_rows(outcome.rows, expected)
