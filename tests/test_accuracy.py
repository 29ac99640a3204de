"""Validate estimates and heuristics against exact results, and trained models against held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta
from hashlib import md5
from itertools import islice, pairwise

import numpy as np
import pytest

from kithnet.queries import learning, posts, recommendations
from tests import brute_force as plain
from tests.support import assert_same_rows, parametrize_datasets, parametrize_query


def held_out(*ids: int) -> bool:
    return (
        int(md5(":".join(map(str, [42, *ids])).encode()).hexdigest()[:8], 16) % 100
        >= 80
    )


def assert_within_error_bounds(
    pairs: list[tuple[float, float]], most: tuple[float, int], every: tuple[float, int]
) -> None:
    """Assert that 95% of (estimate, actual) pairs are within `most` and all are within `every`.

    Each bound is a (relative, absolute) tolerance; whichever allows the larger error applies.
    """

    def count_within(rel_tol: float, abs_tol: int) -> int:
        return sum(
            abs(estimate - actual) <= max(rel_tol * actual, abs_tol)
            for estimate, actual in pairs
        )

    assert count_within(*most) >= 0.95 * len(pairs)
    assert count_within(*every) == len(pairs)


def assert_modularity_near_baseline(
    graph: plain.Graph, community: dict[int, int]
) -> None:
    assert community.keys() == graph.keys()
    for label in set(community.values()):
        members = {v for v in graph if community[v] == label}
        assert (
            label == min(members)
            and members <= plain.shortest_path_lengths(graph, label).keys()
        )
    if graph:
        assert plain.modularity(graph, community) >= 0.9 * plain.modularity(
            graph, plain.sequential_louvain(graph)
        )


def assert_predictive(rows: list[tuple[bool, bool, float]], factor: float) -> None:
    """Check the positive count, AUC and calibration of the test split of (label, is_test, probability) rows."""
    positives, negatives = (
        [p for label, is_test, p in rows if is_test and label == target]
        for target in (True, False)
    )
    assert len(positives) >= 100
    assert plain.auc(positives, negatives) >= 0.6
    assert 1 / factor <= sum(positives + negatives) / len(positives) <= factor


def test_base_rate_is_not_predictive():
    with pytest.raises(AssertionError, match="0.6"):
        assert_predictive([(n % 10 == 0, True, 0.1) for n in range(2_000)], factor=1.3)


@parametrize_query(recommendations.community_recommendations)
def test_community_recommendations_are_exact_within_detected_communities(outcome):
    graph = plain.neighbours(outcome["connections"])
    community = {user: label for user, _, label, _, _ in outcome.rows}
    expected = []
    assert_modularity_near_baseline(graph, community)
    for user, label in community.items():
        candidates = {
            other
            for friend in graph[user]
            for other in graph[friend]
            if community[other] == label
        }
        top_matches = plain.most_similar(graph, user, candidates) or [(0, None, None)]
        expected += [
            (user, position, label, other, score)
            for position, other, score in top_matches
        ]
    assert_same_rows(outcome.rows, expected)


@parametrize_query(posts.author_audience_estimate)
def test_audience_estimates_are_within_error_bounds(outcome):
    authors = {post: author for post, author, _, _ in outcome["posts"]}
    monthly_users = defaultdict(lambda: defaultdict(list))
    for user, post, _, time in outcome["post_interactions"]:
        if None not in (user, time, authors.get(post)):
            monthly_users[authors[post]][time.date().replace(day=1)].append(user)
    counts = [
        (author, month, len(users))
        for author in monthly_users
        for month, users in monthly_users[author].items()
    ]
    assert_same_rows([row[:3] for row in outcome.rows], counts)
    monthly = [
        (audience, len(set(monthly_users[author][month])))
        for author, month, _, audience, _ in outcome.rows
    ]
    cumulative = [
        (
            audience,
            len(
                {
                    user
                    for period, users in monthly_users[author].items()
                    if period <= month
                    for user in users
                }
            ),
        )
        for author, month, _, _, audience in outcome.rows
    ]
    for pairs in (monthly, cumulative):
        assert_within_error_bounds(pairs, most=(0.05, 1), every=(0.2, 3))


@parametrize_query(posts.heavy_hitter_posts)
def test_heavy_hitters(outcome):
    day_post_pairs = [
        (time.date(), post)
        for _, post, _, time in outcome["post_interactions"]
        if None not in (post, time)
    ]
    daily_totals = Counter(day for day, _ in day_post_pairs)
    counts = Counter(day_post_pairs)
    thresholds = {day: max(total / 100, 10) for day, total in daily_totals.items()}
    assert {key for key, count in counts.items() if count >= thresholds[key[0]]} <= {
        row[:2] for row in outcome.rows
    }
    for day, post, day_rows, estimate in outcome.rows:
        assert (
            day_rows == daily_totals[day] and counts[day, post] >= thresholds[day] / 2
        )
        assert abs(estimate - counts[day, post]) <= thresholds[day] / 10


@parametrize_query(learning.learned_ranking_weights)
def test_learned_weights_are_non_negative_and_sum_to_one(outcome):
    [(*weights, evaluated, baseline, learned)] = outcome.rows
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert evaluated or learned == baseline == 0


@parametrize_datasets("large")
@parametrize_query(learning.learned_ranking_weights)
def test_learned_weights_outperform_defaults(outcome):
    [(*_, evaluated, baseline, learned)] = outcome.rows
    assert evaluated >= 500 and learned > baseline


@parametrize_query(learning.link_prediction_model)
def test_link_prediction(outcome):
    new_edges = {event[2:] for event in outcome["edge_events"]}
    candidates = [
        row[:2] for row in outcome.of_sql(recommendations.MUTUAL_COUNTS_SQL).rows
    ]
    expected = [(*pair, pair in new_edges, held_out(pair[0])) for pair in candidates]
    assert_same_rows([row[:4] for row in outcome.rows], expected)
    assert all(0 <= row[-1] <= 1 for row in outcome.rows)


@parametrize_datasets("large")
@parametrize_query(learning.link_prediction_model)
def test_link_prediction_auc_and_calibration(outcome):
    assert_predictive([row[2:] for row in outcome.rows], factor=1.5)


@parametrize_query(learning.click_probability_model)
def test_click_prediction(outcome):
    valid_rows = [
        row for row in outcome["engagements"] if None not in (row[1], row[2], row[5])
    ]
    clicks = defaultdict(list)
    for _, user, recommended_user, _, interaction_type, time in valid_rows:
        if interaction_type == "click":
            clicks[user, recommended_user].append(time)
    window = timedelta(minutes=30)
    expected = [
        (
            key,
            any(
                time <= click <= time + window
                for click in clicks[user, recommended_user]
            ),
            time >= learning.CLICK_TEST_FROM,
        )
        for key, user, recommended_user, _, interaction_type, time in valid_rows
        if interaction_type == "impression"
    ]
    assert_same_rows([row[:3] for row in outcome.rows], expected)
    assert all(0 <= row[-1] <= 1 for row in outcome.rows)


@parametrize_datasets("large")
@parametrize_query(learning.click_probability_model)
def test_click_prediction_auc_and_calibration(outcome):
    assert_predictive([row[1:] for row in outcome.rows], factor=1.3)


def compare_with_popularity_baseline(outcome) -> tuple[int, int]:
    """Validate post recommendations and return the held-out pair count and the hit gain over a popularity baseline."""
    post_ids = {row[0] for row in outcome["posts"]}
    reactions = (
        row
        for row in outcome["post_interactions"]
        if row[2] in ("like", "comment", "share")
    )
    pairs = {
        (user, post)
        for user, post, _, _ in reactions
        if user is not None and post in post_ids
    }
    test_pairs = {pair for pair in pairs if held_out(*pair)}
    train_pairs = pairs - test_pairs
    recs_by_user = defaultdict(list)
    popularity = Counter(post for _, post in train_pairs)
    popular_posts = sorted(popularity, key=lambda post: (-popularity[post], post))
    for user, *entry in sorted(outcome.rows):
        recs_by_user[user].append(entry)
    assert recs_by_user.keys() == {user for user, _ in train_pairs}
    hit_gain = 0
    for user, entries in recs_by_user.items():
        positions, recommended, affinities = zip(*entries, strict=True)
        baseline = list(
            islice(
                (post for post in popular_posts if (user, post) not in train_pairs), 10
            )
        )
        assert list(positions) == list(range(1, len(baseline) + 1)) and len(
            set(recommended)
        ) == len(baseline)
        assert all(
            post in popularity and (user, post) not in train_pairs
            for post in recommended
        )
        assert (
            all(higher >= lower for higher, lower in pairwise(affinities))
            and np.isfinite(affinities).all()
        )
        hit_gain += sum((user, post) in test_pairs for post in recommended) - sum(
            (user, post) in test_pairs for post in baseline
        )
    return len(test_pairs), hit_gain


@parametrize_query(learning.post_affinity_model)
def test_post_recommendations_exclude_training_pairs(outcome):
    compare_with_popularity_baseline(outcome)


@parametrize_datasets("large")
@parametrize_query(learning.post_affinity_model)
def test_affinity_model_outperforms_popularity_baseline(outcome):
    held_out_count, hit_gain = compare_with_popularity_baseline(outcome)
    assert held_out_count >= 1_000 and hit_gain > 0


@parametrize_query(learning.user_embeddings)
def test_embedding_similarity_predicts_held_out_edges(outcome):
    pairs = {
        (min(edge), max(edge))
        for edge in plain.edges(outcome["connections"])
        if edge[0] != edge[1]
    }
    graph = plain.neighbours(pair for pair in pairs if not held_out(*pair))
    vector_stats = [
        (user, degree, len(vector), float(np.linalg.norm(vector)))
        for user, degree, vector in outcome.rows
    ]
    assert_same_rows(
        vector_stats, [(user, len(graph[user]), 32, 1.0) for user in graph]
    )
    vectors = {user: np.array(vector) for user, _, vector in outcome.rows}
    held_out_scores = [
        vectors[a] @ vectors[b]
        for a, b in pairs
        if held_out(a, b) and a in graph and b in graph
    ]
    if len(held_out_scores) >= 100:
        matrix = np.array(list(vectors.values()))
        assert (
            plain.auc(
                held_out_scores, (matrix @ matrix.T)[np.triu_indices(len(matrix), 1)]
            )
            >= 0.75
        )


@parametrize_query(learning.user_segments)
def test_user_segments_converge_with_low_inertia(outcome):
    edges = plain.edges(outcome["connections"])
    interactions = outcome["post_interactions"]
    authors = {post: author for post, author, _, _ in outcome["posts"]}
    feature_counts = [
        Counter(a for a, _ in edges),
        Counter(b for _, b in edges),
        Counter(authors.values()),
        Counter(row[0] for row in interactions),
        Counter(authors.get(row[1]) for row in interactions),
    ]
    assert_same_rows(
        [row[:6] for row in outcome.rows],
        [(u, *(c[u] for c in feature_counts)) for u, *_ in outcome["users"]],
    )
    if outcome.rows:
        points, segments = np.log1p([row[1:6] for row in outcome.rows]), np.array(
            [row[6] for row in outcome.rows]
        )
        points = (points - points.mean(0)) / points.std(0)
        assert set(segments) == set(range(6))
        sq_dists = np.array(
            [
                ((points - points[segments == segment].mean(0)) ** 2).sum(1)
                for segment in range(6)
            ]
        )
        assigned_sq_dists = sq_dists[segments, np.arange(len(points))]
        assert (
            assigned_sq_dists <= sq_dists.min(0)
        ).mean() >= 0.97 and assigned_sq_dists.sum() <= 0.4 * (points**2).sum()
