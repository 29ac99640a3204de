"""Plain-Python reference implementations of the algorithms, written for clarity rather than speed."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime
from itertools import groupby

import numpy as np

Graph = dict[int, set[int]]


def edges(connections: Iterable[tuple]) -> list[tuple[int, int]]:
    return [(a, b) for a, b in connections if a is not None and b is not None]


def neighbours(connections: Iterable[tuple], self_loops: bool = False) -> Graph:
    graph = defaultdict(set)
    for a, b in edges(connections):
        if self_loops or a != b:
            graph[a].add(b)
            graph[b].add(a)
    return dict(graph)


def shortest_path_lengths(graph: Graph, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def pagerank_step(
    edge_list: list[tuple], ranks: dict[int, float], share_dangling: bool = False
) -> dict[int, float]:
    out_degree = Counter(src for src, _ in edge_list)
    dangling_mass = (
        sum(rank for v, rank in ranks.items() if not out_degree[v])
        if share_dangling
        else 0
    )
    next_ranks = {v: (0.15 + 0.85 * dangling_mass) / len(ranks) for v in ranks}
    for src, dst in edge_list:
        next_ranks[dst] += 0.85 * ranks[src] / out_degree[src]
    return next_ranks


def jaccard(graph: Graph, a: int, b: int) -> float:
    return len(graph[a] & graph[b]) / len(graph[a] | graph[b])


def most_similar(
    graph: Graph, user: int, candidates: Iterable[int], k: int = 10
) -> list[tuple[int, int, float]]:
    """Return the rank, ID and Jaccard similarity of a user's k most similar non-neighbours."""
    ranked = sorted(
        (-jaccard(graph, user, other), other)
        for other in set(candidates) - graph[user] - {user}
    )
    return [
        (rank, other, abs(score)) for rank, (score, other) in enumerate(ranked[:k], 1)
    ]


def betweenness(graph: Graph) -> dict[int, float]:
    """Compute betweenness centrality by definition: v is on a shortest s-t path iff d(s, v) + d(v, t) = d(s, t)."""
    ids = sorted(graph)
    index = {v: i for i, v in enumerate(ids)}
    distances = np.full((len(ids),) * 2, np.inf)
    path_counts = np.eye(len(ids))
    for s in ids:
        lengths = shortest_path_lengths(graph, s)
        for v, hops in lengths.items():
            distances[index[s], index[v]] = hops
            path_counts[index[s], index[v]] += sum(
                path_counts[index[s], index[u]]
                for u in graph[v]
                if lengths[u] == hops - 1
            )
    scores = {}
    for v, i in index.items():
        pair_dependencies = (
            np.outer(path_counts[i], path_counts[i])
            * (distances[i][:, None] + distances[i] == distances)
            / np.maximum(path_counts, 1)
        )
        pair_dependencies[i, :] = pair_dependencies[:, i] = 0
        scores[v] = float(pair_dependencies.sum() / 2)
    return scores


def modularity(graph: Graph, community: dict[int, int]) -> float:
    total_degree = sum(map(len, graph.values()))
    volumes = Counter()
    for v in graph:
        volumes[community[v]] += len(graph[v])
    internal_degree = sum(community[a] == community[b] for a in graph for b in graph[a])
    return internal_degree / total_degree - sum(
        (volume / total_degree) ** 2 for volume in volumes.values()
    )


def sequential_louvain(graph: Graph) -> dict[int, int]:
    weights = {v: Counter(graph[v]) for v in graph}
    total_degree, community = sum(map(len, graph.values())), {v: v for v in graph}
    while True:
        label, volume = {v: v for v in weights}, {
            v: weights[v].total() for v in weights
        }
        moved = True
        while moved:
            moved = False
            for v in sorted(weights):
                strength, weight_by_label = weights[v].total(), Counter({label[v]: 0})
                for neighbour, weight in weights[v].items():
                    weight_by_label[label[neighbour]] += weight * (neighbour != v)
                volume[label[v]] -= strength
                best_label = max(
                    weight_by_label,
                    key=lambda c: weight_by_label[c] * total_degree
                    - strength * volume[c],
                )
                moved |= best_label != label[v]
                label[v] = best_label
                volume[best_label] += strength
        if len(set(label.values())) == len(weights):
            return community
        community = {v: label[c] for v, c in community.items()}
        contracted = defaultdict(Counter)
        for v in weights:
            for neighbour, weight in weights[v].items():
                contracted[label[v]][label[neighbour]] += weight
        weights = contracted


def live_updates(
    recommendations: list[tuple],
    events: list[tuple],
    known_users: set[int],
    daily: bool = False,
) -> list[tuple]:
    """Return the recommendations after applying the events individually or in daily batches."""
    scores_by_user = defaultdict(dict)
    for user, candidate, score in recommendations:
        scores_by_user[user][candidate] = score
    valid_events = sorted(
        (arrived_at, event_id, a, b)
        for event_id, arrived_at, a, b in events
        if a in known_users and b is not None
    )
    for _, batch in groupby(
        valid_events, lambda event: event[0].date() if daily else event
    ):
        deltas = []
        for _, _, a, b in batch:
            ranked = sorted(
                (-round(score, 9), candidate, score)
                for candidate, score in scores_by_user[b].items()
                if score is not None
            )
            deltas += [
                (a, candidate, score * (0.4 if a % 2 else 0.5))
                for _, candidate, score in ranked[:5]
                if candidate != a
            ]
        for user, candidate, delta in deltas:
            previous_score = scores_by_user[user].get(candidate, 0.0)
            scores_by_user[user][candidate] = (
                None if previous_score is None else previous_score + delta
            )
    return [
        (user, candidate, score)
        for user, scores in scores_by_user.items()
        for candidate, score in scores.items()
    ]


def parse_csv_fields(line: str) -> list[str | None] | None:
    """Parse a CSV line character by character, returning None if its quoting is malformed."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state != "quoted" and char == ",":
            fields, state = [*fields, ""], "start"
        elif state == "start" and char == '"':
            state = "quoted"
        elif (state, char == '"') in (("bare", True), ("closed", False)):
            return None
        else:
            fields[-1] += char
            state = "quoted" if state in ("quoted", "closed") else "bare"
    return None if state == "quoted" else [field or None for field in fields]


def as_id(value, quoted: bool = True) -> int | None:
    if quoted and isinstance(value, str) and re.fullmatch("-?[0-9]+", value):
        value = int(value)
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_time(text: str | None) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return timestamp.replace(tzinfo=UTC) if timestamp.isoformat(" ") == text else None


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def auc(positives: Iterable[float], negatives: Iterable[float]) -> float:
    """Return the ROC AUC: the probability that a positive outscores a negative, counting ties as 0.5."""
    positives = list(positives)
    negatives = np.sort(list(negatives))
    doubled_wins = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return float(doubled_wins.mean() / 2 / len(negatives))
