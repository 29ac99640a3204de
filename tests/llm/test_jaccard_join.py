"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from kithnet.llm.jaccard_join import JaccardJoin, near_duplicate_groups
from kithnet.llm.parity_sketch import ParityScheme
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

pytestmark = pytest.mark.concurrent


def shingles(text: str | None, width: int) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[pos : pos + width])
        for pos in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def brute_force_similar_pairs(sets: list[frozenset], threshold: float) -> list[tuple]:
    pairs = (
        (a, b, sets[a], sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and sets[b]
    )
    similarities = ((a, b, Fraction(len(x & y), len(x | y))) for a, b, x, y in pairs)
    return [
        (a, b, float(similarity))
        for a, b, similarity in similarities
        if similarity >= Fraction(str(threshold))
    ]


def expected_clusters(
    corpus: list[str | None], width: int, threshold: float
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in corpus]
    labels, set_counts = list(range(len(shingle_sets))), Counter(shingle_sets)
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold):
        min_label, max_label = sorted((labels[a], labels[b]))
        labels = [min_label if label == max_label else label for label in labels]
    return [
        (
            n,
            len(shingle_set),
            labels[n],
            set_counts[shingle_set] - 1 if shingle_set else 0,
        )
        for n, shingle_set in enumerate(shingle_sets)
    ]


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = texts.words(
            rng.randint(0, 2), rng.getrandbits(32)
        )
    return words


def build_edge_case_corpus() -> list[str | None]:
    """Build near-duplicates around both thresholds and across size bands, a transitive chain, and shared boilerplate."""
    rng, corpus = random.Random(5), []
    for length in (6, 12, 20, 34, 66, 130, 260, 1_030):
        original = texts.words(length, length)
        corpus += [
            apply_random_edits(original, rng.randint(0, length // 35 + 1), rng)
            for _ in range(14)
        ]
        corpus += [
            original[: length * percent // 100] for percent in (72, 80, 82, 90, 91, 100)
        ]
    chain_words = texts.words(400, 7)
    corpus += [chain_words[start : start + 100] for start in range(0, 300, 5)]
    corpus += [
        texts.words(60, 8) + texts.words(rng.randint(1, 40), 100 + n) for n in range(40)
    ]
    corpus = [
        *map(" ".join, corpus),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\n\tWords ",
        " ".join(chain_words[:100]).upper(),
    ]
    return rng.sample(corpus, len(corpus))


@pytest.mark.parametrize(
    ("session", "width", "threshold"),
    [("spark", 3, 0.9), ("crowded", 5, 0.8), ("spark", 1, 0.4)],
    indirect=["session"],
)
def test_components_and_links_match_brute_force(session, width, threshold):
    corpus = build_edge_case_corpus()
    join = JaccardJoin(documents(session, corpus), width, threshold)
    actual_df = join.components().select(
        "doc_id", "n_shingles", "component_id", "n_copies"
    )
    assert_same_rows(actual_df, expected_clusters(corpus, width, threshold))
    shingle_sets = [shingles(text, width) for text in corpus]
    deduplicated_sets = [
        shingle_set if shingle_sets.index(shingle_set) == n else frozenset()
        for n, shingle_set in enumerate(shingle_sets)
    ]
    assert_same_rows(
        join.links(), brute_force_similar_pairs(deduplicated_sets, threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = texts.words(102, 1)
    corpus = [" ".join(words), " ".join(words[:92]), " ".join(words[11:])]
    actual_df = near_duplicate_groups(documents(spark, corpus), 3, 0.9)
    assert_same_rows(actual_df, [(0, 100, 0, 0), (1, 90, 0, 0), (2, 89, 2, 0)])


def test_long_documents_are_compared_without_truncation(spark):
    head = texts.words(60_000, 1)
    tail = texts.words(30_000, 2)
    corpus = [
        " ".join(head + tail),
        " ".join(head + texts.words(30_000, 3)),
        " ".join(head[3_000:] + tail),
    ]
    actual_df = near_duplicate_groups(documents(spark, corpus))
    assert_same_rows(
        actual_df.select("doc_id", "component_id"), [(0, 0), (1, 1), (2, 0)]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9])
def test_worst_case_matches_share_more_keys_than_can_be_pruned(threshold):
    scheme = ParityScheme.of(1, threshold)
    rng = np.random.default_rng(1)
    for small_size in [*range(1, 140), 255, 256, 1_000]:
        for large_size in {
            small_size,
            (small_size + scheme.largest_partner(small_size)) // 2,
            scheme.largest_partner(small_size),
        }:
            overlap = -(
                -(
                    small_size
                    + large_size
                    - scheme.max_difference(small_size, large_size)
                )
                // 2
            )
            hashes = rng.integers(
                0, 1 << 64, small_size + large_size - overlap, np.uint64
            )
            bits_a, keys_a = scheme.sketch(hashes[:small_size], small_size.bit_length())
            bits_b, keys_b = scheme.sketch(
                hashes[-large_size:], small_size.bit_length()
            )
            assert (
                np.bitwise_count(bits_a ^ bits_b).sum()
                <= small_size + large_size - 2 * overlap
            )
            assert len(np.intersect1d(keys_a, keys_b)) > scheme.spare_keys(
                scheme.smallest_partner(large_size)
            )
