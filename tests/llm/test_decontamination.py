"""Test the positional index and contamination report against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from kithnet.llm.decontamination import contamination_in_index, find_contamination
from kithnet.llm.phrase_index import PositionalIndex
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, make_dataframe

pytestmark = pytest.mark.concurrent

ITEMS_SCHEMA = "item_id long, text string"


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
    )


def expected_report(text: str | None, items: list[tuple]) -> tuple:
    words = terms(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_terms in (
        (item_id, terms(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_terms), 13)
        ngrams = {
            tuple(item_terms[pos : pos + ngram_size])
            for pos in range(len(item_terms) - ngram_size + 1)
            if ngram_size
        }
        for pos in range(len(words)):
            if tuple(words[pos : pos + ngram_size]) in ngrams:
                matched_positions |= set(range(pos, pos + ngram_size))
                matched_item_ids |= {str(item_id)} - {"None"}
    return (
        len(words),
        len(matched_positions),
        sorted(matched_item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def test_contamination_report_matches_brute_force(session):
    long_item = texts.words(30, 1)
    items = [
        (2, " ".join(long_item)),
        (2, " ".join(long_item)),
        (10, " ".join(long_item[10:25])),
        (3, "Two, words!"),
        (4, "a " * 14),
    ]
    items += [
        (None, "École"),
        (5, None),
        (6, "?!"),
        (7, "x"),
        (8, " ".join(long_item[:12]) + " unseen"),
    ]
    corpus = [*EDGE_CASE_TEXTS, "a " * 40, ", ".join(long_item).upper()]
    corpus += [
        " ".join(long_item[:12]),
        " ".join(long_item[:12] + ["so"] + long_item[12:]),
    ]
    corpus += [
        " ".join(texts.words(padding, 2) + long_item[:13])
        for padding in (247, 248, 20_000)
    ]
    corpus += [
        " ".join(long_item[5:20] + texts.words(n, n) + long_item[5:20])
        for n in range(40)
    ]
    actual_df = find_contamination(
        documents(session, corpus), make_dataframe(session, ITEMS_SCHEMA, items)
    )
    assert_same_rows(
        actual_df,
        [(doc_id, *expected_report(text, items)) for doc_id, text in enumerate(corpus)],
    )


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = random.Random(slop)
    corpus = [
        rng.choices("abcdefgh", range(1, 9), k=rng.randint(0, 60)) for _ in range(30)
    ]
    phrases = [
        rng.choices("abcdefghi", range(1, 10), k=rng.randint(1, 5)) for _ in range(40)
    ]
    term_counts = Counter(word for words in corpus for word in words)
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        anchor = min(range(len(phrase)), key=lambda offset: term_counts[phrase[offset]])
        for doc_id, words in enumerate(corpus):
            for start in range(-anchor, len(words)):
                positions = []
                for offset, term in enumerate(phrase):
                    tolerance, expected_pos = slop * (offset != anchor), start + offset
                    positions.append(
                        [
                            pos
                            for pos, word in enumerate(words)
                            if word == term and abs(pos - expected_pos) <= tolerance
                        ]
                    )
                if all(positions):
                    expected.append(
                        (
                            phrase_id,
                            doc_id,
                            min(map(min, positions)),
                            max(map(max, positions)),
                        )
                    )
    index = PositionalIndex.build(
        documents(spark, map(" ".join, corpus)), str(tmp_path)
    )
    phrases_df = make_dataframe(
        spark, "phrase_id long, terms array<string>", enumerate(phrases)
    )
    assert_same_rows(index.find(phrases_df, slop), expected)


def test_saved_index_is_reusable_for_new_benchmarks(spark, tmp_path):
    item = texts.words(13, 1)
    PositionalIndex.build(
        documents(spark, [" ".join([*item[:6], "um", *item[6:]])]), str(tmp_path)
    )
    index = PositionalIndex.load(spark, str(tmp_path))
    benchmark_df = make_dataframe(spark, ITEMS_SCHEMA, [(1, " ".join(item))])
    assert_same_rows(
        contamination_in_index(benchmark_df, index), [(0, 14, 0, [], False)]
    )
    assert_same_rows(
        contamination_in_index(benchmark_df, index, slop=1), [(0, 14, 14, ["1"], True)]
    )
    assert_same_rows(
        contamination_in_index(benchmark_df.limit(0), index), [(0, 14, 0, [], False)]
    )
