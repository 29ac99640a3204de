"""Tests for span deduplication against a brute-force search of sentence spans and word windows."""

import random

import pytest

from kithnet.llm.repeated_spans import SentenceSpans, SpanRule, remove_repeated_spans
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_same_rows, make_dataframe

pytestmark = pytest.mark.concurrent


def in_repeated_windows(
    words: list[str], rule: SpanRule, seen_windows: set[tuple]
) -> set[int]:
    duplicate_positions = set()
    for start in range(len(words) - rule.passage_words + 1):
        window = tuple(words[start : start + rule.passage_words])
        duplicate_positions |= (
            set(range(start, start + len(window))) if window in seen_windows else set()
        )
        seen_windows.add(window)
    return duplicate_positions


def deduplicate_spans(corpus: list[list[str]], rule: SpanRule) -> list[list[str]]:
    seen_spans = set()
    seen_windows = set()
    deduplicated = []
    for sentences in corpus:
        duplicate_sentence_ids = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(sentences[start:end])
                n_words = len(" ".join(span).split())
                if n_words >= rule.enough_words or (
                    len(span) >= rule.sentences and n_words >= rule.min_words
                ):
                    duplicate_sentence_ids |= (
                        set(range(start, end)) if span in seen_spans else set()
                    )
                    seen_spans.add(span)
        indexed_words = [
            (sentence_id, word)
            for sentence_id, sentence in enumerate(sentences)
            for word in sentence.split()
        ]
        duplicate_positions = in_repeated_windows(
            [word for _, word in indexed_words], rule, seen_windows
        )
        retained_words = {}
        for position, (sentence_id, word) in enumerate(indexed_words):
            if (
                sentence_id not in duplicate_sentence_ids
                and position not in duplicate_positions
            ):
                retained_words.setdefault(sentence_id, []).append(word)
        deduplicated.append([*map(" ".join, retained_words.values())])
    return deduplicated


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 1, 100)])
def test_matches_brute_force_span_search(session, rule):
    rng = random.Random(1)
    sentence_pool = [
        texts.sentences(1, n, rng.choice([1, 2, 5, 9, 14, 40]))[0] for n in range(150)
    ]
    corpus = []
    for n in range(90):
        spans = [
            sentence_pool[start : start + rng.randint(1, 7)]
            for start in rng.sample(range(150), 2)
        ]
        corpus.append(
            [
                *spans[0],
                *texts.sentences(2, 1_000 + n),
                *spans[1],
                *sentence_pool[:6] * (n % 3),
            ]
        )
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(session, map(" ".join, corpus)), rule)
    )
    for doc_id, (original, deduplicated) in enumerate(
        zip(corpus, deduplicate_spans(corpus, rule))
    ):
        n_removed_words = len(" ".join(original).split()) - len(
            " ".join(deduplicated).split()
        )
        counts = len(original), len(original) - len(deduplicated), n_removed_words
        assert list(actual[doc_id].values()) == [
            doc_id,
            " ".join(deduplicated),
            *counts,
        ]


def test_detects_duplicate_passage_mid_sentence_with_different_whitespace(spark):
    passage = texts.sentences(6, 1)
    reformatted_text = (
        "It starts so: " + "\n".join(passage).replace(" ", "  ") + " The end."
    )
    corpus = [" ".join(passage), reformatted_text, " ".join(passage)]
    actual = collect_by_doc_id(remove_repeated_spans(documents(spark, corpus)))
    expected = [corpus[0], "It starts so: The end.", ""]
    assert [actual[n]["text"] for n in range(3)] == expected


def test_removes_entire_long_duplicate_passage_regardless_of_sentence_count(session):
    corpus, expected = [], []
    for length in range(50, 61):
        for period_positions in ([], [25], [15, 35], [16, 22, 28, 34]):
            seed = 10 * len(corpus)
            passage = [
                word + "." * (i in period_positions)
                for i, word in enumerate(texts.words(length, seed))
            ]
            for is_duplicate in (False, True):
                prefix = f"Before {len(corpus)}"
                suffix = f"{len(corpus)} after."
                corpus.append(" ".join([prefix, *passage, suffix]))
                deduplicated_row = [
                    f"{prefix} {suffix}",
                    len(period_positions) + 1,
                    len(period_positions[1:]),
                    length,
                ]
                expected.append(
                    deduplicated_row
                    if is_duplicate and length > 50
                    else [corpus[-1], len(period_positions) + 1, 0, 0]
                )
    actual = collect_by_doc_id(remove_repeated_spans(documents(session, corpus)))
    assert [list(actual[n].values())[1:] for n in range(len(corpus))] == expected


def test_unpunctuated_texts_match_brute_force_window_search(spark):
    rng = random.Random(3)
    word_pool = texts.words(6_000, 1)
    starts = [rng.choices(range(5_900), k=2) for _ in range(60)]
    corpus = [
        [
            word
            for start in (a, b, a)
            for word in word_pool[start : start + rng.randint(20, 90)]
        ]
        for a, b in starts
    ]
    # Synthetic spam that repeats a single word.
    corpus += [["spam"] * 51, ["buy", *["spam"] * 200, "now"], ["eggs"] * 80]
    actual = collect_by_doc_id(
        remove_repeated_spans(documents(spark, map(" ".join, corpus)))
    )
    seen_windows = set()
    for doc_id, words in enumerate(corpus):
        duplicate_positions = in_repeated_windows(words, SpanRule(), seen_windows)
        assert actual[doc_id]["text"] == " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )


def test_edge_case_short_and_unique_texts_are_unchanged(spark):
    corpus = [*EDGE_CASE_TEXTS, "Yes. No. Maybe. So."] * 2 + [
        texts.generate_prose(9_000, 1),
        "." * 50_000 + "x",
    ]
    assert_same_rows(
        remove_repeated_spans(documents(spark, corpus), counts=False), enumerate(corpus)
    )


def test_sentence_splitting_is_lossless_for_non_blank_text():
    rng = random.Random(2)
    for _ in range(3_000):
        text = "".join(rng.choices('ab .!?\n"。)\t', k=rng.randint(1, 14)))
        assert "".join(SentenceSpans(text, SpanRule()).sentences) == (
            text if text.strip() else ""
        )
    assert SentenceSpans('Pi is 3.14. "So?" Yes\nno', SpanRule()).sentences == [
        "Pi is 3.14. ",
        '"So?" ',
        "Yes\n",
        "no",
    ]


def test_rows_with_same_id_count_as_one_document_and_null_ids_sort_last(spark):
    text = texts.generate_prose(5, 1)
    docs = make_dataframe(
        spark,
        "doc_id long, text string, n_chars long",
        [(None, text, 0), (7, text, 0), (7, text, 0)],
    )
    assert_same_rows(
        remove_repeated_spans(docs, counts=False),
        [(None, "", 0), *[(7, text, len(text))] * 2],
    )
