"""Tests for line-level quality rules and the counts used to filter documents."""

import re
from collections import Counter

import pytest

from kithnet.llm import queries
from kithnet.llm.quality_rules import apply_quality_rules
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_same_rows

pytestmark = pytest.mark.concurrent

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0d]+")


def compute_base_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_counts_match_python_reference(spark):
    half_repeated = " ".join(texts.words(25, 1) * 2 + texts.words(50, 2))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        half_repeated,
        half_repeated.rpartition(" ")[0],
        texts.generate_prose(30_000, 3),
    ]
    corpus += [" ".join(texts.words(count, 4)) for count in (49, 50)]
    corpus += [doc["text"] for doc in texts.read_sample_rows("documents")]
    actual_df = apply_quality_rules(documents(spark, corpus)).select(*BASE_COLUMNS)
    assert_same_rows(
        actual_df,
        [(doc_id, *compute_base_counts(text)) for doc_id, text in enumerate(corpus)],
    )


@pytest.mark.parametrize(
    ("rule", "line"),
    [
        ("punctuation", "a caption without an end"),
        ("punctuation", "BUY!! NOW!! CHEAP!!"),
        ("punctuation", "win$$$ big### today.***"),
        ("navigation", "News | Sport | Weather | About us."),
        ("navigation", "Read more..."),
        ("boilerplate", "This site uses cookies."),
        ("boilerplate", texts.generate_prose(3, 1)),
    ],
)
def test_removes_only_failing_line(spark, rule, line):
    prefix = texts.generate_prose(6, 1)
    suffix = "\n" + texts.generate_prose(6, 2) + " 5% of it costs $3 & more"
    actual = collect_by_doc_id(
        apply_quality_rules(documents(spark, [f"{prefix}\n{line}\n{suffix}"]))
    )[0]
    assert (actual["cleaned_text"], actual[f"n_{rule}_lines"], actual["kept"]) == (
        f"{prefix}\n{suffix}",
        1,
        True,
    )


def test_rejects_documents_that_lose_too_much_text_or_fail_base_rules(spark):
    menu = " | ".join(texts.words(80, 1))
    actual = collect_by_doc_id(
        apply_quality_rules(
            documents(
                spark,
                [
                    f"{texts.generate_prose(6, 2)}\n{menu}",
                    texts.generate_prose(4, 3),
                    None,
                ],
            )
        )
    )
    assert [actual[n]["base_failed"] for n in range(3)] == [False, True, True]
    assert not any(row["kept"] for row in actual.values())
    assert actual[2]["cleaned_text"] == ""


def test_filter_decisions_agree_with_labels(spark):
    actual = collect_by_doc_id(
        queries.quality_verdicts(spark, texts.get_sample_dir("sf0.1"))
    )
    labeled_rows = [
        (row["quality"], actual[row["doc_id"]])
        for row in texts.read_sample_rows("labels", "sf0.1")
    ]
    confusion_matrix = Counter(
        (label, row["kept"]) for label, row in labeled_rows if not row["base_failed"]
    )
    assert (
        confusion_matrix[1, True] > 200 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )
