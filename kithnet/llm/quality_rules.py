"""Rule-based quality filtering: remove non-prose lines, then reject documents that lose too much text.

The approach follows Raffel et al. (2020) and Penedo et al. (2023). Each document is evaluated independently, so
the job is a single scan with no shuffle, regardless of data skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from kithnet.llm.batches import Lines, Words, to_struct_array, make_text_udf, to_numpy
from kithnet.llm.corpus import unique_column_name, with_struct_fields, with_text

# Patterns are in RE2 syntax.
SYMBOL = r"[#*$%&|<>]"
SENTENCE_MARK = r"""[.!?…:;]["'”’»)\]]*(\s|$)|[。！？؟।]"""
MENU_SEPARATOR = r"\s[|>»›·•/](\s|$)"
NAVIGATION = (
    r"(?i)^\W*(home|menu|search|next|previous|(log|sign) ?(in|out|up)|skip to (main )?content|back to top"
    r"|(read|show|load) more|share (this|on \w+)|\d+ (likes?|comments?|shares?|views?))\W*$"
)
BOILERPLATE = (
    r"(?i)all rights reserved|privacy policy|cookie policy|terms of (use|service)|(uses?|use of|accept( all)?) cookies"
    r"|enable javascript|javascript (is|must be) (disabled|enabled|required)|subscribe to our newsletter|lorem ipsum"
    r"|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados"
)

COLUMNS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "base_failed": "boolean",
    "kept": "boolean",
    "n_punctuation_lines": "long",
    "n_navigation_lines": "long",
    "n_boilerplate_lines": "long",
    "lost_share": "double",
    "cleaned_text": "string",
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and patterns for line-level and document-level quality checks.

    A line fails the punctuation rule if it has no sentence or clause terminator, or if it has at least
    `min_noise_marks` symbols or double exclamation marks and more than `max_noise_per_word` of them per word. It fails
    the navigation rule if it is a button label or a menu (two or more separators, at least one per
    `max_menu_item_words` words). It fails the boilerplate rule if it contains a boilerplate phrase and has at most
    `max_notice_words` words, or duplicates an earlier line of at least `min_repeated_line_words` words.

    A document is rejected if it has fewer than `min_words` words, if more than `max_repeat_percent` of them are in
    repeated trigrams, or if failing lines account for more than `max_lost_share` of its characters.
    """

    min_noise_marks: int = 2
    max_noise_per_word: float = 0.3
    max_menu_item_words: int = 5
    max_notice_words: int = 40
    min_repeated_line_words: int = 4
    navigation: str = NAVIGATION
    boilerplate: str = BOILERPLATE
    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4

    def failing_lines(
        self, lines: pa.Array, is_dup: np.ndarray
    ) -> dict[str, np.ndarray]:
        def matches(pattern: str) -> np.ndarray:
            return to_numpy(pc.match_substring_regex(lines, pattern))

        def count_matches(pattern: str) -> np.ndarray:
            return pc.count_substring_regex(lines, pattern).to_numpy()

        n_words = pc.list_value_length(
            pc.ascii_split_whitespace(pc.ascii_trim_whitespace(lines))
        ).to_numpy()
        n_noise_marks = count_matches(f"{SYMBOL}|!!")
        n_separators = count_matches(MENU_SEPARATOR)
        is_noisy = (n_noise_marks >= self.min_noise_marks) & (
            n_noise_marks > self.max_noise_per_word * n_words
        )
        is_menu = (n_separators >= 2) & (
            n_separators * self.max_menu_item_words >= n_words - n_separators
        )
        is_notice = matches(self.boilerplate) & (n_words <= self.max_notice_words)
        return {
            "punctuation": is_noisy | ~matches(SENTENCE_MARK),
            "navigation": is_menu | matches(self.navigation),
            "boilerplate": is_notice
            | (is_dup & (n_words >= self.min_repeated_line_words)),
        }

    def judge(self, texts: pa.Array) -> pa.StructArray:
        words, lines = Words(texts), Lines(texts)
        is_dup = lines.repeats()
        n_repeat_words = words.in_repeated_windows(3)
        failures = {
            rule: failed & lines.has_word
            for rule, failed in self.failing_lines(lines.lines, is_dup).items()
        }
        is_removed = np.any(list(failures.values()), axis=0)
        line_lengths = pc.utf8_length(lines.lines).to_numpy() * lines.has_word
        removed_fraction = lines.total(line_lengths * is_removed) / np.maximum(
            lines.total(line_lengths), 1
        )
        base_failed = (words.counts < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * words.counts
        )
        return to_struct_array(
            n_words=words.counts,
            word_chars=words.total(pc.utf8_length(words.distinct)),
            n_symbols=pc.count_substring_regex(texts, SYMBOL).cast(pa.int64()),
            n_dup_lines=lines.total(is_dup),
            n_repeat_words=n_repeat_words,
            base_failed=base_failed,
            kept=~base_failed & (removed_fraction <= self.max_lost_share),
            **{
                f"n_{rule}_lines": lines.total(failed)
                for rule, failed in failures.items()
            },
            lost_share=removed_fraction,
            cleaned_text=lines.joined(~is_removed),
        )


def _evaluate_rules(rules: QualityRules) -> Column:
    return make_text_udf(
        rules.judge, ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    )(col("text"))


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add `cleaned_text`, the `kept` flag and the underlying quality metrics to each row (see `COLUMNS`).

    Metrics describe the original text. Words are split on ASCII whitespace; `word_chars` counts their code points,
    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts words in trigrams
    that occur more than once. A line that fails several rules is counted under each. Blank lines are always preserved.

    Null or empty text has no words, so it is rejected with an empty `cleaned_text`. Long texts are not truncated.
    Duplicate rows get the same result, and empty input produces empty output. Other columns pass through, including
    nulls, unless an added column has the same name.
    """
    return with_struct_fields(docs, _evaluate_rules(rules), list(COLUMNS))


def clean_and_filter(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_quality_rules`, with only the input columns and the cleaned text as `text`."""
    result_col = unique_column_name(docs, "verdict")
    passed_docs = docs.withColumn(result_col, _evaluate_rules(rules)).filter(
        col(result_col)["kept"]
    )
    return with_text(passed_docs, col(result_col)["cleaned_text"]).drop(result_col)
