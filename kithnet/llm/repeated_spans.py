"""Deduplicate passages across a corpus using sliding spans of sentences (Raffel et al., 2020).

Sliding word windows detect long duplicate passages regardless of sentence boundaries.
"""

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_set, count, explode

from kithnet.llm.batches import lists, to_struct_array, mix_hashes, make_text_udf
from kithnet.llm.corpus import (
    document_key,
    unique_column_name,
    with_struct_fields,
    with_text,
)
from kithnet.operators.skew import HotKeys
from kithnet.sources.scratch import Saved, leaves_only_its_result, materialize

# A sentence ends at a line break, a CJK terminator, or a terminator before whitespace. It includes trailing whitespace.
SENTENCE = re.compile(
    r"""(?=.) \s*+ (?: [^.!?…。！？\n]++ | [.!?…]++ ["'”’»)\]]*+ (?=\S) )*+ [.!?…。！？]*+ ["'”’»)\]]*+ \s*+""",
    re.VERBOSE | re.DOTALL,
)
WORD = re.compile(r"\s*+\S++\s*+")

COLUMNS = {
    "text": "string",
    "n_sentences": "long",
    "n_removed_sentences": "long",
    "n_removed_words": "long",
}

# Odd base for the polynomial rolling hash, which derives any span's hash from the difference of two prefix sums.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_OUTPUT_BATCH_SIZE = 500


@dataclass(frozen=True)
class SpanRule:
    """Size thresholds for spans: a span has at least `sentences` consecutive sentences and `min_words` words.

    The word minimum prevents short, common sentences from matching by chance. Fewer sentences qualify if they total
    `enough_words` words, so passages of one or two very long sentences are also detected. Every window of
    `passage_words` consecutive words is compared as well, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 25
    enough_words: int = 35
    passage_words: int = 51

    def __post_init__(self) -> None:
        if (
            min(self.sentences, self.min_words, self.enough_words, self.passage_words)
            < 1
        ):
            raise ValueError("a span needs at least one sentence and one word")


def _make_rolling_hasher(
    parts: list[bytes],
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that hashes slices of `parts`, given their start and end indices."""
    n_parts = len(parts)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), np.uint64, n_parts)
    prefix_sums = np.append(
        np.uint64(0), (hashes * np.full(n_parts, _BASE, np.uint64).cumprod()).cumsum()
    )
    inv_powers = np.full(n_parts, _INVERSE, np.uint64).cumprod()
    return lambda starts, ends: mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inv_powers[starts]
    ).view(np.int64)


class WordWindows:
    """The `hashes` of all sliding windows of `width` words in one text, in order."""

    def __init__(self, words: list[bytes], width: int):
        self._count = len(words)
        self._width = width
        self._hash_runs = _make_rolling_hasher(words)
        self.hashes = self._runs(width)

    def anchors(self) -> np.ndarray:
        """Return each window's anchor: the minimum hash of its half-width n-grams (winnowing, Schleimer et al., 2003).

        Identical windows share an anchor, as do most adjacent windows, so a text has few distinct anchors.
        """
        half_width = (self._width + 1) // 2
        min_hashes = self._runs(half_width)
        n_covered = 1
        n_ngrams = self._width - half_width + 1
        while step := min(n_covered, n_ngrams - n_covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            n_covered = n_covered + step
        return min_hashes

    def covered(self, duplicate_hashes: np.ndarray | None) -> np.ndarray:
        """Return a mask of the words in windows that match `duplicate_hashes` or occur earlier in this text."""
        is_duplicate = np.ones(len(self.hashes), bool)
        is_duplicate[np.unique(self.hashes, return_index=True)[1]] = False
        if duplicate_hashes is not None:
            is_duplicate |= np.isin(self.hashes, duplicate_hashes)
        starts = np.flatnonzero(is_duplicate)
        deltas = np.zeros(self._count + 1, np.int64)
        deltas[starts] += 1
        deltas[starts + self._width] -= 1
        return deltas[:-1].cumsum() > 0

    def _runs(self, width: int) -> np.ndarray:
        starts = np.arange(self._count - width + 1)
        return self._hash_runs(starts, starts + width)


class SentenceSpans:
    """A text's `sentences`, their word counts, its `windows`, and the shortest span starting or ending at each sentence.

    These spans cover all longer ones. `starts` and `ends` are sentence offsets, and `hashes` use normalized whitespace.
    """

    def __init__(self, text: str, rule: SpanRule):
        self.sentences: list[str] = SENTENCE.findall(text) if not text.isspace() else []
        normalized = [
            " ".join(sentence.split()).encode() for sentence in self.sentences
        ]
        self.words = np.array(
            [sentence.count(b" ") + 1 for sentence in normalized], np.int64
        )
        n_sentences = len(normalized)
        bounds = np.arange(n_sentences + 1)
        word_offsets = np.concatenate([[0], self.words.cumsum()])

        ends = np.maximum(
            bounds + rule.sentences,
            word_offsets.searchsorted(word_offsets + rule.min_words),
        )
        ends = np.minimum(
            ends, word_offsets.searchsorted(word_offsets + rule.enough_words)
        )
        starts = ends.searchsorted(bounds, "right") - 1
        forward = ends <= n_sentences
        backward = (starts >= 0) & (ends[starts] != bounds)
        starts = np.append(bounds[forward], starts[backward])
        ends = np.append(ends[forward], bounds[backward])

        self.starts, self.ends = starts, ends
        self.hashes = _make_rolling_hasher(normalized)(starts, ends)
        self.windows = WordWindows(b" ".join(normalized).split(), rule.passage_words)

    def covered(self, duplicate_hashes: np.ndarray | None) -> np.ndarray:
        """Return a mask of the sentences in spans that match `duplicate_hashes` or occur earlier in this text."""
        seen = set() if duplicate_hashes is None else set(duplicate_hashes.tolist())
        is_duplicate = np.zeros(len(self.sentences), bool)
        for start, end, span_hash in sorted(
            zip(self.starts.tolist(), self.ends.tolist(), self.hashes.tolist())
        ):
            if span_hash in seen:
                is_duplicate[start:end] = True
            seen.add(span_hash)
        return is_duplicate

    def without(self, drop_mask: np.ndarray) -> tuple[str, int]:
        """Return the text without the words marked in `drop_mask`, and the number of fully removed sentences."""
        offsets = self.words.cumsum() - self.words
        parts = list(self.sentences)
        n_removed = np.add.reduceat(drop_mask, offsets)
        for i in np.flatnonzero((n_removed > 0) & (n_removed < self.words)):
            parts[i] = "".join(
                compress(
                    WORD.findall(parts[i]),
                    ~drop_mask[offsets[i] : offsets[i] + self.words[i]],
                )
            )
        text = "".join(compress(parts, n_removed < self.words))
        return text.rstrip() if drop_mask[-1] else text, int(
            (n_removed == self.words).sum()
        )


def _distinct_hashes(hashes: list[np.ndarray]) -> pa.ListArray:
    unique_hashes = [pa.array(values).unique() for values in hashes]
    return lists(pa.concat_arrays(unique_hashes), np.array([*map(len, unique_hashes)]))


def _make_text_hashes_udf(
    batch_fn: Callable[[Iterator[tuple]], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Build a UDF that passes batches of (text, hashes) rows to `batch_fn`. Nulls become None."""

    def apply(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hashes in batches:
            for start in range(0, len(texts), _OUTPUT_BATCH_SIZE):
                rows = zip(
                    texts.slice(start, _OUTPUT_BATCH_SIZE),
                    hashes.slice(start, _OUTPUT_BATCH_SIZE),
                )
                yield batch_fn(
                    (text.as_py(), arr.values.to_numpy() if arr.is_valid else None)
                    for text, arr in rows
                )

    return arrow_udf(apply, return_type).asNondeterministic()


def _spans_and_anchors(text: Column, rule: SpanRule) -> Column:
    def hash_texts(texts: pa.Array) -> pa.Array:
        parsed_docs = (SentenceSpans(text, rule) for text in texts.to_pylist())
        spans, anchors = map(
            list, zip(*((doc.hashes, doc.windows.anchors()) for doc in parsed_docs))
        )
        return to_struct_array(
            spans=_distinct_hashes(spans), anchors=_distinct_hashes(anchors)
        )

    return make_text_udf(hash_texts, "spans array<long>, anchors array<long>")(text)


def _anchored_windows(text: Column, anchors: Column, rule: SpanRule) -> Column:
    def hash_windows(text: str | None, anchors: np.ndarray) -> np.ndarray:
        windows = SentenceSpans(text or "", rule).windows
        return windows.hashes[np.isin(windows.anchors(), anchors)]

    hash_udf = _make_text_hashes_udf(
        lambda rows: _distinct_hashes([hash_windows(*row) for row in rows]),
        "array<long>",
    )
    return hash_udf(text, anchors)


def _remove_spans(text: Column, spans: Column, rule: SpanRule) -> Column:
    arrow_type = pa.struct(
        {
            name: pa.string() if dtype == "string" else pa.int64()
            for name, dtype in COLUMNS.items()
        }
    )

    def rewrite(text: str | None, duplicate_hashes: np.ndarray | None) -> tuple:
        doc = SentenceSpans(text or "", rule)
        drop_mask = doc.covered(duplicate_hashes).repeat(
            doc.words
        ) | doc.windows.covered(duplicate_hashes)
        text, n_removed_sentences = (
            doc.without(drop_mask) if drop_mask.any() else (text, 0)
        )
        return text, len(doc.sentences), n_removed_sentences, int(drop_mask.sum())

    schema = ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    return _make_text_hashes_udf(
        lambda rows: pa.array([rewrite(*row) for row in rows], arrow_type), schema
    )(text, spans)


def _find_duplicate_hashes(hashed: DataFrame, column: str) -> DataFrame:
    """Return `doc_id`, `hash` and `first_id` (the lowest matching ID) for each hash in `column` shared by several rows."""
    hashes = hashed.select("doc_id", explode(column).alias("hash"))
    hash_counts = hashes.groupBy("hash").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders")
    )
    duplicates = Saved(hash_counts.filter("holders > 1"), most=F.max("holders"))
    hot_keys = HotKeys.among(duplicates.rows, "hash", "holders", duplicates["most"])
    return hot_keys.join(hashes, duplicates.rows.drop("holders"), "hash")


@leaves_only_its_result
def _spans_seen_earlier(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return each `doc_id` with `spans`, its span and window hashes that also occur in a document with a lower ID.

    There is nearly one window per word, so only windows with a shared anchor are shuffled; no others can match.
    """
    texts = docs.select(document_key().alias("doc_id"), "text")
    hashed = materialize(
        with_struct_fields(
            texts, _spans_and_anchors(col("text"), rule), ["spans", "anchors"]
        ).drop("text")
    )
    anchors = (
        _find_duplicate_hashes(hashed, "anchors")
        .groupBy("doc_id")
        .agg(collect_set("hash").alias("anchors"))
    )
    candidates = _anchored_windows(col("text"), col("anchors"), rule).alias("windows")
    windows = materialize(
        texts.join(materialize(anchors), "doc_id").select("doc_id", candidates)
    )
    duplicates = (
        _find_duplicate_hashes(hashed, "spans")
        .unionByName(_find_duplicate_hashes(windows, "windows"))
        .filter("doc_id > first_id")
    )
    return duplicates.groupBy("doc_id").agg(collect_set("hash").alias("spans"))


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), counts: bool = True
) -> DataFrame:
    """Remove from each `text` all sentence spans and word windows that occur earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by position in the document. Every row is returned, and `n_chars` is
    updated if present. `counts` adds `n_sentences`, `n_removed_sentences` and `n_removed_words`. A sentence counts as
    removed only if all its words are removed.

    The remaining text is unchanged, and a fully removed text becomes empty. Only 64-bit hashes are compared, giving a
    collision rate of one span in ten million for a corpus of four trillion spans. Counts are partially aggregated
    before the shuffle, and hot keys (spans shared by very many documents) are split across tasks.

    Text that is null, empty or too short for a span is unchanged; long texts are not truncated. Rows with the same
    `doc_id` are not deduplicated against each other, and rows with a null ID sort last, by `document_key`. Empty input
    produces empty output. Other columns pass through, unless an added column has the same name.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    joined = docs.join(
        _spans_seen_earlier(docs, rule).toDF(key_col, spans_col),
        document_key() == col(key_col),
        "left",
    )
    fields = list(COLUMNS) if counts else ["text"]
    deduplicated = with_struct_fields(
        joined, _remove_spans(col("text"), col(spans_col), rule), fields
    )
    return with_text(deduplicated.drop(key_col, spans_col), col("text"))
