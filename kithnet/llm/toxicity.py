"""Toxicity scoring with a convolutional classifier over hashed words, and per-language thresholds."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    size,
    when,
)

from kithnet.functions.hashing import SEED
from kithnet.llm.batches import Words, hash_strings, lists, make_text_udf
from kithnet.llm.convolution import ConvolutionalNet
from kithnet.llm.fitting import class_sizes, sample_per_class

# Prefix length used as a stem. Each word's embedding is summed with its stem's, which its inflected forms share.
STEM_LETTERS = 5

SCORE_STEPS = 200


@dataclass(frozen=True)
class Training:
    """Sampling limits and hyperparameters for the classifier.

    Training uses untruncated texts, capped at `texts_per_label` texts and `words_per_label` words per label. Words and
    stems are hashed to 32 bits, and every hash that occurs in at least `min_texts` of these texts gets an embedding.
    """

    texts_per_label: int = 8_000
    words_per_label: int = 4_000_000
    min_texts: int = 2
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 600
    batch: int = 32
    rate: float = 0.01


def _tokenize_and_hash(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercase alphanumeric words, and the word hash and stem hash of each distinct word."""
    words = Words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )
    stems = pc.utf8_slice_codeunits(words.distinct, 0, STEM_LETTERS)
    return words, np.column_stack(
        [hash_strings(words.distinct), hash_strings(stems) >> 32]
    ).astype(np.int32)


def _embedding_indices(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return each hash's 1-based index in the sorted vocabulary, or 0 if it is out of vocabulary."""
    indices = vocabulary.searchsorted(hashes, "right")
    return (indices * (np.append(0, vocabulary)[indices] == hashes)).astype(np.int32)


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    net: ConvolutionalNet

    def probabilities(self, texts: pa.Array) -> pa.Array:
        words, hashes = _tokenize_and_hash(texts)
        return pa.array(
            self.net.probabilities(
                _embedding_indices(self.vocabulary, hashes)[words.codes], words.counts
            )
        )

    @classmethod
    def train(
        cls, texts: list[np.ndarray], labels: np.ndarray, config: Training
    ) -> "ToxicityModel":
        """Train on texts represented as arrays of (word hash, stem hash) pairs."""
        rng = np.random.default_rng(SEED)
        vocabulary, log_odds = _word_log_odds(texts, labels, config)
        net = ConvolutionalNet.start(
            log_odds, config.dimensions, config.widths, config.filters_per_width, rng
        )
        if texts:
            encoded_texts = [_embedding_indices(vocabulary, text) for text in texts]
            net.train(
                encoded_texts, labels, config.steps, config.batch, config.rate, rng
            )
        return cls(vocabulary, net)


def _word_log_odds(
    texts: list[np.ndarray], labels: np.ndarray, config: Training
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and a conservative estimate of how much each word raises the log odds of label 1."""
    doc_hashes = [np.unique(text) for text in texts]
    encoded = pa.array(
        np.concatenate([np.zeros(0, np.int32), *doc_hashes])
    ).dictionary_encode()
    hashes = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()
    doc_freq = np.bincount(codes)
    toxic_freq = np.bincount(
        codes[np.repeat(labels == 1, [*map(len, doc_hashes)])], minlength=len(doc_freq)
    )
    vocab_indices = np.flatnonzero(doc_freq >= config.min_texts)
    vocab_indices = vocab_indices[hashes[vocab_indices].argsort()]
    doc_freq = doc_freq[vocab_indices]
    toxic_freq = toxic_freq[vocab_indices]
    # Lower bound of the Wilson score interval (z = 3) for the toxic fraction of the texts containing each word.
    toxic_rate = (
        toxic_freq
        + 4.5
        - 3 * np.sqrt(toxic_freq * (doc_freq - toxic_freq) / doc_freq + 2.25)
    ) / (doc_freq + 9)
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    toxic_rate = np.maximum(toxic_rate, base_rate)
    return hashes[vocab_indices], np.log(
        toxic_rate / (1 - toxic_rate) * (1 - base_rate) / base_rate
    )


def _training_sample(
    docs: DataFrame, labels: DataFrame, config: Training
) -> tuple[list[np.ndarray], np.ndarray]:
    def hash_words(texts: pa.Array) -> pa.Array:
        words, hashes = _tokenize_and_hash(texts)
        return lists(hashes.view(np.int64)[words.codes, 0], words.counts)

    class_counts = class_sizes(labels, "label")
    if not class_counts:
        return [], np.zeros(0, int)
    # The sample has at most 2 * `texts_per_label` IDs, so broadcast it to avoid shuffling the texts.
    sampled_labels = sample_per_class(
        labels, "label", class_counts, col("doc_id"), config.texts_per_label
    )
    sample = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    hashed = sample.select(
        "label",
        "place",
        make_text_udf(hash_words, "array<long>")(col("text")).alias("words"),
    )
    deduplicated = hashed.groupBy("label", "words").agg(F.min("place").alias("place"))
    cumulative_words = F.sum(size("words")).over(
        Window.partitionBy("label").orderBy("place")
    )
    eligible = deduplicated.filter(size("words") <= config.words_per_label).withColumn(
        "so_far", cumulative_words
    )
    table = eligible.filter(col("so_far") <= config.words_per_label).toArrow()
    table = table.sort_by([("label", "ascending"), ("place", "ascending")])
    return [
        words.view(np.int32).reshape(-1, 2) for words in table["words"].to_numpy()
    ], table["label"].to_numpy()


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit the model on documents whose `doc_id` has a `label` of 0 or 1, within the sampling limits of `config`.

    Duplicate texts count once. With no labelled texts, the model returns a constant score below 0.5.
    """
    valid_labels = labels.filter("label IN (0, 1)").select("doc_id", "label")
    return ToxicityModel.train(*_training_sample(docs, valid_labels, config), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, where 0.5 means both labels are equally likely. Requires no shuffle.

    Every window is evaluated, regardless of text length. Null or empty text scores the same as out-of-vocabulary text.
    Duplicate rows get the same score, and empty input produces empty output. Other columns pass through without being
    read; an existing `score` column is replaced.
    """
    return docs.withColumn(
        "score", make_text_udf(model.probabilities, "double")(col("text"))
    )


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for flagging a text, by language. `otherwise` is the fallback for unlisted or null languages."""

    by_language: dict[str, float]
    otherwise: float


def _best_threshold(toxic_counts: np.ndarray, total_counts: np.ndarray) -> float:
    """Return the threshold that maximizes F1 over a score histogram, choosing the middle candidate on ties."""
    true_positives = toxic_counts[::-1].cumsum()[::-1]
    predicted_positives = total_counts[::-1].cumsum()[::-1]
    f1 = 2 * true_positives / np.maximum(predicted_positives + toxic_counts.sum(), 1)
    best_bins = np.flatnonzero(f1 == f1.max())
    return float(best_bins[len(best_bins) // 2] / SCORE_STEPS)


def calibrate_thresholds(examples: DataFrame, min_per_label: int = 10) -> Thresholds:
    """Choose the threshold that maximizes F1 for each language, from rows with `lang`, `score` and a `label` of 0 or 1.

    A language with fewer than `min_per_label` rows of either label falls back to the global threshold.
    """
    valid_df = examples.filter("label IN (0, 1) AND score IS NOT NULL")
    languages = list(class_sizes(valid_df.filter("lang IS NOT NULL"), "lang"))
    histograms = {lang: np.zeros((2, SCORE_STEPS)) for lang in [*languages, None]}
    score_bin = least(floor(col("score") * SCORE_STEPS), lit(SCORE_STEPS - 1))
    for lang, bin_idx, *counts in (
        valid_df.groupBy("lang", score_bin).agg(F.sum("label"), count("*")).collect()
    ):
        histograms[lang][:, bin_idx] = counts
    by_language = {}
    for lang in languages:
        toxic_counts, total_counts = histograms[lang]
        if (
            min(toxic_counts.sum(), total_counts.sum() - toxic_counts.sum())
            >= min_per_label
        ):
            by_language[lang] = _best_threshold(toxic_counts, total_counts)
    return Thresholds(by_language, _best_threshold(*sum(histograms.values())))


def flag_toxic(scored: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Add or replace `threshold`, looked up by `lang`, and `flagged`, which is true when `score >= threshold`."""
    lang_cases = (
        when(col("lang") == lang, threshold)
        for lang, threshold in thresholds.by_language.items()
    )
    with_threshold = scored.withColumn(
        "threshold", coalesce(*lang_cases, lit(thresholds.otherwise))
    )
    return with_threshold.withColumn("flagged", col("score") >= col("threshold"))
