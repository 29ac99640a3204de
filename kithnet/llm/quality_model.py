"""A quality classifier: kernel ridge regression on document statistics, with calibrated scores.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, reducing the fit to normal equations
that are accumulated per partition. Training uses every labelled row and collects only a fixed-size matrix.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    stddev_pop,
)

from kithnet.functions.hashing import SEED, draw
from kithnet.llm.batches import Lines, Words, lists, make_text_udf, to_numpy
from kithnet.llm.fitting import Isotonic, aggregate_vector
from kithnet.sources.scratch import Saved, scratch_scope

# RE2 patterns. The fraction of words matching each pattern is one statistic.
WORD_PATTERNS = {
    "upper_case_words": r"^\PL*\p{Lu}\P{Ll}*$",
    "capitalized_words": r"^\p{Lu}",
    "words_without_letters": r"^\PL+$",
    "words_with_digits": r"\pN",
    "words_with_symbols": r"[\pS#*%&@]",
    "words_with_doubled_marks": r"\pP\pP",
    "sentence_ends": r"[.!?。]$",
}
STATISTICS = [
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "distinct_words",
    "stuttered_words",
    "words_in_repeated_windows",
    "repeated_lines",
    "short_words",
    *WORD_PATTERNS,
]

# Calibration needs out-of-fold scores, so the normal equations are accumulated separately for each fold.
FOLDS = 4
CALIBRATION_STEP = 1 / 1024

# Clip standardized statistics to this many standard deviations, so that outliers stay close to one another.
MAX_DEVIATIONS = 4.0
_BATCH_SIZE = 4_096


def statistics(texts: pa.Array) -> pa.ListArray:
    """Compute the `STATISTICS` of each text. All but the first three are fractions. Empty text yields all zeros."""
    words, lines = Words(texts), Lines(texts)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.total(lines.has_word), 1)
    lengths = pc.utf8_length(words.distinct)
    vocab_size = max(len(words.distinct), 1)
    word_keys = words.owners * vocab_size + words.codes
    columns = [
        np.log1p(words.counts),
        np.log1p(words.total(lengths) / n_words),
        np.log1p(words.counts / n_lines),
        np.bincount(
            pc.unique(pa.array(word_keys)).to_numpy() // vocab_size,
            minlength=len(texts),
        )
        / n_words,
        np.bincount(
            words.owners[1:][word_keys[1:] == word_keys[:-1]], minlength=len(texts)
        )
        / n_words,
        words.in_repeated_windows(3) / n_words,
        lines.total(lines.repeats()) / n_lines,
        words.total(pc.less_equal(lengths, 3)) / n_words,
        *(
            words.total(pc.match_substring_regex(words.distinct, regex)) / n_words
            for regex in WORD_PATTERNS.values()
        ),
    ]
    return lists(np.column_stack(columns).ravel(), np.full(len(texts), len(STATISTICS)))


def _to_matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy().reshape(-1, len(STATISTICS))


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on standardized statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, means: np.ndarray, stddevs: np.ndarray, n_features: int, bandwidth: float
    ) -> "FourierFeatures":
        rng = np.random.default_rng(SEED)
        frequencies = rng.normal(0, 1 / bandwidth, (len(means), n_features))
        return cls(means, stddevs, frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        """Map rows of statistics to Fourier features and append a constant column for the intercept."""
        standardized = ((stats - self.means) / self.deviations).clip(
            -MAX_DEVIATIONS, MAX_DEVIATIONS
        )
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            standardized @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(stats))])

    def times(self, stats: np.ndarray, weights: np.ndarray) -> np.ndarray:
        batches = np.array_split(stats, len(stats) // _BATCH_SIZE + 1)
        return np.concatenate([self(batch) @ weights for batch in batches])


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    calibration: Isotonic

    def probabilities(self, stats: pa.Array) -> pa.Array:
        return pa.array(
            self.calibration(self.features.times(_to_matrix(stats), self.weights))
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `statistics` column, computed from the full text. Null text is treated as empty."""
    return docs.withColumn(
        "statistics", make_text_udf(statistics, "array<double>")(col("text"))
    )


def _normal_equations(examples: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Return each fold's Gram matrix `X.T @ X`, with `X.T @ y` as a last column, for targets `y` of -1 or 1."""
    shape = (FOLDS, len(features.phases) + 1, len(features.phases) + 2)

    def accumulate(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        stats = _to_matrix(batch["statistics"])
        folds = to_numpy(batch["fold"])
        labels = to_numpy(batch["label"])
        for fold, total in enumerate(totals.reshape(shape)):
            design_matrix = features(stats[folds == fold])
            # The Gram matrix is symmetric, so only its upper triangle needs to be transferred.
            total += np.triu(
                design_matrix.T
                @ np.column_stack([design_matrix, 2 * labels[folds == fold] - 1])
            )

    equations = aggregate_vector(examples, int(np.prod(shape)), accumulate).reshape(
        shape
    )
    equations[:, :, :-1] += np.triu(equations[:, :, :-1], 1).transpose(0, 2, 1)
    return equations


def _calibration(
    examples: DataFrame, features: FourierFeatures, out_of_fold_weights: np.ndarray
) -> Isotonic:
    def score_out_of_fold(stats: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array(
            features.times(_to_matrix(stats), out_of_fold_weights)[
                np.arange(len(folds)), to_numpy(folds)
            ]
        )

    score: Column = arrow_udf(score_out_of_fold, "double")("statistics", "fold")
    score_bin = (
        F.round(least(greatest(score, lit(-2)), lit(2)) / CALIBRATION_STEP)
        * CALIBRATION_STEP
    )
    histogram = (
        examples.groupBy(score_bin.alias("score"))
        .agg(F.sum("label"), count("*"))
        .toArrow()
        .sort_by("score")
    )
    return Isotonic.fit(*(column.to_numpy() for column in histogram.columns))


def fit_quality_model(
    examples: DataFrame, features: int = 256, bandwidth: float = 5.0, ridge: float = 0.1
) -> QualityModel:
    """Fit the model on rows with `statistics` and a `label` of 0 or 1; rows with any other label are ignored.

    `bandwidth` is the kernel bandwidth, in standard deviations of the statistics. Isotonic calibration is fitted on the
    out-of-fold scores of all rows. With a single class, every text gets that label; with no labels, every score is 0.5.
    """
    metrics = {}
    for i in range(len(STATISTICS)):
        statistic = col("statistics")[i]
        metrics |= {
            f"mean_{i}": avg(statistic),
            f"deviation_{i}": stddev_pop(statistic),
        }
    # Assign duplicate texts to the same fold to prevent leakage between folds.
    fold = draw(FOLDS, SEED, "calibration", "statistics").alias("fold")
    with scratch_scope(examples.sparkSession):
        saved = Saved(
            examples.filter("label IN (0, 1)").select("statistics", "label", fold),
            **metrics,
        )
        means, stddevs = (
            np.array([saved[name] or 0.0 for name in metrics]).reshape(-1, 2).T
        )
        feature_map = FourierFeatures.draw(
            means, np.maximum(stddevs, 0.01), features, bandwidth
        )

        def solve(equations: np.ndarray) -> np.ndarray:
            return np.linalg.solve(
                equations[:, :-1] + ridge * np.eye(features + 1), equations[:, -1]
            )

        equations_by_fold = _normal_equations(saved.rows, feature_map)
        total_equations = equations_by_fold.sum(axis=0)
        fold_weights = np.column_stack(
            [solve(total_equations - held_out) for held_out in equations_by_fold]
        )
        return QualityModel(
            feature_map,
            solve(total_equations),
            _calibration(saved.rows, feature_map, fold_weights),
        )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, to the output of `with_statistics`. Requires no shuffle.

    Null or empty text is scored from all-zero statistics, and long texts are not truncated. Rows with equal statistics,
    including duplicates, get equal scores. Empty input produces empty output. Other columns pass through without being
    read; an existing `score` column is replaced.
    """

    def predict_probabilities(stats: pa.Array) -> pa.Array:
        return model.probabilities(stats)

    return stats_df.withColumn(
        "score",
        arrow_udf(predict_probabilities, "double").asNondeterministic()("statistics"),
    )
