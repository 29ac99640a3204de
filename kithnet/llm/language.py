"""Nearest-centroid language identification, with several TF-IDF centroids per language.

Each text is encoded as a unit vector of hashed character n-grams. Texts are clustered per language, so a language with
several scripts or registers gets a centroid for each. The centroid with the highest cosine similarity determines the
predicted language.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, stddev

from kithnet.llm.batches import to_struct_array, slices, make_text_udf
from kithnet.llm.corpus import with_struct_fields
from kithnet.llm.fitting import class_sizes, sample_per_class, aggregate_vector

UNDETERMINED = "und"

LONGEST_NGRAM = 4
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS

CLUSTERING_ROUNDS = 8
MIN_TEXTS_PER_CENTROID = 10

# Cosine similarity grows with text length, so thresholds are set per length class: under 4 characters, 16, 64, etc.
LENGTH_CLASSES = 7
MIN_TEXTS_PER_FLOOR = 5

COLUMNS = {
    "lang_pred": "string",
    "nearest_lang": "string",
    "score": "double",
    "length_class": "int",
    "rejected": "boolean",
}

_SparseVector = tuple[np.ndarray, np.ndarray]


def ngram_counts(texts: pa.Array) -> Iterator[_SparseVector]:
    """Yield each text's distinct features and counts, ignoring case and collapsing runs of non-letters to a space."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
    )
    letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
    for text, has_letter in zip(normalized.to_pylist(), letter_mask):
        code_points = np.frombuffer(
            f" {text.strip()} ".encode("utf-32-le") if has_letter else b"", np.uint32
        )
        hashes = [code_points * np.uint32(0x9E3779B1)]
        for length in range(1, LONGEST_NGRAM):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ prefix_hashes >> 15) + code_points[length:])
                * np.uint32(0x85EBCA6B)
            )
        features, counts = np.unique(
            np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True
        )
        yield features.astype(np.intp), counts


def unit_vector(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf[features]
    return weights / max(np.sqrt(weights @ weights), 1e-9)


def spherical_kmeans(vectors: list[_SparseVector], max_clusters: int) -> np.ndarray:
    """Return unit centroids, one per column. New clusters are seeded with the vectors farthest from any centroid."""

    def compute_centroids(labels: np.ndarray) -> np.ndarray:
        _, labels = np.unique(labels, return_inverse=True)
        totals = np.zeros((FEATURES, labels.max() + 1), np.float32)
        for (features, weights), label in zip(vectors, labels):
            totals[features, label] += weights
        return totals / np.linalg.norm(totals, axis=0)

    def compute_similarities(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [
                weights @ centroids.take(features, axis=0)
                for features, weights in vectors
            ]
        )

    labels = np.zeros(len(vectors), int)
    n_clusters = max(min(max_clusters, len(vectors) // MIN_TEXTS_PER_CENTROID), 1)
    for label in range(1, n_clusters):
        farthest_first = (
            compute_similarities(compute_centroids(labels))
            .max(axis=1)
            .argsort(kind="stable")
        )
        labels[farthest_first[: len(vectors) // (2 * n_clusters)]] = label
    for _ in range(CLUSTERING_ROUNDS):
        labels = compute_similarities(compute_centroids(labels)).argmax(axis=1)
    return compute_centroids(labels)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: unit `centroids` as columns, their indices into `languages` (`owners`), and `idf` weights.

    `floors` holds the rejection thresholds: the minimum cosine similarity for each language and length class.
    """

    languages: list[str]
    owners: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    floors: np.ndarray

    def classify(self, texts: pa.Array) -> pa.StructArray:
        nearest = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        length_classes = np.zeros(len(texts), np.int32)
        rejected = np.zeros(len(texts), bool)
        for row, (features, counts) in enumerate(ngram_counts(texts)):
            if len(features) and len(self.owners):
                similarities = unit_vector(
                    features, counts, self.idf
                ) @ self.centroids.take(features, axis=0)
                nearest[row], scores[row] = self.owners[similarities.argmax()], min(
                    similarities.max(), 1
                )
                n_chars = int(counts.sum()) // LONGEST_NGRAM
                length_classes[row] = min(
                    (n_chars.bit_length() - 1) // 2, LENGTH_CLASSES - 1
                )
                rejected[row] = (
                    scores[row] < self.floors[nearest[row], length_classes[row]]
                )
        labels = np.array([*self.languages, UNDETERMINED], object)
        return to_struct_array(
            lang_pred=labels[np.where(rejected, -1, nearest)],
            nearest_lang=labels[nearest],
            score=scores,
            length_class=length_classes,
            rejected=rejected,
        )


def _compute_idf(labelled: DataFrame, n_docs: int) -> np.ndarray:
    def update_doc_freqs(doc_freqs: np.ndarray, batch: pa.RecordBatch) -> None:
        for texts in slices(batch["text"], pc.binary_length(batch["text"])):
            for features, _ in ngram_counts(texts):
                doc_freqs[features] += 1

    doc_freqs = aggregate_vector(labelled.select("text"), FEATURES, update_doc_freqs)
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_centroids(sample: DataFrame, idf: np.ndarray, max_clusters: int) -> pa.Table:
    """Cluster each language's sample in its own task. Only bounded-size vectors are shuffled."""

    def vectorize(texts: pa.Array) -> pa.StructArray:
        counts = list(ngram_counts(texts))
        return to_struct_array(
            features=[features for features, _ in counts],
            weights=[unit_vector(*vec, idf) for vec in counts],
        )

    def cluster_language(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        centroids = list(
            spherical_kmeans(
                list(zip(table["features"].to_numpy(), table["weights"].to_numpy())),
                max_clusters,
            ).T
        )
        indices = np.arange(len(centroids))
        return pa.table(
            {
                "lang": table["lang"].slice(0, len(centroids)),
                "number": indices,
                "centroid": centroids,
            }
        )

    vector = make_text_udf(vectorize, "features array<long>, weights array<float>")(
        col("text")
    )
    vectors = (
        sample.withColumn("vector", vector)
        .select("lang", "place", "vector.*")
        .filter("size(features) > 0")
    )
    centroids_df = vectors.groupBy("lang").applyInArrow(
        cluster_language, "lang string, number long, centroid array<float>"
    )
    return centroids_df.toArrow().sort_by(
        [("lang", "ascending"), ("number", "ascending")]
    )


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    texts_per_language: int = 2_000,
    rejection_deviations: float = 4.0,
) -> LanguageModel:
    """Fit a model on rows with non-null `text` and `lang`. If there are none, every prediction is undetermined.

    Centroids are fitted on at most `texts_per_language` distinct texts per language. Document frequencies and
    rejection thresholds use all rows: each threshold is `rejection_deviations` standard deviations below the mean
    cosine similarity of the correctly classified texts in that language and length class. A length class with too few
    texts inherits the threshold of the next shorter one.
    """
    labelled = docs.filter(col("lang").isNotNull() & col("text").isNotNull()).select(
        "lang", "text"
    )
    lang_counts = class_sizes(labelled, "lang")
    languages = list(lang_counts)
    thresholds = np.zeros((len(lang_counts), LENGTH_CLASSES))
    if not lang_counts:
        return LanguageModel(
            [], np.zeros(0, int), np.zeros((FEATURES, 0)), np.ones(FEATURES), thresholds
        )

    idf = _compute_idf(labelled, sum(lang_counts.values()))
    sample = sample_per_class(
        labelled, "lang", lang_counts, col("text"), texts_per_language
    )
    centroid_table = _fit_centroids(sample, idf, centroids_per_language)
    centroids = (
        pc.list_flatten(centroid_table["centroid"]).to_numpy().reshape(-1, FEATURES)
    )
    lang_indices = np.array(
        [languages.index(lang) for lang in centroid_table["lang"].to_pylist()], int
    )
    model = LanguageModel(
        languages, lang_indices, np.ascontiguousarray(centroids.T), idf, thresholds
    )

    correct_by_class = (
        identify_languages(labelled, model)
        .filter("nearest_lang = lang")
        .groupBy("lang", "length_class")
    )
    score_stats = correct_by_class.agg(
        avg("score") - rejection_deviations * stddev("score"), count("*")
    )
    thresholds = thresholds.copy()
    for lang, length_class, threshold, n_texts in score_stats.collect():
        thresholds[languages.index(lang), length_class] = (
            max(threshold, 0) if n_texts >= MIN_TEXTS_PER_FLOOR else 0
        )
    return replace(model, floors=np.maximum.accumulate(thresholds, axis=1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `nearest_lang`, its cosine `score`, `length_class`, `rejected` and `lang_pred` without a shuffle.

    `lang_pred` is the nearest language, or "und" if the text is `rejected` for scoring below the threshold. Ties are
    broken alphabetically.

    A text that is null or has no letters is "und" in both columns, with a score of 0. Long texts are not truncated.
    Duplicate rows get the same prediction, and empty input returns no rows. Other columns, including `lang`, are not
    read and pass through, unless one of the added columns overwrites them.
    """
    classify = make_text_udf(
        model.classify, ", ".join(f"{name} {dtype}" for name, dtype in COLUMNS.items())
    )
    return with_struct_fields(docs, classify(col("text")), list(COLUMNS))
