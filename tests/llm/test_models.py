"""Tests for the language, toxicity and quality models: held-out accuracy, numerical correctness and edge cases."""

import zlib
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import col

from kithnet.llm import fitting, quality_model, queries, toxicity
from kithnet.llm.convolution import ConvolutionalNet
from kithnet.llm.language import fit_language_model, identify_languages
from tests.brute_force import auc
from tests.llm import texts
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tests.support import assert_same_rows, make_dataframe, rows

pytestmark = pytest.mark.concurrent

# Two synthetic languages, the second of which is written in two scripts.
SYLLABLES = [
    ("aa", "ba de fi go lu ma"),
    ("bb", "kry zwe tch sky wyx"),
    ("bb", "кры зве тч ски вых"),
]


def held_out_scores(
    predictions: dict[int, dict],
    label_col: str,
    num_folds: int,
    held_out_fold: int,
    threshold: float,
) -> list[list[float]]:
    """Validate the holdout split and thresholding, then return the held-out scores for labels 0 and 1."""
    assert len(predictions) == len(texts.read_sample_rows("documents", "sf0.1"))
    for doc_id, row in predictions.items():
        assert row["held_out"] == (
            zlib.crc32(str(doc_id).encode()) % num_folds == held_out_fold
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    labeled_rows = [
        (row[label_col], predictions[row["doc_id"]])
        for row in texts.read_sample_rows("labels", "sf0.1")
    ]
    scores = [
        [
            row["score"]
            for label, row in labeled_rows
            if row["held_out"] and label == target
        ]
        for target in (0, 1)
    ]
    assert min(map(len, scores)) >= 100
    return scores


def test_language_identification_held_out_accuracy(spark):
    predictions = collect_by_doc_id(
        queries.languages(spark, texts.get_sample_dir("sf0.01"))
    )
    expected = {
        doc["doc_id"]: doc["lang"]
        for doc in texts.read_sample_rows("documents", "sf0.01")
    }
    is_correct = [
        row["lang_pred"] == expected[doc_id]
        for doc_id, row in predictions.items()
        if row["held_out"]
    ]
    assert (
        predictions.keys() == expected.keys()
        and len(is_correct) > 300
        and np.mean(is_correct) >= 0.98
    )


def test_language_identification_handles_multiple_scripts_edge_cases_and_unknown_languages(
    spark,
):
    examples = [
        (lang, texts.generate_prose(8, seed, syllables=syllables))
        for lang, syllables in SYLLABLES
        for seed in range(30)
    ]
    examples += [(None, "unlabelled"), ("aa", None), ("cc", "123")]
    model = fit_language_model(
        make_dataframe(spark, "lang string, text string", examples),
        texts_per_language=50,
    )
    assert np.count_nonzero(model.owners == model.languages.index("bb")) > 1

    long_text = (
        texts.generate_prose(10, 1, syllables=SYLLABLES[1][1])
        + " "
        + texts.generate_prose(20_000, 2, syllables=SYLLABLES[0][1])
    )
    unknown_lang_text = texts.generate_prose(8, 1, syllables="ήλ ιο ba")
    corpus = [
        *(
            texts.generate_prose(8, 99, syllables=syllables)
            for _, syllables in SYLLABLES
        ),
        unknown_lang_text,
        long_text,
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, [*corpus, *EDGE_CASE_TEXTS]), model)
    )
    assert [predictions[n]["lang_pred"] for n in range(4)] == ["aa", "bb", "bb", "und"]
    assert (
        predictions[3]["rejected"],
        predictions[3]["nearest_lang"],
        predictions[4]["nearest_lang"],
    ) == (True, "aa", "aa")
    for row in predictions.values():
        assert (row["nearest_lang"] != "und") == any(
            map(str.isalpha, row["text"] or "")
        ) and 0 <= row["score"] <= 1


def test_toxicity_model_detects_held_out_toxic_documents(spark):
    predictions = collect_by_doc_id(
        queries.toxicity_scores(spark, texts.get_sample_dir("sf0.1"))
    )
    clean_scores, toxic_scores = map(
        np.array, held_out_scores(predictions, "toxic", 3, 1, 0.7)
    )
    assert (
        auc(toxic_scores, clean_scores) >= 0.97
        and np.mean(toxic_scores >= 0.7) >= 0.85
        and np.mean(clean_scores >= 0.7) <= 0.02
    )


def test_toxicity_model_learns_word_order_and_does_not_truncate_long_texts(spark):
    # Synthetic data: "zorg blat" is toxic, while "blat zorg" is not.
    def make_text(seed: int, phrase: str, prefix_length: int = 8) -> str:
        return " ".join(
            [
                *texts.words(prefix_length, seed, "a o"),
                phrase,
                *texts.words(2, seed, "a o"),
            ]
        )

    phrases = ["blat zorg", "Zorg, blat!"]
    labels_df = make_dataframe(
        spark, "doc_id long, label int", [(n, n % 2) for n in range(200)]
    )
    model = toxicity.fit_toxicity_model(
        documents(spark, [make_text(n, phrases[n % 2]) for n in range(200)]), labels_df
    )
    corpus = [
        make_text(999, phrase, prefix_length)
        for prefix_length in (8, 100_000)
        for phrase in phrases
    ]
    predictions = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, [*corpus, *EDGE_CASE_TEXTS]), model)
    )
    assert [round(predictions[n]["score"]) for n in range(4)] == [0, 1, 0, 1]
    assert (
        all(0 <= row["score"] <= 1 for row in predictions.values())
        and predictions[4]["score"] == predictions[5]["score"]
    )


def test_toxicity_model_learns_rare_toxic_word_among_many_frequent_words(spark):
    # "zorg" is a synthetic toxic word, and the numbers represent non-toxic words.
    frequent_words = " ".join(map(str, range(40_000)))
    corpus = [
        f"own{n} {'zorg' if n < 4 else frequent_words if n < 9 else 'fine'}"
        for n in range(30)
    ]
    labels_df = make_dataframe(
        spark, "doc_id long, label int", [(n, int(n < 4)) for n in range(30)]
    )
    model = toxicity.fit_toxicity_model(
        documents(spark, corpus), labels_df, toxicity.Training(steps=50)
    )
    predictions = collect_by_doc_id(
        toxicity.score_toxicity(documents(spark, ["you zorg", "you stranger"]), model)
    )
    assert predictions[0]["score"] >= 0.7 > predictions[1]["score"]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = astuple(
        ConvolutionalNet.start(rng.random(6), 3, (1, 2, 3), 2, rng)
    )
    net = ConvolutionalNet(*(param.astype(float) for param in initial_params))
    net.embeddings[1:] += rng.normal(0, 0.5, (6, 3))
    net.filter_biases += 0.1
    words = rng.integers(0, 7, (9, 2))
    counts = np.array([4, 0, 5])
    labels = np.array([1, 0, 0])

    def compute_loss() -> float:
        return -np.log(np.abs(1 - labels - net.probabilities(words, counts))).mean()

    for param, gradient in zip(net.parameters(), net.gradients(words, counts, labels)):
        step = 1e-7 * rng.normal(size=param.shape) * (gradient != 0)
        loss_before = compute_loss()
        param += step
        assert step.any() and compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_calibrates_toxicity_thresholds_per_language(spark):
    scores_by_lang = {
        "aa": (0.1, 0.3),
        "bb": (0.6, 0.9),
        "rare": (0.2, 0.25),
        None: (0.1, 1.0),
    }
    examples = [
        (lang, scores_by_lang[lang][label], label)
        for lang in scores_by_lang
        for label in (0, 1)
    ]
    examples += [row for row in examples if row[0] != "rare"] * 9
    scored_df = make_dataframe(spark, "lang string, score double, label int", examples)
    thresholds = toxicity.calibrate_thresholds(scored_df)
    assert thresholds.by_language == pytest.approx({"aa": 0.2, "bb": 0.75}, abs=0.011)
    flagged_df = toxicity.flag_toxic(scored_df, thresholds)
    assert flagged_df.filter(
        "lang IN ('aa', 'bb') AND flagged != (label = 1)"
    ).isEmpty()
    fallback_df = flagged_df.filter("lang IS NULL OR lang = 'rare'")
    assert rows(fallback_df.select("threshold").distinct()) == [(thresholds.otherwise,)]


def test_quality_model_held_out_accuracy_and_calibration(spark):
    predictions = collect_by_doc_id(
        queries.quality_scores(spark, texts.get_sample_dir("sf0.1"))
    )
    negative_scores, positive_scores = map(
        np.array, held_out_scores(predictions, "quality", 5, 0, 0.3)
    )
    assert (
        np.mean(positive_scores >= 0.3) >= 0.99
        and np.mean(negative_scores >= 0.3) <= 0.05
    )
    assert positive_scores.sum() + negative_scores.sum() == pytest.approx(
        len(positive_scores), rel=0.02
    )


def test_kernel_ridge_matches_closed_form_solution_and_learns_nonlinear_boundary(spark):
    statistics = np.zeros((600, len(quality_model.STATISTICS)))
    statistics[:, :2] = np.random.default_rng(2).normal(size=(600, 2))
    labels = (np.abs(statistics[:, 0]) < 0.7).astype(int)
    train_df = make_dataframe(
        spark,
        "statistics array<double>, label int",
        zip(statistics.tolist(), labels.tolist()),
    ).repartition(5)
    model = quality_model.fit_quality_model(train_df, bandwidth=1.0, ridge=0.5)
    features = model.features(statistics)
    expected_weights = np.linalg.solve(
        features.T @ features + 0.5 * np.eye(features.shape[1]),
        features.T @ (2 * labels - 1),
    )
    assert model.weights == pytest.approx(expected_weights)
    assert (
        quality_model.score_quality(train_df, model)
        .filter("round(score) != label")
        .count()
        < 20
    )


def test_isotonic_calibration_pools_adjacent_violators():
    calibration = fitting.Isotonic.fit(
        np.arange(4.0), np.array([1, 8, 2, 9]), np.array([10, 10, 30, 10])
    )
    assert calibration(np.array([-5, 1, 2, 2.5, 9])) == pytest.approx(
        [0.1, 0.25, 0.25, 0.575, 0.9]
    )


def test_stratified_sample_is_capped_per_class_and_independent_of_partitioning(spark):
    examples_df = spark.range(5_000).selectExpr(
        "id", "IF(id < 7, 'few', 'many') AS kind"
    )
    class_sizes = fitting.class_sizes(examples_df, "kind")
    first_df, second_df = (
        fitting.sample_per_class(
            examples_df.repartition(n), "kind", class_sizes, col("id"), 40
        )
        for n in (2, 5)
    )
    assert_same_rows(first_df.groupBy("kind").count(), [("few", 7), ("many", 40)])
    assert_same_rows(first_df, rows(second_df))


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [
        (queries.languages, 3, 1),
        (queries.toxicity_scores, 3, 1),
        (queries.quality_scores, 5, 0),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, folds, fold):
    def compute_scores(flip_labels: bool) -> list[tuple]:
        class_ids = [
            (n + (flip_labels and zlib.crc32(str(n).encode()) % folds == fold)) % 2
            for n in range(60)
        ]
        corpus = [
            texts.generate_prose(3, n, syllables=SYLLABLES[n % 2][1]) for n in range(60)
        ]
        docs = [
            (n, corpus[n], str(class_id), None, None)
            for n, class_id in enumerate(class_ids)
        ]
        labels = [(n, class_id, class_id) for n, class_id in enumerate(class_ids)]
        folder = texts.write_corpus(
            tmp_path / str(flip_labels), documents=docs, labels=labels
        )
        return rows(query(spark, folder).select("doc_id", "score"))

    assert_same_rows(
        compute_scores(flip_labels=True), compute_scores(flip_labels=False)
    )
