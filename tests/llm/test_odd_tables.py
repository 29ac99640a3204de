"""Edge-case tests for every operator: null IDs and texts, duplicate rows, column name conflicts and empty tables."""

from functools import partial

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kithnet.llm import byte_pairs, quality_model, queries, toxicity
from kithnet.llm.decontamination import find_contamination
from kithnet.llm.jaccard_join import near_duplicate_groups
from kithnet.llm.language import fit_language_model, identify_languages
from kithnet.llm.licenses import scan_licenses
from kithnet.llm.quality_rules import apply_quality_rules
from kithnet.llm.repeated_spans import remove_repeated_spans
from kithnet.llm.token_counts import count_tokens
from kithnet.llm.vocabulary import MergeTable, read_ranks, tokenizer_file
from kithnet.session import run_concurrently
from tests.llm import texts
from tests.support import make_dataframe

PROSE = texts.generate_prose(8, 1)
EDGE_CASE_ROWS = [
    *[(1, PROSE, "aa", "web", len(PROSE))] * 2,
    (2, None, None, None, None),
    (3, "", "aa", "web", 0),
    (None, texts.generate_prose(8, 2), "bb", None, None),
    (None, None, None, None, None),
]
OUTPUT_COLUMNS = "token_ids n_tokens score lang_pred kept n_words n_sentences component_id license directory".split()


def encode(docs: DataFrame) -> DataFrame:
    return byte_pairs.encode(
        docs, read_ranks(tokenizer_file(queries.TRAINING_VOCABULARY))
    )


def count(docs: DataFrame) -> DataFrame:
    return count_tokens(
        docs, MergeTable.read(tokenizer_file(queries.COUNTING_VOCABULARY))
    )


def languages(docs: DataFrame) -> DataFrame:
    return identify_languages(docs, fit_language_model(docs))


def toxicity_scores(docs: DataFrame) -> DataFrame:
    labels_df = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    scored_df = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity_model(docs, labels_df, toxicity.Training(steps=5))
    )
    return toxicity.flag_toxic(
        scored_df,
        toxicity.calibrate_thresholds(scored_df.withColumn("label", col("doc_id") % 2)),
    )


def quality_scores(docs: DataFrame) -> DataFrame:
    stats_df = quality_model.with_statistics(docs)
    model = quality_model.fit_quality_model(
        stats_df.withColumn("label", col("doc_id") % 2), features=16
    )
    return quality_model.score_quality(stats_df, model).withColumn(
        "statistics", lit("mine")
    )


def licenses(docs: DataFrame) -> DataFrame:
    return scan_licenses(docs.withColumn("path", col("source")))


def contamination(docs: DataFrame) -> DataFrame:
    return find_contamination(docs, docs.withColumn("item_id", col("doc_id")))


ROW_WISE_OPERATORS = [
    encode,
    count,
    languages,
    toxicity_scores,
    quality_scores,
    apply_quality_rules,
    remove_repeated_spans,
]
OPERATORS = [*ROW_WISE_OPERATORS, licenses, near_duplicate_groups, contamination]


@pytest.fixture(scope="module")
def results(spark) -> dict:
    def run_operator(operator) -> list:
        input_dfs = (
            texts.add_conflicting_columns(
                make_dataframe(spark, texts.DOCUMENTS_SCHEMA, rows), *OUTPUT_COLUMNS
            )
            for rows in (EDGE_CASE_ROWS, [])
        )
        return [operator(docs).toArrow() for docs in input_dfs]

    return dict(
        zip(
            OPERATORS,
            run_concurrently(
                spark, *(partial(run_operator, operator) for operator in OPERATORS)
            ),
        )
    )


@pytest.mark.parametrize("operator", OPERATORS)
def test_empty_input_returns_no_rows_and_same_columns(results, operator):
    edge_case_result, empty_result = results[operator]
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        edge_case_result.column_names,
    )
    assert len(set(edge_case_result.column_names)) == edge_case_result.num_columns


@pytest.mark.parametrize("operator", ROW_WISE_OPERATORS)
def test_returns_one_result_per_row_and_preserves_passthrough_columns(
    results, operator
):
    actual = results[operator][0].to_pylist()
    first, second = (row for row in actual if row["doc_id"] == 1)
    assert len(actual) == len(EDGE_CASE_ROWS) and first == second
    for row in actual:
        assert {row[name] for name in texts.CONFLICTING_COLUMNS} == {"mine"}
        assert None not in list(row.values())[5:] and any(
            row[name] != "mine" for name in OUTPUT_COLUMNS
        )


def test_reports_handle_duplicate_rows_and_null_ids(results):
    assert [row["origin"] for row in results[licenses][0].to_pylist()] == [
        "none"
    ] * len(EDGE_CASE_ROWS)
    groups = sorted(
        tuple(row.values()) for row in results[near_duplicate_groups][0].to_pylist()
    )
    assert groups[:4] == [(1, 76, 1, 1), (1, 76, 1, 1), (2, 0, 2, 0), (3, 0, 3, 0)]
    assert len(groups) == 6 and all(
        doc_id == component_id >= 1 << 62 for doc_id, _, component_id, _ in groups[4:]
    )
    hits = sorted(
        (row["doc_id"] >= 1 << 62, row["n_hit"])
        for row in results[contamination][0].to_pylist()
    )
    assert hits == [(False, 0), (False, 0), (False, 80), (True, 0), (True, 80)]
