"""Tests for the pipeline on a corpus with injected data quality issues."""

from functools import partial

import pytest

import corpus_pipeline
from kithnet.llm.queries import TRAINING_VOCABULARY
from kithnet.llm.vocabulary import read_ranks, tokenizer_file
from kithnet.session import run_concurrently
from tests.llm import texts
from tests.llm.test_odd_tables import OUTPUT_COLUMNS, EDGE_CASE_ROWS
from tests.llm.test_tokens import build_reference_encoder
from tests.llm.texts import collect_by_doc_id, generate_prose
from tests.support import make_dataframe

pytestmark = pytest.mark.concurrent


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    passage = generate_prose(6, 100)
    benchmark_text = generate_prose(2, 101)
    cases = [
        (generate_prose(30, 1), generate_prose(30, 1)),
        (f"Home | News | About | Shop\n{generate_prose(9, 2)}", generate_prose(9, 2)),
        ("spam " * 80, None),
        (None, None),
        ("", None),
        (generate_prose(30, 1), None),
        (f"{generate_prose(30, 1)} One more sentence.", None),
        (f"{generate_prose(9, 3)}\n{passage}", f"{generate_prose(9, 3)}\n{passage}"),
        (
            f"{generate_prose(6, 4)}\n{passage}\n{generate_prose(6, 5)}",
            f"{generate_prose(6, 4)}\n{generate_prose(6, 5)}",
        ),
        (passage, None),
        (f"{generate_prose(9, 6)} {benchmark_text}", None),
        (
            f"{generate_prose(3_000, 7)} {benchmark_text}",
            f"{generate_prose(3_000, 7)} {benchmark_text}",
        ),
    ]
    folder = texts.write_corpus(
        tmp_path, [text for text, _ in cases], benchmark=[(1, benchmark_text)]
    )
    actual = collect_by_doc_id(corpus_pipeline.run(spark, folder))
    assert {n: row["text"] for n, row in actual.items()} == {
        n: expected for n, (_, expected) in enumerate(cases) if expected
    }
    encoder = build_reference_encoder(read_ranks(tokenizer_file(TRAINING_VOCABULARY)))
    for row in actual.values():
        token_ids = encoder.encode_ordinary(row["text"])
        assert list(row.values())[4:] == [
            len(row["text"]),
            token_ids,
            len(token_ids),
            True,
        ]


def test_stages_preserve_columns_on_edge_case_and_empty_inputs(spark, tmp_path):
    folder = texts.write_corpus(tmp_path)

    def count_output_rows(stage) -> list[int]:
        counts = []
        for rows in (EDGE_CASE_ROWS, []):
            docs = texts.add_conflicting_columns(
                make_dataframe(spark, texts.DOCUMENTS_SCHEMA, rows),
                *OUTPUT_COLUMNS,
                "round_trips",
            )
            result = stage(spark, docs, folder).toArrow()
            assert result.column_names == docs.columns
            assert all(
                row[name] == "mine"
                for row in result.to_pylist()
                for name in texts.CONFLICTING_COLUMNS
            )
            counts.append(result.num_rows)
        return counts

    row_counts = run_concurrently(
        spark,
        *(partial(count_output_rows, stage) for _, stage in corpus_pipeline.STAGES),
    )
    assert row_counts == [[3, 0], [6, 0], [3, 0], [6, 0], [6, 0]]
