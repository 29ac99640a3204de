"""Test the corpus queries that have SQL equivalents against their reference SQL in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from kithnet.llm import queries
from tests.llm import texts
from tests.support import assert_same_rows, to_tuples

pytestmark = pytest.mark.concurrent

QUERY_SQL_PAIRS = [
    (queries.near_duplicates, queries.NEAR_DUPLICATES_SQL),
    (queries.benchmark_contamination, queries.BENCHMARK_CONTAMINATION_SQL),
]


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize(
    ("query", "statement"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)
def test_query_matches_reference_sql(spark, tmp_path, query, statement, tables):
    edge_case_dir = texts.write_corpus(
        tmp_path,
        texts.EDGE_CASE_TEXTS * 2,
        benchmark=list(enumerate(texts.EDGE_CASE_TEXTS[::2])),
    )
    data_dir = texts.get_sample_dir("sf0.01") if tables == "sample" else edge_case_dir
    with duckdb.connect() as conn:
        for name in texts.SCHEMAS:
            conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        expected = conn.sql(statement).to_arrow_table()
    actual_df = query(spark, data_dir)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, to_tuples(expected))
