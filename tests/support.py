"""Helpers for building small tables and comparing rows."""

import io
import math
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithnet.sources.dataset import TABLES


def make_timestamp(
    day: int, hour: int = 0, minute: int = 0, microseconds: int = 0
) -> datetime:
    """Return a UTC timestamp in June 2025."""
    return datetime(2025, 6, 1, tzinfo=UTC) + timedelta(
        day - 1, hours=hour, minutes=minute, microseconds=microseconds
    )


def make_arrow_table(schema: StructType, data: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(
    spark: SparkSession, schema: StructType | str, data: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, data), schema)


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def rows(result: DataFrame) -> list[tuple]:
    return to_tuples(result.toArrow())


def get_plan_operators(result: DataFrame) -> list[str]:
    """Return the physical plan operators, root first. Redirects stdout, so it is unsafe in concurrent tests."""
    with redirect_stdout(io.StringIO()) as stdout:
        result.explain()
    return [line.lstrip(" :+-") for line in stdout.getvalue().splitlines()]


def count_shuffles_after(result: DataFrame, operator_prefix: str) -> int:
    """Count the shuffles above the topmost plan operator that starts with `operator_prefix`."""
    operators = get_plan_operators(result)
    operator_index = next(
        i for i, line in enumerate(operators) if line.startswith(operator_prefix)
    )
    return sum(line.startswith("Exchange") for line in operators[:operator_index])


class Written(NamedTuple):
    """Column names, row count and physical plan operators of an intermediate table."""

    columns: list[str]
    size: int
    steps: list[str]


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all dataset tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, comparing floats within a relative tolerance."""

    def sort_key(row: tuple) -> tuple:
        return repr(
            [str(value) for value in row if not isinstance(value, float)]
        ), repr(row)

    def values_match(a, b) -> bool:
        if isinstance(a, float) and b is not None:
            return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-14)
        return a == b

    actual = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    float_indices = {
        i for row in actual for i, value in enumerate(row) if isinstance(value, float)
    }
    expected = [
        tuple(
            v if v is None or i not in float_indices else float(v)
            for i, v in enumerate(row)
        )
        for row in expected
    ]
    assert len(actual) == len(
        expected
    ), f"unexpected: {list(set(actual) ^ set(expected))[:6]}"
    for actual_row, expected_row in zip(
        actual, sorted(expected, key=sort_key), strict=True
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@cache
def _read_rows(folder: str, table: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{folder}/{table}.parquet"))


class Outcome:
    """A query result and its input tables (indexed by name), each as a list of tuples."""

    def __init__(self, result: pa.Table, folder: str):
        self.columns = result.column_names
        self.rows = to_tuples(result)
        self.folder = folder

    def __getitem__(self, table: str) -> list[tuple]:
        return _read_rows(self.folder, table)

    def of_sql(self, statement: str) -> "Outcome":
        """Run a SQL statement in DuckDB against the same input tables."""
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for name in TABLES:
                connection.register(
                    name, pq.read_table(f"{self.folder}/{name}.parquet")
                )
            return Outcome(connection.sql(statement).to_arrow_table(), self.folder)


def parametrize_query(
    query: Callable[[SparkSession, str], DataFrame],
) -> pytest.MarkDecorator:
    """Parametrize a test so the `outcome` fixture provides the result of `query` on each dataset."""
    return pytest.mark.parametrize("query", [query], ids=[query.__name__])


def parametrize_datasets(*datasets: str) -> pytest.MarkDecorator:
    """Restrict a test's `outcome` fixture to the given datasets."""
    return pytest.mark.parametrize("outcome", datasets, indirect=True)
