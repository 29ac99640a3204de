"""Corpus table readers and helpers for adding results to document DataFrames with arbitrary extra columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from kithnet.operators.skew import repartition_if_small
from kithnet.session import disable_unsafe_optimization
from kithnet.sources.files import read_snapshot


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `documents`, `labels` or `benchmark` from a folder of Parquet tables."""
    disable_unsafe_optimization(spark)
    return read_snapshot(spark, f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read `documents`, repartitioning small tables, which often have one row group and would run as a single task."""
    return repartition_if_small(read_table(spark, folder, "documents"))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return `doc_id` or, if it is null, a surrogate key of at least 2**62 derived only from the text."""
    surrogate_key = shiftrightunsigned(xxhash64("text"), 2) + (1 << 62)
    return coalesce(col("doc_id").cast("long"), surrogate_key)


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(
    docs: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Compute a struct once and add its fields as columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(docs, "record")
    return (
        docs.withColumn(tmp_col, struct)
        .withColumns({name: col(tmp_col)[name] for name in names})
        .drop(tmp_col)
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace the `text` column and recompute `n_chars` if present."""
    docs = docs.withColumn("text", text)
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


def without(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` matches a `doc_id` in `excluded`, using an anti join."""
    join_key = unique_column_name(docs, "unwanted")
    return docs.join(
        excluded.select(col("doc_id").alias(join_key)),
        document_key() == col(join_key),
        "left_anti",
    )
