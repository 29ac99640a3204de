"""Convert raw documents to training tokens: clean, deduplicate documents and spans, decontaminate, tokenize.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages except the
last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from kithnet.llm import byte_pairs
from kithnet.llm.corpus import (
    read_documents,
    read_table,
    unique_column_name,
    text_or_empty,
    without,
)
from kithnet.llm.decontamination import find_contamination
from kithnet.llm.jaccard_join import near_duplicate_groups
from kithnet.llm.quality_rules import clean_and_filter
from kithnet.llm.queries import TRAINING_VOCABULARY
from kithnet.llm.repeated_spans import remove_repeated_spans
from kithnet.llm.vocabulary import read_ranks, tokenizer_file
from kithnet.sources.scratch import Saved, materialize


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that fail a quality rule and drop rejected documents, including null and empty ones."""
    return clean_and_filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the lowest `doc_id` per group.

    Documents without words are not grouped and are retained, as are all rows that share a retained `doc_id`.
    """
    groups = near_duplicate_groups(docs, width=5, threshold=0.8)
    return without(
        docs, materialize(groups.filter("doc_id != component_id").select("doc_id"))
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate repeated spans, keeping the first occurrence, then drop documents with no text."""
    return remove_repeated_spans(docs, counts=False).filter(col("text") != "")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the `benchmark` table. Documents without words are retained."""
    report = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, materialize(report.filter("contaminated").select("doc_id")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the text), treating null as empty."""
    ranks = read_ranks(tokenizer_file(TRAINING_VOCABULARY))
    decoded_col = unique_column_name(docs, "decoded")
    round_trips = col(decoded_col) == text_or_empty().cast("binary")
    new_cols = {"n_tokens": size("token_ids").cast("long"), "round_trips": round_trips}
    return (
        byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks, decoded_col)
        .withColumns(new_cols)
        .drop(decoded_col)
    )


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = checkpoint.then(result) if checkpoint else Saved(result)
        docs = checkpoint.rows
    return docs
