"""Queries that run each corpus operator with production settings, given a session and a folder of Parquet tables.

Where a result can be expressed in plain SQL, a DuckDB reference query follows the function as its specification.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    length,
    sha2,
    size,
    substring,
    to_json,
)

from kithnet.llm import byte_pairs, quality_model, toxicity
from kithnet.llm.corpus import read_documents, read_table
from kithnet.llm.decontamination import find_contamination
from kithnet.llm.fitting import binary_labels, in_fold
from kithnet.llm.jaccard_join import near_duplicate_groups
from kithnet.llm.language import fit_language_model, identify_languages
from kithnet.llm.quality_rules import COLUMNS as RULE_COLUMNS
from kithnet.llm.quality_rules import apply_quality_rules
from kithnet.llm.repeated_spans import COLUMNS as SPAN_COLUMNS
from kithnet.llm.repeated_spans import remove_repeated_spans
from kithnet.llm.token_counts import count_tokens
from kithnet.llm.vocabulary import MergeTable, read_ranks, tokenizer_file
from kithnet.sources.scratch import materialize

TRAINING_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
COUNTING_VOCABULARY = "byte_bpe_50k.json"


def _predicted(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded bytes."""
    ranks = read_ranks(tokenizer_file(TRAINING_VOCABULARY))
    decoded = byte_pairs.decode(
        byte_pairs.encode(read_documents(spark, folder), ranks), ranks
    )
    return decoded.withColumn("bracketed", to_json("token_ids").cast("binary")).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(substring("bracketed", 2, length("bracketed") - 2), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed a 512-token context window."""
    table = MergeTable.read(tokenizer_file(COUNTING_VOCABULARY))
    counts_df = count_tokens(read_documents(spark, folder), table, limit=512)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on two thirds of the corpus. `rejected` marks poor matches."""
    docs = read_documents(spark, folder).withColumn("held_out", in_fold(3, 1))
    predictions = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id",
        "held_out",
        col("nearest_lang").alias("lang_pred"),
        "score",
        "rejected",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on two thirds of the labels.

    `predicted` uses a fixed threshold of 0.7; `flagged` uses the `threshold` calibrated for the document's language.
    """
    docs = read_documents(spark, folder)
    held_out = in_fold(3, 1)
    labels = materialize(
        binary_labels(read_table(spark, folder, "labels").filter(~held_out), "toxic")
    )
    model = toxicity.fit_toxicity_model(docs, labels)
    scored = materialize(
        toxicity.score_toxicity(docs, model).select("doc_id", "lang", "score")
    )
    flagged = toxicity.flag_toxic(
        scored, toxicity.calibrate_thresholds(scored.join(labels, "doc_id"))
    )
    return flagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted(0.7),
        "threshold",
        "flagged",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, training on 80% of the labels and thresholding at 0.3."""
    docs = read_documents(spark, folder)
    held_out = in_fold(5, 0)
    stats_df = materialize(
        quality_model.with_statistics(docs).select("doc_id", "statistics")
    )
    labels = binary_labels(
        read_table(spark, folder, "labels").filter(~held_out), "quality"
    )
    scored = quality_model.score_quality(
        stats_df, quality_model.fit_quality_model(stats_df.join(labels, "doc_id"))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", _predicted(0.3))


def deduplicated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's text and removal counts."""
    return remove_repeated_spans(read_documents(spark, folder)).select(
        "doc_id", *SPAN_COLUMNS
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.9 on three-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder), width=3, threshold=0.9)


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 2], ' ') FOR i IN range(1, greatest(len(w) - 1, 2))]) shingle
    FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
    SELECT a.doc_id a, b.doc_id b, count(*) common FROM shingles a JOIN shingles b USING (shingle)
    WHERE a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT a, b, common = x.n AND common = y.n same FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reach AS (SELECT doc_id, doc_id other FROM words UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n n_shingles, (SELECT min(other) FROM reach WHERE reach.doc_id = sizes.doc_id) component_id,
    (SELECT count(*) FROM links WHERE a = doc_id AND same) n_copies
FROM sizes
"""


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules, returning each document's word and line counts, cleaned text and `kept` flag."""
    return apply_quality_rules(read_documents(spark, folder)).select(
        "doc_id", *RULE_COLUMNS
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each document's words are in 13-grams shared with the benchmark, and which items match."""
    report = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return report.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


BENCHMARK_CONTAMINATION_SQL = r"""
WITH words AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') w
    FROM (SELECT false is_item, doc_id id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
windows AS (
    SELECT id item_id, least(len(w), 13) width,
        unnest([array_to_string(w[i:i + 12], ' ') FOR i IN range(1, greatest(len(w) - 11, 2))]) phrase
    FROM words WHERE is_item AND len(w) > 0),
runs AS (
    SELECT id doc_id, width, unnest(range(1, len(w) - width + 2)) place,
        unnest([array_to_string(w[i:i + width - 1], ' ') FOR i IN range(1, len(w) - width + 2)]) phrase
    FROM words, (SELECT DISTINCT width FROM windows) WHERE NOT is_item),
hits AS (
    SELECT doc_id, count(DISTINCT word_no) n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) items
    FROM (SELECT *, unnest(range(place, place + width)) word_no FROM runs JOIN windows USING (width, phrase))
    GROUP BY doc_id)
SELECT id doc_id, len(w) n_words, coalesce(n_hit, 0) n_hit, coalesce(len(items), 0) n_items,
    sha256(coalesce(array_to_string(items, ','), '')) items_sha256, coalesce(20 * n_hit >= len(w), false) contaminated
FROM words LEFT JOIN hits ON doc_id = id WHERE NOT is_item
"""
