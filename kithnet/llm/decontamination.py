"""Benchmark contamination detection for training documents, based on n-gram overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from kithnet.llm.corpus import text_or_empty
from kithnet.llm.phrase_index import PositionalIndex, extract_terms
from kithnet.operators.skew import skew_safe_lookup
from kithnet.sources.scratch import leaves_only_its_result, materialize, scratch_folder


def benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram of `width` words as `phrase_id`, `terms` and the `item_ids` (strings) containing it.

    An item shorter than `width` yields a single n-gram, and an item without words yields none.
    """
    items = benchmark.select(
        col("item_id").cast("string"), extract_terms(text_or_empty()).alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    ngram = explode(transform(starts, lambda start: F.slice("words", start, width)))
    item_ngrams = items.filter("size(words) > 0").select(
        "item_id", ngram.alias("terms")
    )
    distinct_ngrams = item_ngrams.groupBy("terms").agg(
        collect_set("item_id").alias("item_ids")
    )
    return distinct_ngrams.select(
        xxhash64("terms").alias("phrase_id"), "terms", "item_ids"
    )


@leaves_only_its_result
def contamination_in_index(
    benchmark: DataFrame,
    index: PositionalIndex,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Compute the `find_contamination` report from an existing index, without rereading the documents."""
    return _build_contamination_report(benchmark, index, window, min_hit_percent, slop)


@leaves_only_its_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure each document's overlap with `benchmark`, a table of `item_id` and `text`.

    A word is a hit if it is part of a match for `window` consecutive words of an item, or for all of a shorter item.
    `slop` also allows proximity matches; see `PositionalIndex.find`. Returns `doc_id`, `n_words`, `n_hit`, `item_ids`
    (matched item ids as sorted strings) and `contaminated` (true if at least `min_hit_percent`% of words are hits).

    Null or empty text has no words in either input, and long texts are indexed in full. Rows with the same `doc_id`
    are treated as duplicates and produce one row; a null `doc_id` is replaced by the row's `document_key`. Duplicate
    items count once, and items with a null id produce hits but aren't listed. An empty benchmark produces no hits, and
    an empty corpus produces no rows. Other columns are not read.
    """
    index = PositionalIndex.build(docs, scratch_folder(docs.sparkSession, "index").path)
    return _build_contamination_report(benchmark, index, window, min_hit_percent, slop)


def _build_contamination_report(
    benchmark: DataFrame,
    index: PositionalIndex,
    window: int,
    min_hit_percent: int,
    slop: int,
) -> DataFrame:
    ngrams = materialize(benchmark_windows(benchmark, window))
    matches = materialize(index.find(ngrams, slop))
    positions = matches.select(
        "doc_id", explode(sequence("first", "last")).alias("position")
    )
    hit_counts = positions.groupBy("doc_id").agg(
        count_distinct("position").alias("n_hit")
    )
    matches_with_items = skew_safe_lookup(
        matches.select("doc_id", "phrase_id"), ngrams.drop("terms"), "phrase_id"
    )
    items = matches_with_items.select("doc_id", explode("item_ids").alias("item_id"))
    items = items.groupBy("doc_id").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    report = (
        index.lengths().join(hit_counts, "doc_id", "left").join(items, "doc_id", "left")
    )
    num_hits = coalesce("n_hit", lit(0))
    return report.select(
        "doc_id",
        "n_words",
        num_hits.alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((num_hits > 0) & (100 * num_hits >= min_hit_percent * col("n_words"))).alias(
            "contaminated"
        ),
    )
