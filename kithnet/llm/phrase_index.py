"""A positional inverted index with phrase search, implemented using only DataFrame functions."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    translate,
    when,
)

from kithnet.llm.corpus import document_key, text_or_empty
from kithnet.operators.skew import skew_safe_lookup, prefilter_by_join_key
from kithnet.sources.files import read_snapshot
from kithnet.sources.scratch import materialize

# A term is a run of ASCII letters, digits and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# With a large dictionary page, Parquet stores each term once per row group and a posting takes about four bytes.
_DICTIONARY_BYTES = 16 << 20


def extract_terms(text: Column) -> Column:
    """Tokenize a text into an ordered array of terms, lowercasing only ASCII letters."""
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(TERM_PATTERN), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An index stored as two tables: `postings` (`term`, `doc_id`, 0-based `position`), `terms` (`term`, `frequency`).

    Postings are partitioned by document, so building them needs no shuffle, and the posting list of a very common term
    is spread across all files. A document without terms has one posting, whose term and position are null.
    """

    postings: DataFrame
    terms: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index every term of every document and write the result to a new directory for reuse across searches."""
        spark = docs.sparkSession
        tokenized = docs.select(
            document_key().alias("doc_id"),
            extract_terms(text_or_empty()).alias("terms"),
        )
        postings = tokenized.select(
            "doc_id", posexplode_outer("terms").alias("position", "term")
        )
        postings.write.option(
            "parquet.dictionary.page.size", _DICTIONARY_BYTES
        ).parquet(f"{path}/postings")
        stored_postings = read_snapshot(
            spark, f"{path}/postings", postings.schema
        ).filter(col("term").isNotNull())
        stored_postings.groupBy("term").agg(
            count("*").alias("frequency")
        ).write.parquet(f"{path}/terms")
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        postings = spark.read.schema("doc_id long, position int, term string").parquet(
            f"{path}/postings"
        )
        return cls(
            postings,
            spark.read.schema("term string, frequency long").parquet(f"{path}/terms"),
        )

    def lengths(self) -> DataFrame:
        """Return each `doc_id` with its term count as `n_words`."""
        word_count = coalesce(F.max("position") + 1, lit(0)).cast("long")
        return self.postings.groupBy("doc_id").agg(word_count.alias("n_words"))

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all occurrences of `phrases` (`phrase_id`, `terms`), returning `phrase_id`, `doc_id`, `first`, `last`.

        The posting lists of a phrase's two rarest terms are shifted by the terms' offsets and intersected. The other
        terms are checked only in those candidate documents, which avoids joining the long lists of common terms.

        A positive `slop` enables proximity search: an occurrence of the rarest term (the earliest, on a tie) matches
        if every other term is within `slop` positions of its expected position. `first` and `last` are the lowest and
        highest matching positions.
        """
        if slop < 0:
            raise ValueError("slop may not be negative")
        query_terms = materialize(self._slots(phrases, slop))
        occurrence_keys = ["phrase_id", "doc_id", "start", "length"]

        def intersect_postings(hits: DataFrame, required_count: Column) -> DataFrame:
            matched_count = size(collect_set("rarity")).alias("found")
            bounds = F.min("position").alias("first"), F.max("position").alias("last")
            return (
                hits.groupBy(*occurrence_keys)
                .agg(matched_count, *bounds)
                .filter(col("found") == required_count)
            )

        rare_postings = skew_safe_lookup(
            self.postings, materialize(query_terms.filter("rarity <= 2")), "term"
        )
        aligned = rare_postings.withColumn("start", col("position") - col("offset"))
        candidates = materialize(
            intersect_postings(aligned, least("length", lit(2))).select(
                "phrase_id", "doc_id", "start"
            )
        )

        expected_postings = skew_safe_lookup(
            candidates, query_terms, "phrase_id"
        ).withColumn("position", col("start") + col("offset"))
        postings = prefilter_by_join_key(
            self.postings, materialize(candidates.select("doc_id").distinct()), "doc_id"
        )
        postings = prefilter_by_join_key(
            postings, materialize(query_terms.select("term").distinct()), "term"
        )
        matched_postings = expected_postings.join(
            postings, ["doc_id", "position", "term"], "left_semi"
        )
        return intersect_postings(matched_postings, col("length")).select(
            "phrase_id", "doc_id", "first", "last"
        )

    def _slots(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Explode phrases whose terms are all indexed into `term`, 1-based `rarity` rank and each allowed `offset`."""
        query_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
        )
        window = Window.partitionBy("phrase_id")
        indexed_terms = skew_safe_lookup(query_terms, self.terms, "term").withColumns(
            {
                "rarity": row_number().over(window.orderBy("frequency", "offset")),
                "known": count("*").over(window),
            }
        )
        term_slop = when(col("rarity") > 1, slop).otherwise(0)
        offsets = explode(
            sequence(col("offset") - term_slop, col("offset") + term_slop)
        ).alias("offset")
        return indexed_terms.filter("known = length").select(
            "phrase_id", "length", "term", "rarity", offsets
        )
