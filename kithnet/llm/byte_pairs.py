"""Byte-level BPE encoding and decoding with Spark's higher-order functions. No Python runs on the executors.

A word is represented as an array of adjacent token pairs. Each pair is one integer that packs, from the high bits down,
the merged token's rank, the left id and the right id. The array's minimum is therefore the next merge, and a fold
replaces it and its two neighbours with two new pairs until no mergeable pair remains.
"""

import base64
import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    flatten,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log2,
    octet_length,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from kithnet.llm.corpus import unique_column_name, text_or_empty, with_struct_fields
from kithnet.llm.vocabulary import SPLIT_PATTERN, split_words
from kithnet.sources.scratch import leaves_only_its_result, materialize, row_count

# Spark map lookups are linear scans, so large maps are bucketed by key into an array of small maps.
PAIRS_PER_BUCKET = 2
WORDS_PER_BUCKET = 8

# These limits bound the word cache sent to every task: 70 MB in the worst case, and about 25 MB for prose.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_WORD_BYTES = 24
MAX_CACHED_WORD_TOKENS = 8

# Long words are encoded in windows of this many bytes, plus an overlap of the preceding few tokens.
WINDOW_BYTES = 96
OVERLAP_TOKENS = 6

# The largest value of this bit width is the "no token" sentinel, used for word boundaries and unmergeable pairs.
_ID_BITS = 21
_NONE = (1 << _ID_BITS) - 1
_NO_BYTE = 256

# Bounds the size of the lookup tables indexed by token id.
MAX_RANK = 1_000_000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind `value` so that it is evaluated once, however often `body` references it."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _let_all(values: list[Column], body: Callable[..., Column]) -> Column:
    return (
        _let(values[0], lambda first: _let_all(values[1:], partial(body, first)))
        if values
        else body()
    )


def _literal(values: list | dict, data_type: str) -> Column:
    """Build a large literal, sent to the JVM as a single JSON string that the optimizer parses once."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), data_type)


def _inline_table(spark: SparkSession, literal: Column) -> DataFrame:
    """Wrap a literal in a single-value DataFrame, which query plans reference without printing its contents.

    Inside an expression, the literal would be printed at every nesting level each time Spark renders the plan.
    """
    return spark.sql("VALUES (0)").select(literal.alias("value"))


def _with_derived_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    tables: list[DataFrame],
    func: Callable[..., Column],
) -> DataFrame:
    """Add `output_col`, computed from `input_col` and the scalar value of each of `tables`, sent once per task.

    Lambdas cannot contain subqueries, so the values are passed as columns. Spark inlines them rather than copying them
    into every row, provided that no computed column is referenced twice. `input_col` is therefore read once and
    returned alongside the result.
    """
    scalar_cols = {
        unique_column_name(df, f"table{i}"): table.scalar()
        for i, table in enumerate(tables)
    }

    def build_struct(value: Column, *lookups: Column) -> Column:
        return struct(value.alias(input_col), func(value, *lookups).alias(output_col))

    result = _let_all([col(name) for name in (input_col, *scalar_cols)], build_struct)
    return with_struct_fields(
        df.withColumns(scalar_cols), result, [input_col, output_col]
    ).drop(*scalar_cols)


def _tokens_by_id(ranks: dict[bytes, int]) -> list[bytes]:
    if max(ranks.values()) > MAX_RANK:
        raise ValueError(f"ranks may not exceed {MAX_RANK}")
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


def _token_bytes_literal(ranks: dict[bytes, int]) -> Column:
    """Build an array of token bytes indexed by id. Binary/string casts preserve even incomplete UTF-8 sequences."""
    base64_tokens = [base64.b64encode(token).decode() for token in _tokens_by_id(ranks)]
    return _literal(base64_tokens, "array<binary>").cast("array<string>")


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> int | None:
    """Return the packed id pair that merges into `token` in any context, or None if no merges produce it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, i = min(
            (ranks.get(left + right, _NONE), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == _NONE:
            return None
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return ranks[parts[0]] << _ID_BITS | ranks[parts[1]]


class _Vocabulary:
    """Lookup tables for encoding. `tables` holds the rank map, all packed byte pairs, and the token lengths."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        pairs = {token: _last_merge(token, ranks) for token in ranks if len(token) > 1}
        merges = {
            pair: ranks[token] for token, pair in pairs.items() if pair is not None
        }
        self.whole_words = {
            token.hex().upper(): str(ranks[token])
            for token, pair in pairs.items()
            if pair is None
        }
        buckets: list[dict[int, int]] = [
            {} for _ in range(len(merges) // PAIRS_PER_BUCKET | 1)
        ]
        for pair, rank in merges.items():
            buckets[pair % len(buckets)][pair] = rank
        self.buckets = len(buckets)
        byte_ids = [*(ranks[bytes([value])] for value in range(_NO_BYTE)), _NONE]
        byte_pairs = (
            left << _ID_BITS | right for left in byte_ids for right in byte_ids
        )
        initial_pairs = _literal(
            [merges.get(ids, _NONE) << 2 * _ID_BITS | ids for ids in byte_pairs],
            "array<long>",
        )
        rank_map = _literal(buckets, "array<map<string, long>>").cast(
            "array<map<long, long>>"
        )
        lengths = _literal([*map(len, _tokens_by_id(ranks))], "array<int>")
        self.tables = [
            _inline_table(spark, literal)
            for literal in (rank_map, initial_pairs, lengths)
        ]


@dataclass(frozen=True)
class _WordEncoder:
    """Builds the expression that encodes one word using a vocabulary's lookup tables."""

    vocabulary: _Vocabulary
    rank_map: Column
    first_pairs: Column
    lengths: Column

    def ids(self, word: Column) -> Column:
        """Encode a non-empty word as a comma-separated string of token ids."""
        word = word.cast("binary")

        def encode_if_null(ids: Column, width: Column) -> Column:
            return coalesce(ids, self._windowed(word, width))

        # The fallback uses a single window spanning the whole word, so it always succeeds.
        widths = array(lit(WINDOW_BYTES), octet_length(word))
        token_ids = aggregate(widths, lit(None).cast("array<long>"), encode_if_null)
        ids_csv = array_join(token_ids.cast("array<string>"), ",")
        if not self.vocabulary.whole_words:
            return ids_csv
        return coalesce(
            _literal(self.vocabulary.whole_words, "map<string, string>")[F.hex(word)],
            ids_csv,
        )

    def _merged(self, data: Column) -> Column:
        """Apply BPE merges to a byte sequence until none remain and return the token ids."""
        sentinel = lit(_NONE).cast("long")
        num_buckets = self.vocabulary.buckets

        def with_rank(ids: Column) -> Column:
            return shiftleft(
                coalesce(self.rank_map[ids % num_buckets][ids], sentinel), 2 * _ID_BITS
            ).bitwiseOR(ids)

        def to_pairs(values: Column) -> Column:
            lefts = array_prepend(values, _NO_BYTE)
            rights = array_append(values, _NO_BYTE)
            return zip_with(
                lefts,
                rights,
                lambda left, right: self.first_pairs[left * (_NO_BYTE + 1) + right],
            )

        def merge(pairs: Column, token: Column, pos: Column) -> Column:
            left_pair = pairs[pos - 2].bitwiseAND(_NONE << _ID_BITS).bitwiseOR(token)
            right_pair = shiftleft(token, _ID_BITS).bitwiseOR(
                pairs[pos].bitwiseAND(sentinel)
            )
            new_pairs = transform(array(left_pair, right_pair), with_rank)
            return flatten(
                array(
                    F.slice(pairs, 1, pos - 2),
                    new_pairs,
                    F.slice(pairs, pos + 2, size(pairs)),
                )
            )

        def merge_lowest_rank(pairs: Column, _: Column) -> Column:
            def merge_if_ranked(min_pair: Column) -> Column:
                token = shiftright(min_pair, 2 * _ID_BITS)
                pos = array_position(pairs, min_pair).cast("int")
                return when(token == sentinel, pairs).otherwise(
                    _let(pos, lambda p: merge(pairs, token, p))
                )

            return _let(array_min(pairs), merge_if_ranked)

        byte_values = transform(
            split(F.decode(data, "ISO-8859-1"), ""), lambda byte: F.ascii(byte)
        )
        merged_pairs = _let(
            byte_values,
            lambda values: aggregate(values, to_pairs(values), merge_lowest_rank),
        )
        return array_remove(
            transform(merged_pairs, lambda pair: pair.bitwiseAND(sentinel)), sentinel
        )

    def _windowed(self, word: Column, width: Column) -> Column:
        """Encode a word `width` bytes at a time, returning null if a window's merges extend past the overlap.

        A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes. This
        holds across a window boundary if re-encoding leaves the first overlap token unchanged.
        """

        def encode_window(ids: Column, offset: Column) -> Column:
            prefix_len = greatest(size(ids) - OVERLAP_TOKENS, lit(0))
            overlap_ids = F.slice(ids, prefix_len + 1, OVERLAP_TOKENS)

            def encode_from(start: Column) -> Column:
                return self._merged(substring(word, start + 1, offset - start + width))

            def append_to_prefix(window_ids: Column) -> Column:
                combined = concat(F.slice(ids, 1, prefix_len), window_ids)
                return when(prefix_len == 0, window_ids).when(
                    window_ids[0] == ids[prefix_len], combined
                )

            window_ids = aggregate(
                overlap_ids,
                offset,
                lambda start, token: start - self.lengths[token],
                encode_from,
            )
            return when(ids.isNotNull(), _let(window_ids, append_to_prefix))

        return aggregate(
            sequence(lit(0), octet_length(word) - 1, width),
            array().cast("array<long>"),
            encode_window,
        )


def _frequent_words(words: DataFrame, limit: int) -> tuple[DataFrame, int]:
    """Return up to `limit` of the most frequent distinct words with their `count`, and the number selected."""
    counts = (
        words.filter(octet_length("word") <= MAX_CACHED_WORD_BYTES)
        .groupBy("word")
        .count()
        .filter("count > 1")
    )
    candidates = materialize(counts)
    frequency_bin = floor(8 * log2("count"))
    num_selected, min_bin = 0, None
    for bin_id, bin_size in sorted(
        candidates.groupBy(frequency_bin).agg(count("*")).collect(), reverse=True
    ):
        if num_selected + bin_size > limit:
            break
        num_selected = num_selected + bin_size
        min_bin = bin_id
    return candidates.filter(frequency_bin >= min_bin), num_selected


def _separator(byte: int) -> Column:
    """Build a separator that cannot occur in text, since UTF-8 never uses bytes 254 and 255.

    `_let` prevents constant folding into a string literal, which would double the size of every query plan string.
    """
    return _let(lit(bytes([byte])), lambda value: value.cast("string"))


@leaves_only_its_result
def _build_word_cache(
    words: DataFrame, vocabulary: _Vocabulary, limit: int
) -> DataFrame:
    """Build a hash table of encoded frequent words. Each `bucket` holds its most frequent `word` and that word's `ids`.

    The remaining entries are serialized into the `others` string, each as a word between two separators, then its ids.
    """
    spark = words.sparkSession
    frequent_words, num_words = _frequent_words(words, limit)
    num_buckets = num_words // WORDS_PER_BUCKET + 1
    bucketed = frequent_words.withColumn("bucket", crc32("word") % num_buckets)
    all_buckets = bucketed.unionByName(
        spark.range(num_buckets).toDF("bucket"), allowMissingColumns=True
    )
    repartitioned = all_buckets.repartition(
        spark.sparkContext.defaultParallelism, "bucket"
    )

    def encode_cacheable(word: Column, *lookups: Column) -> Column:
        ids_csv = when(word.isNotNull(), _WordEncoder(vocabulary, *lookups).ids(word))
        return _let(
            ids_csv,
            lambda ids: when(size(split(ids, ",")) <= MAX_CACHED_WORD_TOKENS, ids),
        )

    def serialize_entry(cache_entry: Column) -> Column:
        return concat(
            _separator(255), cache_entry["word"], _separator(254), cache_entry["ids"]
        )

    encoded = _with_derived_column(
        repartitioned, "word", "ids", vocabulary.tables, encode_cacheable
    )
    entry = when(col("ids").isNotNull(), struct("count", "word", "ids"))
    grouped = encoded.groupBy("bucket").agg(
        sort_array(collect_list(entry), asc=False).alias("entries")
    )
    others = array_join(
        transform(F.slice("entries", 2, size("entries")), serialize_entry), ""
    ).alias("others")
    return grouped.select(
        "bucket",
        *(get("entries", 0)[name].alias(name) for name in ("word", "ids")),
        others,
    )


def _encode_with_cache(
    words: Column, cache: Column, num_buckets: int, encoder: _WordEncoder
) -> Column:
    """Encode an array of words as token ids. `cache` is an array of the rows from `_build_word_cache`.

    The ids are concatenated as strings and parsed once, which is much cheaper than building an array per word.
    """

    def encode_words(entry_sep: Column, value_sep: Column) -> Column:
        def encode_word(word: Column) -> Column:
            def lookup_or_encode(bucket: Column) -> Column:
                # On a cache miss this is the whole string, which starts with a separator and so yields no ids.
                suffix = call_function(
                    "substring_index",
                    bucket["others"],
                    concat(entry_sep, word, value_sep),
                    lit(-1),
                )
                cached_ids = call_function("substring_index", suffix, entry_sep, lit(1))
                fallback_ids = _let(
                    cached_ids,
                    lambda ids: when(ids == "", encoder.ids(word)).otherwise(ids),
                )
                return when(bucket["word"] == word, bucket["ids"]).otherwise(
                    fallback_ids
                )

            return _let(cache[crc32(word) % num_buckets], lookup_or_encode)

        return array_join(transform(words, encode_word), ",")

    ids_csv = _let_all([_separator(255), _separator(254)], encode_words)
    return from_json(
        concat(lit("["), ids_csv, lit("]")), "array<int>", {"mode": "FAILFAST"}
    )


def encode(
    docs: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    shared_words: int = MAX_CACHED_WORDS,
) -> DataFrame:
    """Add `token_ids`, the BPE encoding of each text under `ranks`. Special tokens are treated as ordinary text.

    Each match of `pattern` must be non-empty and is encoded separately. A match found in the vocabulary becomes a
    single token; otherwise pairs merge by rank, leftmost first on ties. The first pass counts distinct words, encodes
    up to `shared_words` of the most frequent once, and sends this cache to all tasks. The second pass looks up each
    word and encodes cache misses inline. `shared_words` affects only performance, and documents and their token ids
    are never shuffled.

    Null or empty text produces an empty array. Texts and words are never truncated. Duplicate rows are each encoded,
    and empty input gives empty output. Other columns pass through, including nulls; an existing `token_ids` column is
    replaced.
    """
    vocabulary = _Vocabulary(docs.sparkSession, ranks)
    words = docs.select(explode(split_words(text_or_empty(), pattern)).alias("word"))
    cache_df = _build_word_cache(words, vocabulary, shared_words)
    single_row_cache = cache_df.agg(
        sort_array(collect_list(struct(*cache_df.columns))).alias("buckets")
    )

    def encode_text(text: Column, cache: Column, *lookups: Column) -> Column:
        doc_words = split_words(coalesce(text, lit("")), pattern)
        return _encode_with_cache(
            doc_words, cache, row_count(cache_df), _WordEncoder(vocabulary, *lookups)
        )

    return _with_derived_column(
        docs, "text", "token_ids", [single_row_cache, *vocabulary.tables], encode_text
    )


def decode(
    encoded: DataFrame, ranks: dict[bytes, int], column: str = "decoded"
) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column. Cast it to a string to get the text.

    An empty array decodes to empty bytes and a null array to null. Null and out-of-vocabulary ids are skipped. Rows and
    other columns pass through as in `encode`; an existing `decoded` column is replaced. `column` is currently ignored.
    """

    def decode_ids(token_ids: Column, tokens: Column) -> Column:
        return array_join(
            transform(token_ids, lambda token_id: get(tokens, token_id)), ""
        ).cast("binary")

    return _with_derived_column(
        encoded,
        "token_ids",
        "decoded",
        [_inline_table(encoded.sparkSession, _token_bytes_literal(ranks))],
        decode_ids,
    )
