"""Count tokens for a byte-level BPE tokenizer without materializing the tokens."""

import heapq
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    flatten,
    octet_length,
    size,
    split,
    transform,
)

from kithnet.llm.batches import slices, to_numpy
from kithnet.llm.corpus import text_or_empty
from kithnet.llm.vocabulary import MergeTable, split_words

# Size of each task's token count cache, and the number of words to dictionary-encode at a time.
WORD_CACHE_SIZE = 1 << 18
WORDS_PER_SLICE = 1 << 20


def merged_length(table: MergeTable, word: bytes) -> int:
    """Return a word's token count: its byte length minus the number of merges applied. Runs in O(n log n) time.

    Symbols form a linked list, and a heap orders adjacent pairs by rank, then position. Entries invalidated by an
    earlier merge are skipped when popped (lazy deletion).
    """
    merges = table.merges
    symbols = [None, *(table.byte_symbols[byte] for byte in word), None]
    prev_idx = list(range(-1, len(symbols)))
    next_idx = list(range(1, len(symbols) + 1))
    heap = [
        (merge, i)
        for i in range(1, len(word))
        if (merge := merges.get((symbols[i], symbols[i + 1])))
    ]
    heapq.heapify(heap)
    n_tokens = len(word)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_idx[left]
        if merges.get((symbols[left], symbols[right])) != merge:
            continue
        symbols[left], symbols[right] = merge[1], None
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        n_tokens -= 1
        for i in (prev_idx[left], left):
            if merge := merges.get((symbols[i], symbols[next_idx[i]])):
                heapq.heappush(heap, (merge, i))
    return n_tokens


def _total_token_count(table: MergeTable, words: Column) -> Column:
    def count_batch_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_length = lru_cache(WORD_CACHE_SIZE)(partial(merged_length, table))
        for batch in batches:
            for word_lists in slices(
                batch, pc.list_value_length(batch), WORDS_PER_SLICE
            ):
                encoded = word_lists.flatten().cast(pa.binary()).dictionary_encode()
                lengths = np.fromiter(
                    map(cached_length, to_numpy(encoded.dictionary)), np.int64
                )
                prefix_sums = np.cumulative_sum(
                    lengths[encoded.indices.to_numpy()], include_initial=True
                )
                offsets = word_lists.offsets.to_numpy()
                yield pa.array(np.diff(prefix_sums[offsets - offsets[0]]))

    return arrow_udf(count_batch_tokens, "long").asNondeterministic()(words)


def count_tokens(docs: DataFrame, table: MergeTable, limit: int = 512) -> DataFrame:
    """Add `n_bytes` (the text's UTF-8 size), `n_tokens` and `over_limit` (`n_tokens > limit`) to each row.

    No BOS or EOS token is added, and texts and words are never truncated. Each special token in a text counts as one
    token. Among pairs of equal rank, the leftmost is merged first. Requires no shuffle.

    Null or empty text has zero bytes and tokens. Duplicate rows are each counted, and empty input produces empty
    output. Other columns pass through, including nulls, unless an added column has the same name.
    """
    text = text_or_empty()
    if table.special_strings:
        longest_first = sorted(table.special_strings, key=len, reverse=True)
        special_pattern = "|".join(
            "".join(rf"\x{{{ord(char):x}}}" for char in token)
            for token in longest_first
        )
        parts = split(text, special_pattern)
    else:
        parts = array(text)
    words = flatten(transform(parts, lambda part: split_words(part)))
    counts = {
        "n_bytes": octet_length(text).cast("long"),
        "n_tokens": _total_token_count(table, words) + size(parts) - 1,
    }
    return docs.withColumns(counts).withColumn("over_limit", col("n_tokens") > limit)
