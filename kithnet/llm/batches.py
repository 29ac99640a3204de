"""Array helpers for operators that process Arrow batches of text on the executors."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Batches are processed in slices of about this size to bound the per-word and per-character arrays.
SLICE_BYTES = 1 << 20


def slices(
    values: pa.Array, sizes: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split an array into contiguous slices whose element sizes sum to about `target_size`."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // target_size
    boundaries = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    return (values[start:end] for start, end in pairwise(boundaries))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column, treating nulls as empty strings."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slices(batch, pc.binary_length(batch)):
                yield func(texts.fill_null("").cast(pa.string()))

    # Mark the UDF nondeterministic so the optimizer doesn't copy it into a downstream filter and evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.cumulative_sum(counts, dtype=np.int32, include_initial=True), values
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_numpy(strings.cast(pa.binary()))),
        np.uint64,
        len(strings),
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    hashes = (hashes ^ (hashes >> 32)) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> 29)


class Words:
    """The flattened, dictionary-encoded words of a batch of texts, split on ASCII whitespace.

    `distinct` is the dictionary. For each word, `codes` holds its dictionary index and `owners` the index of its text.
    `counts` holds the word count of each text.
    """

    def __init__(self, texts: pa.Array):
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(self.distinct).to_numpy() > 0)[codes]
        self.codes = codes[is_word]
        self.owners = pc.list_parent_indices(word_lists).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    def total(self, word_values: pa.Array) -> np.ndarray:
        """Sum `word_values`, one integer or boolean per entry of `distinct`, over the words of each text."""
        return np.bincount(
            self.owners, to_numpy(word_values)[self.codes], len(self.counts)
        ).astype(np.int64)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.distinct)[self.codes]

    def following(self) -> np.ndarray:
        """Return the number of words after each word in its text."""
        return np.cumsum(self.counts)[self.owners] - np.arange(len(self.owners)) - 1

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the n-gram of `width` words starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        num_following = self.following()
        ngrams = hashes.copy()
        for step in range(1, width):
            np.copyto(
                ngrams[:-step],
                mix_hashes(ngrams[:-step]) + hashes[step:],
                where=num_following[:-step] >= step,
            )
        return mix_hashes(ngrams)

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Count the words in each text covered by an n-gram of `width` words that repeats within that text."""
        starts = np.flatnonzero(self.following() >= width - 1)
        ngram_keys = self.window_hashes(width)[starts] + self.owners[starts].astype(
            np.uint64
        )
        ngram_codes = pa.array(ngram_keys).dictionary_encode().indices.to_numpy()
        covered = np.zeros(len(self.owners), bool)
        covered[
            starts[np.bincount(ngram_codes)[ngram_codes] > 1, None] + np.arange(width)
        ] = True
        return np.bincount(self.owners[covered], minlength=len(self.counts))


class Lines:
    """The flattened lines of a batch of texts, split on line feeds. `owners` holds the index of each line's text."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        self.lines = line_lists.flatten()
        self.owners = pc.list_parent_indices(line_lists).to_numpy()
        self.has_word = (
            pc.binary_length(pc.ascii_trim_whitespace(self.lines)).to_numpy() > 0
        )
        self._texts = len(texts)

    def total(self, line_values: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, line_values, self._texts).astype(np.int64)

    def repeats(self) -> np.ndarray:
        """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
        line_keys = (
            self.owners * len(self.lines)
            + self.lines.dictionary_encode().indices.to_numpy()
        )
        is_duplicate = self.has_word.copy()
        is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
        return is_duplicate

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by `keep_mask`."""
        return pc.binary_join(
            lists(self.lines.filter(keep_mask), self.total(keep_mask)), "\n"
        )
