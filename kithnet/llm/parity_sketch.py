"""Parity sketches of shingle sets, and blocking keys on which similar sets are guaranteed to collide.

Each shingle flips one bit of its set's sketch, so the Hamming distance of two sketches is at most the size of their
sets' symmetric difference. A sketch is split into eight-bit blocks, each keyed by the XOR of its shingle hashes. Sets
that differ in at most d shingles differ in at most d blocks. So if all sets sort their blocks in one global order, two
similar sets share a key among their first d + 1, and one more for each *spare* key both emit beyond that prefix. This
combines the pigeonhole signatures of Arasu, Ganti and Kaushik (2006) with the extended prefix filtering of Wang, Li
and Feng (2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kithnet.llm.batches import Words, lists, to_struct_array, mix_hashes

BLOCK_BITS = 8

SKETCH_SCHEMA = (
    "n_shingles long, fingerprint binary, "
    "bands array<struct<band: int, spare: int, sketch: array<long>, keys: array<long>>>"
)


def _long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return lists(values, np.array([len(array) for array in arrays], np.int32))


@dataclass(frozen=True)
class ParityScheme:
    """A sketching scheme for sets of `width`-word shingles, with a Jaccard threshold of `shared` / `total`.

    Sets are sketched per size band, where band b holds the sizes of bit length b. Two sets are compared in the band of
    the smaller one, so each set is also sketched in the bands of the smaller sets it could match.
    """

    width: int
    shared: int
    total: int

    @classmethod
    def of(cls, width: int, threshold: float) -> "ParityScheme":
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold lies above 0 and at most at 1"
            )
        return cls(
            width, *Fraction(threshold).limit_denominator(1_000_000).as_integer_ratio()
        )

    def smallest_partner(self, size: int) -> int:
        return -(-size * self.shared // self.total)

    def largest_partner(self, size: int) -> int:
        return size * self.total // self.shared

    def max_difference(self, size: int, other_size: int) -> int:
        """Return the largest symmetric difference at which sets of these sizes still meet the threshold."""
        return (
            (size + other_size)
            * (self.total - self.shared)
            // (self.total + self.shared)
        )

    def spare_keys(self, size: int) -> int:
        return self.max_difference(size, size) // 4 + 2

    def blocks(self, band: int) -> int:
        """Return the band's block count: its longest key prefix plus headroom, rounded up to whole 64-bit words."""
        max_size = (1 << band) - 1
        max_match_size = self.largest_partner(max_size)
        max_prefix_length = (
            self.max_difference(max_size, max_match_size)
            + 1
            + self.spare_keys(max_match_size)
        )
        return 8 * (max_prefix_length // 7 + 1)

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct shingle hashes. A text of fewer than `width` words is one shingle."""
        words = Words(pc.ascii_lower(texts))
        hashes = words.window_hashes(self.width)
        for start, count in zip(
            (np.cumsum(words.counts) - words.counts).tolist(), words.counts.tolist()
        ):
            shingles = np.sort(
                hashes[start : start + max(count - self.width + 1, min(count, 1))]
            )
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )

    def sets(self, texts: pa.Array) -> pa.ListArray:
        return _long_lists(list(self.shingle_sets(texts)))

    def sketch(self, shingles: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a set's sketch and prefix keys for a band. The fullest blocks come first, as their keys are rarest."""
        size, n_blocks = len(shingles), self.blocks(band)
        bit_indices = ((shingles >> 32) * (n_blocks * BLOCK_BITS) >> 32).view(np.int64)
        sketch = np.packbits(
            np.bincount(bit_indices, minlength=n_blocks * BLOCK_BITS) & 1
        ).view(np.uint64)
        block_indices = bit_indices // BLOCK_BITS
        keys = np.arange(band << 32, (band << 32) + n_blocks, dtype=np.uint64)
        np.bitwise_xor.at(keys, block_indices, shingles)
        # A key's high bits encode how many shingles short of seven its block is, so fuller blocks sort first.
        sort_rank = np.maximum(
            7 - np.bincount(block_indices, minlength=n_blocks), 0
        ).view(np.uint64)
        keys = np.sort(sort_rank << 61 | mix_hashes(keys) >> 3)
        max_match_size = (
            self.largest_partner(size) if band == size.bit_length() else (1 << band) - 1
        )
        return (
            sketch,
            keys[
                : self.max_difference(size, max_match_size) + 1 + self.spare_keys(size)
            ],
        )

    def sketches(self, texts: pa.Array) -> pa.StructArray:
        """Return a `SKETCH_SCHEMA` struct per text. Dropping up to `spare` of a band's keys never loses a match."""
        sizes, fingerprints, band_counts, bands, spare_counts, sketches, keys = (
            [] for _ in range(7)
        )
        for shingles in self.shingle_sets(texts):
            size = len(shingles)
            min_match_size = self.smallest_partner(size)
            # A set that can only match exact duplicates needs no keys, because those share its fingerprint.
            can_match_inexactly = (
                self.largest_partner(size) > size or min_match_size < size
            )
            band_range = (
                range(min_match_size.bit_length(), size.bit_length() + 1)
                if can_match_inexactly
                else ()
            )
            sizes.append(size)
            fingerprints.append(xxhash.xxh3_128_digest(shingles))
            band_counts.append(len(band_range))
            for band in band_range:
                sketch, prefix_keys = self.sketch(shingles, band)
                bands.append(band)
                spare_counts.append(self.spare_keys(min_match_size))
                sketches.append(sketch)
                keys.append(prefix_keys)
        band_structs = to_struct_array(
            band=np.array(bands, np.int32),
            spare=np.array(spare_counts, np.int32),
            sketch=_long_lists(sketches),
            keys=_long_lists(keys),
        )
        return to_struct_array(
            n_shingles=np.array(sizes),
            fingerprint=pa.array(fingerprints),
            bands=lists(band_structs, np.array(band_counts)),
        )
