"""Shingle sets and their min-max signatures (Ji et al., "Min-Max Hash for Jaccard Similarity").

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity, and likewise the same maximum, so each permutation yields two unbiased samples. They
are drawn without replacement, so their mean has lower variance than that of two minima.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedwarden.llm.words import Words, mix64, window_hashes

# Sized so that a batch of shingles under all permutations fits in the CPU cache.
_SHINGLE_BATCH_SIZE = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles, A-Z lowercased, as sorted 64-bit hashes.

    A text with fewer than ``width`` words is a single shingle, and a text with no words has none.
    """
    words = Words.of(pc.ascii_lower(texts))
    vocabulary_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64
    )[words.codes]
    return [
        (
            _deduplicate_sorted(window_hashes(hashes, min(width, len(hashes))))
            if len(hashes)
            else hashes
        )
        for hashes in np.split(word_hashes, words.bounds[1:-1])
    ]


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sorted sets."""
    merged = np.concatenate([left, right])
    merged.sort(kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap in which a bit is set if an odd number of shingles hash to it.

    Uses four to eight bits per shingle, packed into 64-bit words. The Hamming distance between two
    sketches is a lower bound on the size of the sets' symmetric difference. The word count is a
    power of two, so a longer sketch can be XOR-folded to the size of a shorter one.
    """
    num_bits = max(4 << len(shingles).bit_length(), 64)
    bit_indices = (shingles >> 32).astype(np.int64) % num_bits
    return np.packbits(np.bincount(bit_indices, minlength=num_bits) % 2).view(np.uint64)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values.sort()
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


@dataclass(frozen=True)
class LshBanding:
    """LSH scheme with ``bands`` bands, each hashing the min and max of ``permutations`` permutations."""

    bands: int
    permutations: int
    seed: int = 0

    @classmethod
    def finding(
        cls, similarity: float, false_negative_rate: float = 1e-6, permutations: int = 3
    ):
        """Choose enough bands to stay within ``false_negative_rate`` for pairs at ``similarity``."""
        band_miss_prob = max(1 - similarity ** (2 * permutations), false_negative_rate)
        return cls(
            math.ceil(math.log(false_negative_rate) / math.log(band_miss_prob)),
            permutations,
        )

    def signatures(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minima and maxima, with one row per set and one column per permutation."""
        num_hashes = self.bands * self.permutations
        coefficients = mix64(
            np.arange(2 * num_hashes, dtype=np.uint64)
            + np.uint64((self.seed << 32) + 1)
        )
        multipliers, offsets = coefficients.astype(np.uint32).reshape(2, num_hashes, 1)
        multipliers |= 1
        minima = np.full(
            (len(shingle_sets), num_hashes), np.iinfo(np.uint32).max, np.uint32
        )
        maxima = np.zeros_like(minima)
        for shingles, set_minima, set_maxima in zip(shingle_sets, minima, maxima):
            high_bits = (shingles >> 32).astype(np.uint32)
            for start in range(0, len(high_bits), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * high_bits[start : start + _SHINGLE_BATCH_SIZE]
                permuted += offsets
                np.minimum(set_minima, permuted.min(axis=1), out=set_minima)
                np.maximum(set_maxima, permuted.max(axis=1), out=set_maxima)
        return minima, maxima

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a signed 64-bit bucket id for each set and band."""
        minima, maxima = self.signatures(shingle_sets)
        minmax_hashes = mix64(minima.astype(np.uint64) << 32 | maxima)
        return (
            minmax_hashes.reshape(len(shingle_sets), self.bands, -1)
            .sum(axis=2)
            .view(np.int64)
        )
