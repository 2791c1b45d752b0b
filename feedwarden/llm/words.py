"""The words of a batch of texts as NumPy arrays, for use inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of unsigned 64-bit integers in which each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit hash for every run of ``width`` consecutive ``hashes``."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count].copy()
    for place in range(1, width):
        windows *= GOLDEN_RATIO
        windows += hashes[place : place + count]
    return windows


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of the given sizes begin, followed by where the last one ends."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def iter_blocks(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch between texts, so that working memory follows the block or the longest text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    firsts = np.flatnonzero(np.diff(starts // BLOCK_BYTES, prepend=-1)).tolist()
    return map(slice, firsts, [*firsts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """Runs of anything but ASCII white space; text ``i`` has ``codes[bounds[i]:bounds[i + 1]]``.

    A code is a place in ``vocabulary``, so work on a word is done once however often it occurs.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts, none of which is null."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.flatten()
        encoded = pc.dictionary_encode(pieces)
        blanks = np.flatnonzero(pc.binary_length(pieces).to_numpy() == 0)
        bounds = split.offsets.to_numpy()
        codes = np.delete(encoded.indices.to_numpy(), blanks)
        return cls(encoded.dictionary, codes, bounds - np.searchsorted(blanks, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def sum_per_text(self, per_word: np.ndarray) -> np.ndarray:
        """Add up whole numbers that are given for each word."""
        return np.diff(sizes_to_offsets(per_word)[self.bounds])
