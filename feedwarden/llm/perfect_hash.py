"""A sharded minimal perfect hash of 128-bit keys (Limasset et al., "Fast and Scalable Minimal
Perfect Hashing for Massive Key Sets", 2017).

A shard is a cascade of bit arrays. At each level, non-colliding keys set their bit and colliding
keys fall through to a smaller level. A key's slot is the number of set bits before its own, so n
keys map to slots 0 to n - 1 using a little over three bits per key. Keys are rows of two unsigned
64-bit integers.
"""

from collections.abc import Sequence

import numpy as np

from feedwarden.llm.words import sizes_to_offsets, mix64

_BITS_PER_KEY = 2


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's level sizes in bits and its packed 64-bit words. Keys must be unique."""
    levels = []
    while len(keys):
        num_bits = -(-len(keys) * _BITS_PER_KEY // 64) * 64
        positions = _places(keys, len(levels), np.uint64(num_bits))
        levels.append(np.bincount(positions, minlength=num_bits) == 1)
        keys = keys[~levels[-1][positions]]
    words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    return np.array([len(level) for level in levels], np.int64), words


def _places(keys: np.ndarray, level: int, sizes) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + np.uint64(level)) ^ keys[:, 1]) % sizes).astype(
        np.int64
    )


class PerfectHash:
    """A perfect hash with concatenated shards, so that one vectorised lookup covers them all."""

    def __init__(self, levels: Sequence[np.ndarray], words: np.ndarray):
        self.sizes = np.zeros((len(levels), max(map(len, levels), default=0)), np.int64)
        for row, sizes in zip(self.sizes, levels):
            row[: len(sizes)] = sizes
        self.starts = sizes_to_offsets(self.sizes.ravel())[:-1].reshape(
            self.sizes.shape
        )
        self.words = words
        self.set_before = sizes_to_offsets(np.bitwise_count(words))

    def slots(self, shards: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot, given its shard. Unknown keys return an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level in range(self.sizes.shape[1]):
            pending = pending[self.sizes[shards[pending], level] > 0]
            shard_level = shards[pending], level
            positions = _places(
                keys[pending], level, self.sizes[shard_level].astype(np.uint64)
            )
            word_idx, bit_idx = np.divmod(self.starts[shard_level] + positions, 64)
            prefix_bits = self.words[word_idx] << (63 - bit_idx).astype(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                self.set_before[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
        return slots
