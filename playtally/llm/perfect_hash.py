"""Minimal perfect hashing of 128-bit keys using a cascade of bit arrays (BBHash).

Each level allocates two bits per remaining key. Keys that hash to a unique position set that bit,
and colliding keys move to the next level. A key's slot is the rank of its bit, i.e. the number of
set bits before it. This uses about 3.3 bits per key (Limasset, Rizk, Chikhi and Peterlongo, "Fast
and scalable minimal perfect hashing for massive key sets", 2017).

Keys are the rows of a two-column array of well-mixed unsigned 64-bit integers.
"""

from __future__ import annotations

import numpy as np

from playtally.llm.arrays import HASH_MULTIPLIER, sizes_to_bounds


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = (keys[:, 0] + np.uint64(level)) * HASH_MULTIPLIER
    hashes = (hashes ^ (hashes >> 32) ^ keys[:, 1]) * HASH_MULTIPLIER
    return ((hashes ^ (hashes >> 32)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps a fixed set of n keys to slots 0 to n - 1 without collisions."""

    def __init__(self, level_sizes: list[int], bits: bytes) -> None:
        self.level_sizes, self.bits = level_sizes, bits
        self._words = np.frombuffer(bits, "<u8")
        self._set_before = sizes_to_bounds(np.bitwise_count(self._words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash from `keys`, which must be unique."""
        sizes, levels = [], []
        while len(keys):
            if len(sizes) == 64:
                raise ValueError("the keys of a perfect hash must differ")
            size = -(-len(keys) // 32) * 64
            positions = _hash_positions(keys, len(sizes), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(is_unique, bitorder="little").tobytes())
            keys = keys[~is_unique[positions]]
        return cls(sizes, b"".join(levels))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot for each key. Unknown keys return -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        offset = 0
        for level, size in enumerate(self.level_sizes):
            word_idx, bit_idx = np.divmod(
                offset + _hash_positions(keys[pending], level, size), 64
            )
            shifted_word = self._words[word_idx] << (63 - bit_idx).astype(np.uint64)
            is_set = shifted_word >> 63 == 1
            rank = self._set_before[word_idx] + np.bitwise_count(shifted_word) - 1
            slots[pending[is_set]] = rank[is_set]
            pending, offset = pending[~is_set], offset + size
        return slots
