"""A minimal perfect hash of 128-bit keys, in about three bits per key (Limasset et al., 2017)."""

from itertools import pairwise

import numpy as np

from bankstrata.llm.batches import sizes_to_offsets

_WORD_BITS = np.uint64(64)
_ONE = np.uint64(1)
_BITS_PER_KEY = 2
# The multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class PerfectHash:
    """Maps n keys to slots 0 to n - 1 without storing them. Each key is a row of two uint64 words.

    Each level is a bit array. A key sets its bit in the first level where it does not collide with
    another remaining key. Its slot is the rank of that bit: the number of set bits before it.
    """

    def __init__(self, level_words: np.ndarray, words: np.ndarray) -> None:
        self.level_words = level_words
        self.words = words
        self._levels = list(pairwise(sizes_to_offsets(level_words).tolist()))
        self._before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build a perfect hash of `keys`, which must be unique."""
        levels = []
        while len(keys):
            if len(levels) == 200:
                raise ValueError("The keys of a perfect hash must all differ")
            num_bits = 64 * -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_position(keys, len(levels), num_bits).astype(np.int64)
            collision_free = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(collision_free, bitorder="little").view("<u8"))
            keys = keys[~collision_free[positions]]
        level_words = np.array([len(level) for level in levels], np.int64)
        return cls(level_words, np.concatenate([np.empty(0, np.uint64), *levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. Unknown keys get an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(self._levels):
            if not len(pending):
                break
            word_idx, bit = np.divmod(
                _bit_position(keys[pending], level, 64 * (end - start)), _WORD_BITS
            )
            word_idx = start + word_idx.astype(np.int64)
            word = self.words[word_idx]
            is_set = (word >> bit & _ONE).astype(bool)
            rank = self._before[word_idx] + np.bitwise_count(
                word & ((_ONE << bit) - _ONE)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
        return slots


def _bit_position(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return _mix(keys[:, 0] ^ _mix(keys[:, 1] + np.uint64(level))) % np.uint64(num_bits)


def _mix(words: np.ndarray) -> np.ndarray:
    words = (words ^ words >> np.uint64(30)) * _MIX_MULTIPLIERS[0]
    words = (words ^ words >> np.uint64(27)) * _MIX_MULTIPLIERS[1]
    return words ^ words >> np.uint64(31)
