"""A minimal perfect hash function for 64-bit keys, using about 3.3 bits per key.

Keys are hashed into a bit array with two bits per key. Keys without a collision set their bit, and colliding keys
move to the next, smaller level. A key's slot is the rank of its bit, i.e. the number of set bits before it (Limasset
et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_keys(keys: np.ndarray, seed: int) -> np.ndarray:
    """Hash keys with SplitMix64. Each seed gives a different permutation of the 64-bit integers."""
    mixed = keys.astype(np.uint64) + np.uint64((seed + 1) * _GAMMA % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(_FIRST)
    mixed = (mixed ^ mixed >> 27) * np.uint64(_SECOND)
    return mixed ^ mixed >> 31


class PerfectHash:
    """Maps ``n`` distinct keys onto the slots 0 to ``n - 1``. Unknown keys map to an arbitrary slot or -1."""

    def __init__(self, level_sizes: np.ndarray, bits: np.ndarray):
        self.level_sizes, self.bits = level_sizes, bits
        self._set_before = lengths_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, pending_keys = [], np.unique(keys)
        while len(pending_keys) or not levels:
            size = 64 * (len(pending_keys) // 32 + 1)
            bit_indices = _hash_to_slots(pending_keys, len(levels), size)
            levels.append(np.bincount(bit_indices, minlength=size) == 1)
            pending_keys = pending_keys[~levels[-1][bit_indices]]
        bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels]), bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            word_index, bit_offset = np.divmod(
                level_start + _hash_to_slots(keys[pending], level, size), 64
            )
            prefix_bits = self.bits[word_index] << (63 - bit_offset).astype(np.uint64)
            is_set = (prefix_bits >> 63).astype(bool)
            slots[pending[is_set]] = (
                self._set_before[word_index] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
            if not len(pending):
                break
        return slots


def _hash_to_slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash_keys(keys, level + 1) % np.uint64(size)).astype(np.int64)
