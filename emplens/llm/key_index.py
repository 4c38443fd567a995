"""A minimal perfect hash over 64-bit document keys, as plain numpy arrays.

Keys are hashed into a bit array; a key alone on its bit is settled, the others go on to a
smaller array, until none is left. The number of set bits before a key's bit is its slot, so
``n`` keys fill the slots 0 to ``n - 1`` exactly and a lookup costs a few memory reads
however many keys there are. A stored fingerprint tells keys that were never indexed.
"""

from __future__ import annotations

import numpy as np

#: Bits of each level per key that is left; more bits settle more keys at once.
BITS_PER_KEY = 2


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hashes of ``keys`` (int64) for a seed: multiply and shift, the usual finaliser of integer hashes."""
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class KeyIndex:
    """Maps each of a set of distinct keys to its own slot in constant time."""

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray):
        self.levels, self.fingerprints = levels, fingerprints
        settled = np.cumsum([0, *(int(np.bitwise_count(bits).sum()) for bits in levels)])
        self._before = [start + np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
                        for start, bits in zip(settled, levels)]

    @classmethod
    def build(cls, keys: np.ndarray) -> KeyIndex:
        """Index distinct int64 ``keys``."""
        levels, left = [], keys
        while len(left):
            size = -(-BITS_PER_KEY * len(left) // 64) * 64
            places = (mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[places]]
        index = cls(levels, np.zeros(len(keys), np.uint32))
        index.fingerprints[index._places(keys)] = cls._fingerprint(keys)
        return index

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys, -1) >> np.uint64(32)).astype(np.uint32)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        slots, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, bits in enumerate(self.levels):
            places = mixed(keys[left], level) % np.uint64(64 * len(bits))
            word, bit = (places >> np.uint64(6)).astype(np.int64), places & np.uint64(63)
            found = (bits[word] >> bit) & np.uint64(1) == 1
            lower = bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
            slots[left[found]] = (self._before[level][word] + np.bitwise_count(lower))[found]
            left = left[~found]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, -1 for keys whose fingerprint is not the stored one."""
        slots = self._places(keys)
        if not len(self.fingerprints):
            return slots
        return np.where((slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys)), slots, -1)
