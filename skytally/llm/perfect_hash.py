"""A minimal perfect hash function for 64-bit keys (Limasset, Rizk, Chikhi and Peterlongo, 2017).

Keys are hashed into a bit array with two bits per key. A key with no collision sets its bit, and
colliding keys are rehashed at the next level. A key's slot is its rank, the number of set bits
before its own. This takes about 3.3 bits per key and 1.6 probes per lookup on average.
"""

import numpy as np

from skytally.llm.batches import sizes_to_offsets, splitmix64_mix

_BITS_PER_KEY = 2


def _hash_to_bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(keys.view(np.uint64)) + np.uint64(level))
        % num_bits
    ).astype(np.int64)


class PerfectHash:
    """Maps the n keys that it was built from onto 0 to n - 1."""

    def __init__(self, level_bits: np.ndarray, words: np.ndarray):
        self._level_bits, self._words = level_bits, words
        self._set_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        if np.any(np.diff(np.sort(keys)) == 0):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys) or not levels:
            num_bits = 64 * (_BITS_PER_KEY * len(keys) // 64 + 1)
            positions = _hash_to_bit_positions(keys, len(levels), num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        return cls(np.array([len(level) for level in levels], "<u8"), words)

    @classmethod
    def from_bytes(cls, data: bytes) -> "PerfectHash":
        values = np.frombuffer(data, "<u8")
        return cls(*np.split(values[1:], [int(values[0])]))

    def to_bytes(self) -> bytes:
        """Serialize as little-endian uint64: level count, bits per level, then the bit arrays."""
        header = len(self._level_bits).to_bytes(8, "little")
        return header + self._level_bits.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, num_bits in enumerate(self._level_bits.tolist()):
            if not len(pending):
                break
            word_index, bit_index = np.divmod(
                level_offset + _hash_to_bit_positions(keys[pending], level, num_bits),
                64,
            )
            word = self._words[word_index]
            mask = np.uint64(1) << bit_index.astype(np.uint64)
            is_set = word & mask != 0
            ranks = self._set_before[word_index] + np.bitwise_count(
                word & (mask - np.uint64(1))
            )
            slots[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + num_bits
        return slots
