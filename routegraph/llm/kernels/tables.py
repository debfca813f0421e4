"""A fixed-size hash table with vectorised lookups and inserts for 64-bit hashes."""

from __future__ import annotations

import numpy as np

MISSING = -1


class HashTable:
    """A direct-mapped table from hashes to small non-negative integers.

    The low bits of a hash select its slot, and a collision evicts the existing entry.
    """

    def __init__(self, slot_bits: int) -> None:
        self._keys = np.zeros(1 << slot_bits, np.uint64)
        self._values = np.full(1 << slot_bits, MISSING, np.int32)

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each hash, or ``MISSING`` if it is absent."""
        slots = self._slots(hashes)
        return np.where(
            self._keys.take(slots) == hashes, self._values.take(slots), MISSING
        )

    def put(self, hashes: np.ndarray, values: np.ndarray) -> None:
        """Store a value for each hash. If several hashes map to the same slot, only the last is kept."""
        slots = self._slots(hashes)
        self._keys[slots], self._values[slots] = hashes, values

    def clear(self) -> None:
        """Remove all entries."""
        self._values.fill(MISSING)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._keys) - 1)
