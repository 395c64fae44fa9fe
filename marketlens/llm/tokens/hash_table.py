"""A compact hash table with vectorized construction and lookup."""

import numpy as np

MISSING = np.iinfo(np.int32).max

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class HashTable:
    """Maps distinct 64-bit `keys` to 32-bit `values` using linear probing, at 12 bytes per slot."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._bits = len(keys).bit_length() + 2
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, MISSING, np.int32)
        slots = self._home_slots(keys)
        while len(keys):
            is_free = self._values[slots] == MISSING
            # When keys collide on a free slot, one is inserted and the rest probe the next slot.
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = (slots[~inserted] + 1) % len(self._keys)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or `MISSING` if the key is absent."""
        slots = self._home_slots(keys)
        values = self._values[slots]
        pending = np.flatnonzero((self._keys[slots] != keys) & (values != MISSING))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self._keys)
            values[pending] = self._values[next_slots]
            pending = pending[
                (self._keys[next_slots] != keys[pending]) & (values[pending] != MISSING)
            ]
        return values

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * _HASH_MULTIPLIER >> (64 - self._bits)).view(np.int64)
