"""A fixed-size hash table for pre-token keys, with vectorized batch lookups."""

from functools import reduce

import numpy as np

from wattfold.llm.pretokens import KEY_WORDS

# Odd multipliers with well-mixed bits, one per key word. The high bits of the dot product select the slot.
HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class DirectMappedCache:
    """Maps up to ``2**bits`` keys to positive values.

    Each key hashes to exactly one slot. Full keys are compared, so a collision causes a cache
    miss and never returns a wrong value.
    """

    def __init__(self, bits: int, dtype: type = np.uint8):
        self._bits = bits
        self.keys = np.zeros((1 << bits, KEY_WORDS), np.uint64)
        self.values = np.zeros(1 << bits, dtype)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or 0 on a cache miss."""
        slots = self._slots(keys)
        return self.values[slots] * self._holds(slots, keys)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert key-value pairs, evicting any existing entries in their slots."""
        slots = self._slots(keys)
        self.keys[slots] = keys
        is_stored = self._holds(slots, keys)
        self.values[slots[is_stored]] = values[is_stored]

    def vote(self, keys: np.ndarray, votes: np.ndarray) -> None:
        """Run a weighted majority vote per slot so that frequent keys end up cached.

        A cached key's value is its vote margin over colliding keys. When that goes negative, one of them replaces it.
        """
        slots, size = self._slots(keys), len(self.values)
        self.values += np.bincount(
            slots, np.where(self._holds(slots, keys), votes, -votes), size
        ).astype(np.int64)
        candidates = np.flatnonzero(self.values[slots] < 0)
        slots = slots[candidates]
        keys = keys.take(candidates, axis=0)
        votes = votes[candidates]
        self.keys[slots] = keys
        new_key_votes = np.bincount(slots, votes * self._holds(slots, keys), size)
        self.values[slots] = np.minimum(-self.values[slots], new_key_votes[slots])

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the cached keys and their values."""
        return self.keys[self.values > 0], self.values[self.values > 0]

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys @ HASH_MULTIPLIERS >> (64 - self._bits)).view(np.int64)

    def _holds(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return _equal_rows(self.keys.take(slots, axis=0), keys)


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group equal keys, returning one representative index per group and the group id of each key."""
    order = np.argsort(keys @ HASH_MULTIPLIERS)
    sorted_keys = keys.take(order, axis=0)
    is_group_start = np.ones(len(keys), bool)
    is_group_start[1:] = ~_equal_rows(sorted_keys[1:], sorted_keys[:-1])
    group_ids = np.empty(len(keys), np.int64)
    group_ids[order] = np.cumsum(is_group_start) - 1
    return order[is_group_start], group_ids


def _equal_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # Reducing column by column is several times faster than ``all`` along such a short axis.
    return reduce(np.logical_and, (left == right).T)
