"""Small array routines for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``counts[i]`` consecutive numbers from each ``starts[i]``, one run after the other."""
    bounds = counts_to_offsets(counts)
    return np.repeat(starts - bounds[:-1], counts) + np.arange(bounds[-1])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """For each element of several consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(counts)), counts)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows starts, and where the last one ends."""
    changes = np.ones(len(columns[0]) + 1, np.bool_)
    changes[1:-1] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changes)


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items. Without its last item, each is smaller than the limit."""
    return (
        slice(start, end)
        for start, end in pairwise(
            find_run_boundaries(counts_to_offsets(sizes)[:-1] // limit).tolist()
        )
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers. Sorting keys packed with their positions beats ``argsort``."""
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.int64) << position_bits
    packed |= np.arange(len(keys))
    packed.sort()
    return packed & (2**position_bits - 1)


class LinearProbingTable:
    """A hash table with linear probing that gives each of up to ``capacity`` 64-bit hashes a slot of its own."""

    def __init__(self, capacity: int):
        self.size = 2 << max(capacity - 1, 1).bit_length()
        self._keys = np.zeros(self.size, np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash. One that was never added gets an unused slot."""
        hashes = hashes.view(np.int64)
        slots = hashes & (self.size - 1)
        pending = np.flatnonzero(self._keys[slots] != hashes)
        while len(pending):
            held = self._keys[slots[pending]]
            pending = pending[np.flatnonzero((held != 0) & (held != hashes[pending]))]
            slots[pending] = (slots[pending] + 1) & (self.size - 1)
        return slots

    def add(self, hashes: np.ndarray) -> np.ndarray:
        """The slot of each hash, after new ones have been given one."""
        hashes = hashes.view(np.int64)
        slots = self.find(hashes)
        pending = np.flatnonzero(self._keys[slots] != hashes)
        while len(pending):
            self._keys[slots[pending]] = hashes[pending]
            pending = pending[self._keys[slots[pending]] != hashes[pending]]
            slots[pending] = self.find(hashes[pending])
        return slots


class HashLookup:
    """Values by 64-bit hashes. Any other hash has the value ``missing``."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, missing: float = 0):
        self._slots = LinearProbingTable(len(hashes))
        self._values = np.full(self._slots.size, missing, values.dtype)
        self._values[self._slots.add(hashes)] = values

    def __getitem__(self, hashes: np.ndarray) -> np.ndarray:
        return self._values[self._slots.find(hashes)]
