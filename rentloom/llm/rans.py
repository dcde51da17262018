"""A static, interleaved range asymmetric numeral systems (rANS) coder (Duda, 2013; Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i % num_lanes``. Each lane has a 63-bit state, and all lanes share
one stream of 32-bit words, so each coding step is vectorized across the lanes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np

from rentloom.llm.arrays import counts_to_offsets, counts_to_segment_ids

MAX_LANES = 2048
CHECKPOINT_STEPS = 512

_STATE_LOWER_BOUND = 1 << 31


class FrequencyTable:
    """Symbol frequencies normalized to sum to a power of two. A symbol with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.int64)
        self.starts = counts_to_offsets(frequencies)
        self.bits = int(self.starts[-1]).bit_length() - 1

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Build a table from raw symbol counts.

        Every observed symbol gets one slot. The remaining slots are allocated in proportion to the counts, and
        any rounding remainder goes to the most frequent symbol.
        """
        num_observed = int(np.count_nonzero(counts))
        num_slots = 1 << max(16, num_observed.bit_length() + 4)
        frequencies = (counts > 0) + (
            counts / max(counts.sum(), 1) * (num_slots - num_observed)
        ).astype(np.int64)
        frequencies[counts.argmax()] += num_slots - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def symbol_of_slot(self) -> np.ndarray:
        return counts_to_segment_ids(self.frequencies).astype(np.uint32)


@dataclass(frozen=True)
class EncodedSymbols:
    """Encoded symbols, with a checkpoint every ``steps`` steps from which decoding can start.

    Checkpoint ``c`` consists of the lane states, ``states[c]``, and an offset into ``words``, ``positions[c]``.
    """

    count: int
    steps: int
    states: np.ndarray
    positions: np.ndarray
    words: np.ndarray


def encode(
    symbols: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = MAX_LANES,
    checkpoint_steps: int = CHECKPOINT_STEPS,
) -> EncodedSymbols:
    """Encode the symbols in reverse, so that they decode in their original order."""
    num_lanes = min(max_lanes, len(symbols) // checkpoint_steps + 1)
    states = np.full(num_lanes, _STATE_LOWER_BOUND, np.int64)
    emitted = [np.zeros(0, np.uint32)]
    emitted_count = 0
    checkpoint_states = []
    checkpoint_counts = []
    for offset in reversed(range(0, len(symbols), num_lanes)):
        step_symbols = symbols[offset : offset + num_lanes].astype(np.intp)
        state = states[: len(step_symbols)]
        frequency = table.frequencies[step_symbols]
        if not frequency.all():
            raise ValueError("A symbol is missing from the frequency table.")
        renorm_lanes = np.flatnonzero(state >> (63 - table.bits) >= frequency)
        emitted.append(state[renorm_lanes].astype(np.uint32))
        emitted_count += len(renorm_lanes)
        state[renorm_lanes] >>= 32
        state += (
            state // frequency * ((1 << table.bits) - frequency)
            + table.starts[step_symbols]
        )
        if offset % (num_lanes * checkpoint_steps) == 0:
            checkpoint_states.append(states.copy())
            checkpoint_counts.append(emitted_count)
    checkpoints = np.array(checkpoint_states[::-1], np.int64).reshape(-1, num_lanes)
    positions = emitted_count - np.array(checkpoint_counts[::-1], np.int64)
    return EncodedSymbols(
        len(symbols),
        checkpoint_steps,
        checkpoints,
        positions,
        np.concatenate(emitted[::-1]),
    )


def decode(
    encoded: EncodedSymbols,
    table: FrequencyTable,
    start: int = 0,
    end: int | None = None,
) -> np.ndarray:
    """Decode the symbols in ``[start, end)``, beginning at the nearest checkpoint at or before ``start``."""
    end = encoded.count if end is None else end
    if start >= end:
        return np.zeros(0, np.uint32)
    num_lanes = encoded.states.shape[1]
    checkpoint, num_skipped = divmod(start, num_lanes * encoded.steps)
    states = encoded.states[checkpoint].copy()
    position = encoded.positions[checkpoint]
    decoded = []
    for offset in range(start - num_skipped, end, num_lanes):
        state = states[: encoded.count - offset]
        slot = state & ((1 << table.bits) - 1)
        decoded.append(table.symbol_of_slot[slot])
        step_symbols = decoded[-1].astype(np.intp)
        state[:] = (
            table.frequencies[step_symbols] * (state >> table.bits)
            + slot
            - table.starts[step_symbols]
        )
        renorm_lanes = np.flatnonzero(state < _STATE_LOWER_BOUND)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | encoded.words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    return np.concatenate(decoded)[num_skipped : num_skipped + end - start]
