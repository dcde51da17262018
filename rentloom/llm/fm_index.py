"""FM-index (Ferragina and Manzini, 2000) over one size-bounded shard. All operations are vectorized over queries."""

from __future__ import annotations

import numpy as np

from rentloom.llm.arrays import counts_to_offsets, find_run_boundaries, stable_argsort

SAMPLE_RATE = 16


class BitVector:
    """Packed bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        self._ones_before = counts_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - int(self._ones_before[-1])

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_index = positions >> 6
        low_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._ones_before[word_index] + np.bitwise_count(
            self._words[word_index] & low_mask
        )


class WaveletTree:
    """Pointerless, level-wise wavelet tree (Claude and Navarro, 2012), built from the least significant bit up.

    This layout leaves the last level sorted by symbol. Following a symbol's bits from a position gives the number
    of smaller symbols in the sequence plus the symbol's rank at that position, which is the FM-index LF mapping.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def leaf_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index for each position, following ``symbols`` or, if omitted, the symbol stored there."""
        for level, bits in enumerate(self._levels):
            go_right = bits[positions] if symbols is None else symbols >> level & 1
            ones = bits.rank(positions)
            positions = np.where(go_right, bits.zeros + ones, positions - ones)
        return positions


class FmIndex:
    """Phrase index over positive integer symbols, backed by a Burrows-Wheeler transform and a sampled suffix array."""

    def __init__(self, symbols: np.ndarray, sample_rate: int = SAMPLE_RATE):
        text = np.append(symbols, 0).astype(
            np.min_scalar_type(int(symbols.max(initial=0)))
        )
        suffix_array = _build_suffix_array(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        sample_mask = np.zeros(len(text), np.bool_)
        sample_mask[::sample_rate] = True
        sampled_rows = sample_mask[suffix_array]
        self._is_sampled = BitVector(sampled_rows)
        self._samples = suffix_array.compress(sampled_rows)
        self._size = len(text)

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the half-open range of suffix array rows that match each phrase ``symbols[end - length : end]``.

        Backward search narrows each range one symbol at a time. Symbol 0 marks a symbol absent from the shard.
        """
        ranges = np.tile([[0], [self._size]], len(ends))
        unknown_prefix_sum = counts_to_offsets(symbols == 0)
        ranges[1, unknown_prefix_sum[ends] > unknown_prefix_sum[ends - lengths]] = 0
        for step in range(int(lengths.max(initial=0))):
            active = np.flatnonzero((ranges[0] < ranges[1]) & (lengths > step))
            ranges[:, active] = self._transform.leaf_rank(
                ranges[:, active], symbols[ends[active] - step - 1]
            )
        return ranges

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each row's suffix, applying the LF mapping until a sampled row is reached."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(pending):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._transform.leaf_rank(rows[~is_sampled])
            steps = steps + 1
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    ``text`` must end with a unique sentinel that is smaller than every other symbol.
    """
    suffix_array = np.arange(len(text))
    tied_rows = np.arange(len(text))
    ranks = text.astype(np.int64)
    base = max(len(text), int(text.max()) + 1)
    prefix_length = 1
    while len(tied_rows):
        tied_suffixes = suffix_array[tied_rows]
        keys = ranks[tied_suffixes] * base + ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        order = stable_argsort(keys)
        bounds = find_run_boundaries(keys[order])
        run_lengths = np.diff(bounds)
        suffix_array[tied_rows] = tied_suffixes = tied_suffixes[order]
        ranks[tied_suffixes] = np.repeat(tied_rows[bounds[:-1]], run_lengths)
        tied_rows = tied_rows.compress(np.repeat(run_lengths > 1, run_lengths))
        prefix_length = 2 * prefix_length
    return suffix_array
