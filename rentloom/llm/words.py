"""Words of a bounded chunk of texts, found and fingerprinted with array operations inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
import xxhash

from rentloom.llm.arrays import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)

# The bytes between words. All are ASCII, so cutting UTF-8 at them never splits a character.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32

Span = tuple[int, int]


class WordIndex:
    """The words of several UTF-8 texts, numbered through. Text ``i`` has ``bounds[i]`` up to ``bounds[i + 1]``.

    ``starts`` and ``ends`` are byte positions in ``data``. ``fold_case`` lower-cases A-Z and nothing else.
    """

    def __init__(
        self,
        texts: Sequence[bytes],
        separators: bytes = WHITESPACE,
        fold_case: bool = False,
    ):
        joined, self.text_starts = concat_texts(texts)
        self.data = joined.lower() if fold_case else joined
        inside = np.frombuffer(
            self.data.translate(bytes(code not in separators for code in range(256))),
            np.bool_,
        )
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts = edges[0::2] + 1
        self.ends = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """A 64-bit hash of each word, which is the same in every chunk."""
        return fingerprints(self.data, self.starts, self.ends)

    def without(self, text: int, spans: Iterable[Span]) -> bytes:
        """One of the texts with ascending, separate spans of its words cut out. What lies around them stays."""
        first = self.bounds[text]
        position = self.text_starts[text]
        kept = []
        for start, end in spans:
            kept.append(self.data[position : self.starts[first + start]])
            position = self.ends[first + end - 1]
        return b"".join([*kept, self.data[position : self.text_starts[text + 1] - 1]])


def concat_texts(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    """The texts with a space before each and padding behind the last, and where each of them and the padding start."""
    return (
        b" ".join([b"", *texts, b" " * 8]),
        counts_to_offsets([len(text) + 1 for text in texts]) + 1,
    )


def fingerprints(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of joined texts, which are read eight bytes at a time."""
    eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = combine(
        lengths.view(np.uint64),
        eight_bytes[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    for done in range(8, _LONG_WORD_BYTES, 8):
        longer = np.flatnonzero(lengths > done)
        rest = (
            eight_bytes[starts[longer] + done]
            & _LOW_BYTE_MASKS[np.minimum(lengths[longer] - done, 8)]
        )
        hashes[longer] = combine(hashes[longer], rest)
    for word in np.flatnonzero(lengths > _LONG_WORD_BYTES):
        hashes[word] = xxhash.xxh3_64_intdigest(data[starts[word] : ends[word]])
    return hashes


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of each ordered pair of 64-bit values."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> 30
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def compute_window_fingerprints(
    words: np.ndarray, width: int, merge: Callable = combine
) -> np.ndarray:
    """A hash of the ``width`` words from each position that has so many. Halves, which may overlap, are merged."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        words = merge(words[:-step], words[step:])
        covered += step
    return words


def compute_shingle_sets(
    texts: Sequence[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles of ``width`` lower-cased words as ascending hashes, and the bounds of each set.

    A text with fewer words is one shingle, and a text without words has none.
    """
    words = WordIndex(texts, fold_case=True)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    windows = compute_window_fingerprints(
        np.insert(words.fingerprints(), np.repeat(words.bounds[1:], padding), 0), width
    )
    counts = np.maximum(words.counts + padding - width + 1, 0)
    shingles = windows[
        concat_ranges(counts_to_offsets(words.counts + padding)[:-1], counts)
    ].view(np.int64)
    for start, end in pairwise(counts_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    distinct = find_run_boundaries(counts_to_segment_ids(counts), shingles)[:-1]
    return shingles[distinct], np.searchsorted(distinct, counts_to_offsets(counts))


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """The maximal spans that the given ones cover, in order. A span includes its start and not its end."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
