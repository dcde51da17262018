"""Encode texts to token ids on executors, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain
from string import ascii_letters

import numpy as np
from tokenizers import Tokenizer

from rentloom.llm.arrays import LinearProbingTable, counts_to_offsets, concat_ranges
from rentloom.llm.words import WHITESPACE, fingerprints, concat_texts

# Normalizers and pre-tokenizers of tokenizers that lowercase the text and encode each word independently.
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_LEVEL_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")

_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CHAR_CLASSES = {
    _SPACE: WHITESPACE,
    _LETTER: ascii_letters.encode(),
    _MARK: b'!"#$%&()*,-./:;?',
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            char_class
            for char_class in _CHAR_CLASSES
            if code in _CHAR_CLASSES[char_class]
        ),
        _OTHER,
    )
    for code in range(256)
)
# Words made of these letters are unchanged by the steps above, apart from the byte-level character mapping.
_PLAIN_WORD_PATTERN = re.compile("[a-zß-öø-ÿ]+")


class Encoder:
    """Encodes whole texts, without added special tokens, padding or truncation."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as one flat array, and the offsets delimiting each text."""
        encoded = [self._ids(text.decode(errors="replace")) for text in texts]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), counts_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


class WordCachingEncoder(Encoder):
    """Produces the same ids as ``Encoder``, but caches them per word and calls the tokenizer only on cache misses.

    Texts are split on ASCII whitespace and between a letter and a punctuation mark, where these tokenizers also
    split. The cache holds up to ``capacity`` words, keyed by 64-bit fingerprint, and is cleared when full.
    """

    def __init__(self, definition: str, capacity: int = 1 << 21):
        super().__init__(definition)
        self._capacity = capacity
        self._model = self.tokenizer.model
        letters = filter(_PLAIN_WORD_PATTERN.match, map(chr, range(256)))
        pre_tokenize = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = str.maketrans(
            {letter: pre_tokenize(letter)[0][0] for letter in letters}
        )
        self._forget()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        data, text_starts = concat_texts([_fold_case_if_safe(text) for text in texts])
        char_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
        is_space = char_classes == _SPACE
        is_split_point = (char_classes[:-1] == _LETTER) & (char_classes[1:] == _MARK)
        starts = np.flatnonzero((is_space[:-1] > is_space[1:]) | is_split_point) + 1
        ends = np.flatnonzero((is_space[:-1] < is_space[1:]) | is_split_point) + 1

        batch_size = self._capacity // 8
        word_batches = [
            slice(offset, offset + batch_size)
            for offset in range(0, len(starts) + 1, batch_size)
        ]
        ids, counts = zip(
            *(
                self._encode_words(data, starts[batch], ends[batch])
                for batch in word_batches
            )
        )
        return (
            np.concatenate(ids),
            counts_to_offsets(np.concatenate(counts))[
                np.searchsorted(starts, text_starts)
            ],
        )

    def _encode_words(
        self, data: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._word_count + len(starts) > self._capacity
            or self._id_count > 8 * self._capacity
        ):
            self._forget()
        slots = self._words.add(fingerprints(data, starts, ends))
        cache_misses = np.flatnonzero(self._entries[slots] < 0)
        new_slots, first_idx = np.unique(slots[cache_misses], return_index=True)
        new_words = zip(
            starts[cache_misses[first_idx]].tolist(),
            ends[cache_misses[first_idx]].tolist(),
        )
        self._remember(
            new_slots,
            [
                self._ids(data[start:end].decode(errors="replace"))
                for start, end in new_words
            ],
        )
        entries = self._entries[slots]
        counts = entries & 0xFFFFFFFF
        return self._known_ids[concat_ranges(entries >> 32, counts)], counts

    def _ids(self, text: str) -> list[int]:
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return super()._ids(text)

    def _remember(self, slots: np.ndarray, encoded: list[list[int]]) -> None:
        """Cache each word's token ids. An entry packs their offset in the upper 32 bits and their count in the lower."""
        offsets = self._id_count + counts_to_offsets([len(ids) for ids in encoded])
        if offsets[-1] > len(self._known_ids):
            self._known_ids = np.pad(self._known_ids, (0, offsets[-1]))
        self._known_ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._entries[slots] = offsets[:-1] << 32 | np.diff(offsets)
        self._word_count, self._id_count = self._word_count + len(slots), offsets[-1]

    def _forget(self) -> None:
        self._words = LinearProbingTable(self._capacity)
        self._entries = np.full(self._words.size, -1, np.int64)
        self._known_ids = np.zeros(0, np.uint32)
        self._word_count = self._id_count = 0


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition. It is cached per worker process and reused across tasks."""
    config = json.loads(definition)
    is_word_level = (
        (config["normalizer"] or {}).get("normalizers") == _WORD_LEVEL_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_LEVEL_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
    return WordCachingEncoder(definition) if is_word_level else Encoder(definition)


def _fold_case_if_safe(text: bytes) -> bytes:
    """Lowercase the text unless case may matter: in special tokens or before combining accents (UTF-8 lead byte CC or CD)."""
    return text if b"<|" in text or b"\xcc" in text or b"\xcd" in text else text.lower()
