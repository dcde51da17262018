"""The data structures that run inside tasks, against direct computations."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rentloom.llm import rans
from rentloom.llm.arrays import HashLookup, stable_argsort
from rentloom.llm.fm_index import FmIndex
from rentloom.llm.suffix_automaton import SuffixAutomaton
from rentloom.llm.words import NON_ALPHANUMERIC, WordIndex, compute_shingle_sets

no_deadline = settings(deadline=None, database=None)
small_alphabet_lists = st.lists(st.integers(1, 3), max_size=80)


@no_deadline
@given(st.lists(st.text(alphabet="aAb1 \t\v.é\x00", max_size=90), max_size=5))
def test_words_have_equal_fingerprints_exactly_when_they_are_equal(texts):
    encoded = [text.encode() for text in texts]
    words = WordIndex(encoded, NON_ALPHANUMERIC, fold_case=True)
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        for text in encoded
    ]
    assert words.counts.tolist() == [len(found) for found in expected]
    pairs = set(zip(sum(expected, []), words.fingerprints().tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_every_byte_of_a_long_word_counts():
    variants = [
        b"a" * place + b"b" + b"a" * (size - place - 1)
        for size in range(1, 50)
        for place in range(size)
    ]
    assert len(set(WordIndex(variants).fingerprints().tolist())) == len(variants)


@no_deadline
@given(
    st.lists(st.lists(st.sampled_from("abA"), max_size=12), min_size=2, max_size=2),
    st.integers(1, 5),
)
def test_shingle_sets_overlap_as_the_shingles_do(texts, width):
    hashes, bounds = compute_shingle_sets(
        [" ".join(words).encode() for words in texts], width
    )
    folded = ["".join(words).lower() for words in texts]
    first, second = (
        {text[i : i + width] for i in range(max(len(text) - width + 1, 1))} - {""}
        for text in folded
    )
    assert np.diff(bounds).tolist() == [len(first), len(second)]
    assert len(set(hashes.tolist())) == len(first | second)


@no_deadline
@given(st.lists(st.integers(0, 5) | st.integers(0, 2**63 - 1)))
def test_sort_order_is_stable(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@no_deadline
@given(st.sets(st.integers(1, 40)), st.lists(st.integers(1, 40)))
def test_lookup_survives_hashes_that_all_want_one_slot(known, asked):
    keys = np.array(sorted(known), np.int64)
    found = HashLookup(keys << 40, keys)[np.array(asked, np.int64) << 40]
    assert found.tolist() == [key if key in known else 0 for key in asked]


@no_deadline
@given(
    small_alphabet_lists,
    st.lists(st.integers(1, 3), min_size=1, max_size=4),
    st.integers(1, 9),
)
def test_fm_index_locates_every_occurrence(text, phrase, sample_rate):
    index = FmIndex(np.array(text, np.int64), sample_rate)
    symbols = np.array([symbol if symbol in text else 0 for symbol in phrase])
    (first,), (end,) = index.search(
        symbols, np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(first, end))) == expected


@no_deadline
@given(
    st.lists(st.text("abc", max_size=20), max_size=4),
    st.text("abcd", max_size=30),
    st.integers(1, 6),
)
def test_automaton_gives_matching_statistics_and_first_owners(passages, probe, limit):
    expected = []
    for end in range(1, len(probe) + 1):
        matches = (
            (length, owner)
            for length in range(min(limit, end), 0, -1)
            for owner, passage in enumerate(passages)
            if probe[end - length : end] in passage
        )
        expected.append(next(matches, (0, None)))
    assert (
        list(SuffixAutomaton(enumerate(passages)).matching_statistics(probe, limit))
        == expected
    )


@no_deadline
@given(
    st.lists(st.integers(0, 2) | st.integers(0, 900), max_size=400),
    st.integers(1, 7),
    st.integers(1, 9),
    st.data(),
)
def test_any_range_decodes_from_its_checkpoint(symbols, lanes, steps, data):
    table = rans.FrequencyTable.from_counts(np.bincount(symbols, minlength=901))
    coded = rans.encode(np.array(symbols, np.uint16), table, lanes, steps)
    start = data.draw(st.integers(0, len(symbols)))
    end = data.draw(st.integers(start, len(symbols)))
    assert rans.decode(coded, table).tolist() == symbols
    assert rans.decode(coded, table, start, end).tolist() == symbols[start:end]


def test_coded_size_is_near_the_entropy():
    symbols = np.minimum(np.random.default_rng(1).zipf(1.3, 300_000), 5000)
    counts = np.bincount(symbols)
    table = rans.FrequencyTable.from_counts(counts)
    coded = rans.encode(symbols, table)
    entropy_bytes = -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert coded.words.nbytes + coded.states.nbytes < 1.05 * entropy_bytes
    assert (rans.decode(coded, table) == symbols).all()
