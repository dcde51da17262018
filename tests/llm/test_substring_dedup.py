"""Test substring deduplication against a brute-force reference that tracks every previously seen window."""

from __future__ import annotations

import random

import pytest

from rentloom.llm.substring_dedup import remove_repeated_passages
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, texts_by_id


def brute_force_substring_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, expected = set(), []
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().split()
        windows = [
            b" ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        removed_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        deduped_text = b" ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        expected.append((doc_id, len(words), len(removed_positions), deduped_text))
    return expected


def collect_normalized_rows(df) -> list[tuple]:
    return [
        (row.doc_id, row.n_words, row.n_removed, b" ".join(row.text.encode().split()))
        for row in df.collect()
    ]


@pytest.mark.parametrize(
    "broadcast_shards, broadcast_entries", [(1000, 10**6), (20, 10**6), (0, 0)]
)
def test_matches_brute_force_on_highly_repetitive_text(
    spark, monkeypatch, broadcast_shards, broadcast_entries
):
    monkeypatch.setattr(
        "rentloom.llm.documents.MAX_BROADCAST_ENTRIES", broadcast_entries
    )
    doc_ids = random.Random(3).sample(range(500), 120)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, " ".join(generate_words(doc_id, doc_id % 70, vocabulary=3)))
            for doc_id in doc_ids
        ),
    ]
    result_df = remove_repeated_passages(
        documents(spark, rows, partitions=5), 8, 5, 60, broadcast_shards
    )
    assert_same_rows(
        collect_normalized_rows(result_df), brute_force_substring_dedup(rows, 8)
    )


def test_matches_brute_force_with_default_fifty_word_window(spark):
    shared_passage = generate_words(0, 60)
    texts = [
        generate_words(seed, seed % 200)
        + shared_passage
        + generate_words(seed + 1000, 5)
        for seed in range(1, 300)
    ]
    texts += [
        generate_words(500, 49),
        generate_words(500, 49),
        generate_words(501, 50),
        generate_words(501, 50),
        generate_words(502, 60) * 3,
    ]
    texts += [
        generate_words(503, 40_000),
        generate_words(503, 40_000)[7000:] + [word.upper() for word in shared_passage],
        ["same"] * 500,
    ] * 2
    rows = [(doc_id, " \n".join(words)) for doc_id, words in enumerate(texts)]
    assert_same_rows(
        collect_normalized_rows(remove_repeated_passages(documents(spark, rows))),
        brute_force_substring_dedup(rows, 50),
    )


def test_removes_all_repeats_in_document_when_original_is_in_another_partition(spark):
    original = (1, " ".join(generate_words(1, 50)))
    repeated = (2, " ".join(generate_words(1, 50) * 20))
    docs_df = documents(spark, [repeated], partitions=1).union(
        documents(spark, [original], partitions=2)
    )
    assert_same_rows(
        collect_normalized_rows(remove_repeated_passages(docs_df)),
        brute_force_substring_dedup([original, repeated], 50),
    )


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [(1, "a b c"), (2, "c d e"), (3, "x\ta b c\nd e  y")]
    last_doc = (
        remove_repeated_passages(documents(spark, rows), min_words=3)
        .filter("doc_id = 3")
        .first()
    )
    assert ([tuple(span) for span in last_doc.spans], last_doc.text) == (
        [(1, 6)],
        "x\t  y",
    )


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
