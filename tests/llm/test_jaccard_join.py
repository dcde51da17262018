"""Tests for the Jaccard similarity join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import pytest

from rentloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_components,
    find_similar_pairs,
)
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, texts_by_id


def generate_corpus() -> list[tuple]:
    rng, texts = random.Random(7), []

    def apply_random_edits(words: list[str], n_edits: int) -> list[str]:
        edit_positions = rng.sample(range(len(words)), n_edits)
        return [
            f"edit{rng.randrange(3)}" if position in edit_positions else word
            for position, word in enumerate(words)
        ]

    texts += [
        apply_random_edits(generate_words(0, 120), rng.randrange(4)) for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_words(seed, 40 + seed), n_edits)
        for seed in range(1, 40)
        for n_edits in (0, 1, 2)
    ]
    texts += [
        generate_words(50, 400)[start : start + 100] for start in range(0, 200, 6)
    ]
    texts += [
        generate_words(60, 90) + generate_words(seed, seed % 25)
        for seed in range(100, 160)
    ]
    texts += [
        generate_words(70, 30_000),
        generate_words(70, 30_000)[:-500],
        generate_words(70, 15_000) + generate_words(71, 15_000),
    ]
    return [
        *EDGE_CASE_ROWS,
        *zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)),
    ]


ROWS = generate_corpus()


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: str
) -> tuple[dict[int, set], dict[int, set[int]]]:
    shingles = {}
    for doc_id, text in texts_by_id(rows).items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - width + 1, 1))
        shingles[doc_id] = {
            b" ".join(words[start : start + width]) for start in starts
        } - {b""}
    neighbors = {doc_id: set() for doc_id in shingles}
    for left_id, right_id in combinations(shingles, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    return shingles, neighbors


def find_min_reachable_id(doc_id: int, neighbors: dict[int, set[int]]) -> int:
    visited, frontier = {doc_id}, {doc_id}
    while frontier := set().union(*(neighbors[node] for node in frontier)) - visited:
        visited |= frontier
    return min(visited)


@pytest.mark.parametrize(
    "width, threshold, block_entries",
    [(4, "0.85", 1 << 20), (4, "0.85", 8000), (2, "0.5", 40_000)],
)
def test_components_and_neighbor_counts_match_brute_force(
    spark, width, threshold, block_entries
):
    shingles, neighbors = brute_force_jaccard_join(ROWS, width, threshold)
    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            find_min_reachable_id(doc_id, neighbors),
            len(neighbors[doc_id]),
        )
        for doc_id in shingles
    ]
    components_df = find_near_duplicate_components(
        documents(spark, ROWS), width, float(threshold), block_entries
    )
    assert_same_rows(components_df, expected)


def test_returns_each_similar_pair_of_distinct_shingle_sets_once(spark):
    shingles, neighbors = brute_force_jaccard_join(ROWS, 5, "0.8")
    pairs_df, members_df = find_similar_pairs(
        documents(spark, ROWS), block_entries=20_000
    )
    class_by_doc_id = dict(rows_of(members_df.select("doc_id", "class_id")))
    assert all(
        shingles[doc_id] == shingles[class_id]
        for doc_id, class_id in class_by_doc_id.items()
    )
    edges = {
        (class_by_doc_id[left_id], class_by_doc_id[right_id])
        for left_id in neighbors
        for right_id in neighbors[left_id]
    }
    assert_same_rows(
        pairs_df,
        [
            (left_id, right_id, len(shingles[left_id] & shingles[right_id]))
            for left_id, right_id in edges
            if left_id < right_id
        ],
    )


def test_deduplicates_pair_at_threshold_but_not_below(spark):
    seed_and_length_by_id = {1: (1, 24), 2: (1, 20), 3: (2, 25), 4: (2, 20)}
    docs_df = documents(
        spark,
        [
            (doc_id, " ".join(generate_words(*args)))
            for doc_id, args in seed_and_length_by_id.items()
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df.select("doc_id"), [(1,), (3,), (4,)])


def test_empty_table(spark):
    assert find_near_duplicate_components(documents(spark, [])).count() == 0
