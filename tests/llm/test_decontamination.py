"""Tests for benchmark decontamination against a brute-force n-gram search of every document."""

from __future__ import annotations

import re

import pytest

from rentloom.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_words,
    with_clashing_columns,
)

BENCHMARK_ITEMS = [
    (1, " ".join(generate_words(1, 30))),
    (1, " ".join(generate_words(1, 30))),
    (10, " ".join(generate_words(1, 14))),
    (2, "Twice, the SAME"),
    (3, "漢字"),
    (4, "..."),
    (5, None),
    (6, "la " * 12),
    (None, "lowest"),
]
ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            seed,
            "; ".join(
                generate_words(seed, seed % 7)
                + generate_words(1, 30)[seed % 9 : seed % 31]
            ).upper(),
        )
        for seed in range(2, 120)
    ),
    (200, " ".join(generate_words(1, 5))),
    (201, " ".join(generate_words(1, 30)[5:12])),
    (202, " ".join(generate_words(9, 50_000) + generate_words(1, 10))),
    (203, "la-" * 3000),
]


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination() -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in BENCHMARK_ITEMS:
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    expected = []
    for doc_id, text in ROWS:
        words, matched_positions, item_ids = split_words(text), set(), set()
        for ngram_size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - ngram_size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    item_ids |= matched_ids
        clean_words = [
            word
            for position, word in enumerate(words)
            if position not in matched_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, item_ids - {None})),
                clean_words,
            )
        )
    return expected


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_bytes": 500, "block_bytes": 150}],
    ids=["whole", "in small parts"],
)
def test_hit_counts_item_ids_and_clean_text_match_brute_force(spark, sizes):
    results = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, BENCHMARK_ITEMS), **sizes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_hit, row.item_ids, split_words(row.clean_text))
        for row in results
    ]
    assert_same_rows(actual, brute_force_contamination())


def test_merges_overlapping_spans_and_preserves_case_of_clean_text(spark):
    docs_df = documents(spark, [(1, "Keep: a b, c d! This")])
    result = find_contamination(
        docs_df, make_benchmark_df(spark, [(7, "a b c"), (8, "C D")])
    ).first()
    assert ([tuple(span) for span in result.spans], result.clean_text) == (
        [(1, 5)],
        "Keep: ! This",
    )


def test_drop_contaminated_keeps_clean_rows_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert_same_rows(
        clean_df.select("doc_id", "findings"),
        [(row[0], "extra") for row in brute_force_contamination() if not row[2]],
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), make_benchmark_df(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
