"""Tests for exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from rentloom.llm.exact_dedup import drop_exact_duplicates, find_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, texts_by_id

ROWS = [
    *EDGE_CASE_ROWS,
    *((doc_id, "A Hot Text" if doc_id % 2 else "a hot text") for doc_id in range(300)),
    (400, "Éclair"),
    (401, "éclair"),
    (402, "ÉCLAIR"),
    (403, "long " * 200_000),
    (404, "LONG " * 200_000),
    (405, "long " * 200_000 + "!"),
]


def expected_groups() -> list[tuple]:
    ids_by_content = defaultdict(list)
    for doc_id, text in texts_by_id(ROWS).items():
        ids_by_content[text.encode().lower()].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(content).hexdigest())
        for content, ids in ids_by_content.items()
        for doc_id in ids
    ]


def test_groups_duplicate_texts(spark):
    assert_same_rows(
        find_duplicate_groups(documents(spark, ROWS, partitions=7), salts=3),
        expected_groups(),
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    groups_df = find_duplicate_groups(
        documents(spark, ROWS), digest=lambda text: F.length(text) % 2
    )
    assert_same_rows(groups_df.drop("digest"), [row[:4] for row in expected_groups()])


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "digest"),
        [(row[0], "extra") for row in expected_groups() if row[3]],
    )


def test_deduplication_keeps_distinct_texts_on_hash_collision(spark):
    deduplicated_df = drop_exact_duplicates(
        documents(spark, ROWS, partitions=7),
        digest=lambda text: F.length(text) % 2,
        salts=3,
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [row[:1] for row in expected_groups() if row[3]],
    )


def test_empty_table(spark):
    assert find_duplicate_groups(documents(spark, [])).count() == 0
    assert drop_exact_duplicates(documents(spark, [])).count() == 0
