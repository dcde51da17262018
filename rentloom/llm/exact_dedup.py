"""Exact deduplication that uses only DataFrame functions and is safe against hash collisions.

Identical texts are aggregated in three stages, each keyed by digest and full content:

1. within each task, using Spark's partial aggregation, so a task shuffles one row per distinct text;
2. per salt bucket, which spreads a text that occurs in every task across many reducers to avoid skew;
3. across salt buckets, merging at most ``salts`` partial results per text.
"""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.documents import (
    select_document_texts,
    deduplicate_by_id,
    drop_documents_by_id,
)
from rentloom.llm.storage import store

NUM_SALT_BUCKETS = 256

TextTransform = Callable[[Column], Column]


def fold_ascii_case(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which is equivalent and much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's UTF-8 bytes as lowercase hex."""
    return F.sha2(text, 256)


def find_duplicate_groups(
    docs: DataFrame,
    normalize: TextTransform = fold_ascii_case,
    digest: TextTransform = sha256,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Group documents with identical normalized text and mark the largest id in each group as kept.

    Returns one row per document with ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are reduced to the row
    with the lexicographically greatest text. Other columns are ignored, and empty input returns no rows.
    """
    hashed_df = _with_content_digest(select_document_texts(docs), normalize, digest)
    groups_df = store(_select_canonical_ids(hashed_df, salts), "duplicate-groups")

    # Grouping by full content exposes any hash collisions. Without any, join on digest to avoid reshuffling the text.
    if groups_df.groupBy("digest").count().filter("count > 1").isEmpty():
        members_df = hashed_df.join(groups_df, "digest")
    else:
        canonical_df = groups_df.join(
            hashed_df.selectExpr("doc_id AS keep_id", "content"), "keep_id"
        )
        members_df = hashed_df.join(canonical_df, ["digest", "content"])
    return members_df.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: TextTransform = fold_ascii_case,
    digest: TextTransform = F.xxhash64,
    salts: int = NUM_SALT_BUCKETS,
) -> DataFrame:
    """Keep only the canonical row of each group, as chosen by ``find_duplicate_groups``, preserving all columns.

    Non-canonical ids are removed with an anti join, so duplicates are never joined back to their group and each
    text is hashed once. A cheap hash is enough because it is not returned and full content is always compared.
    """
    docs = deduplicate_by_id(docs)
    canonical_ids_df = _select_canonical_ids(
        _with_content_digest(docs, normalize, digest), salts
    ).selectExpr("keep_id AS doc_id")
    return drop_documents_by_id(
        docs, docs.select("doc_id").join(canonical_ids_df, "doc_id", "left_anti")
    )


def _with_content_digest(
    docs: DataFrame, normalize: TextTransform, digest: TextTransform
) -> DataFrame:
    normalized_df = docs.select(
        "doc_id", normalize(F.coalesce("text", F.lit(""))).alias("content")
    )
    return normalized_df.withColumn("digest", digest(F.col("content")))


def _select_canonical_ids(hashed_df: DataFrame, salts: int) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct content, using a salted aggregation."""
    partial_groups_df = (
        hashed_df.withColumn("salt", F.spark_partition_id() % salts)
        .groupBy("digest", "content", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    groups_df = partial_groups_df.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    return groups_df.drop("content")
