"""Helpers for reading corpus tables and handling document ids consistently across operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.storage import store

# A broadcast hash table of this many ids, each with a few numeric columns, takes 100 to 200 MB.
MAX_BROADCAST_ENTRIES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the lexicographically greatest text.

    The id column is checked for duplicates first, so full rows are not shuffled when ids are already unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return non_null_df
    struct_df = non_null_df.select(
        id_col,
        F.coalesce(text_col, F.lit("")).alias("order"),
        F.struct("*").alias("row"),
    )
    return (
        struct_df.groupBy(id_col)
        .agg(F.max_by("row", "order").alias("row"))
        .select("row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replace null texts with empty strings and apply ``deduplicate_by_id``."""
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")
    )
    return deduplicate_by_id(texts_df)


def count_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return df.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def keep_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``doc_id`` is in ``ids_df``, preserving all columns."""
    return _filter_by_ids(docs, ids_df, "left_semi")


def drop_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop the rows whose ``doc_id`` is in ``ids_df``, preserving all columns."""
    return _filter_by_ids(docs, ids_df, "left_anti")


def broadcast_if_small(df: DataFrame, entry_count: int) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough, to avoid shuffling the texts it is joined to."""
    return F.broadcast(df) if entry_count <= MAX_BROADCAST_ENTRIES else df


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    stored_ids_df = store(ids_df.select("doc_id"), "ids")
    return docs.join(
        broadcast_if_small(stored_ids_df, stored_ids_df.count()),
        docs["doc_id"] == stored_ids_df["doc_id"],
        how,
    )
