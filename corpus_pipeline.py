"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage and the input data directory. Every stage
except the last is a filter: it preserves the schema, including extra columns, and returns no rows for empty input.
Null text is treated as empty throughout. Exact deduplication also drops rows with a null or duplicate id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.llm.decontamination import drop_contaminated
from rentloom.llm.documents import read_table
from rentloom.llm.exact_dedup import drop_exact_duplicates
from rentloom.llm.jaccard_join import drop_near_duplicates
from rentloom.llm.jobs import TOKENIZER_FILE, load_severity_grades
from rentloom.llm.packing import pack_sequences
from rentloom.llm.storage import store
from rentloom.llm.token_stream import tokenize, resolve_tokenizer_path
from rentloom.llm.toxicity import drop_toxic, train_severity_model


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the labelled documents in ``sf_dir``."""
    model = train_severity_model(
        read_table(spark, sf_dir, "documents"), load_severity_grades(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of five-word shingles and keep the smallest id per cluster."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or the full text of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into sequences of 4096 token ids, with document boundaries."""
    return pack_sequences(
        tokenize(docs, resolve_tokenizer_path(TOKENIZER_FILE), end_id=2), length=4096
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
