"""Corpus processing jobs. Each takes a SparkSession and the input directory, and reports on every row of its input table.

Texts, token ids and payloads are reported as digests, so that two runs can be compared without transferring the data.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.chat import expand_conversations, extract_loss_text, parse_turns
from rentloom.llm.decontamination import find_contamination
from rentloom.llm.documents import keep_documents_by_id, read_table
from rentloom.llm.exact_dedup import find_duplicate_groups
from rentloom.llm.jaccard_join import find_near_duplicate_components
from rentloom.llm.kneser_ney import train_language_model
from rentloom.llm.packing import pack_sequences
from rentloom.llm.quality import classify_quality
from rentloom.llm.storage import store
from rentloom.llm.substring_dedup import remove_repeated_passages
from rentloom.llm.tasks import Batches, map_batches
from rentloom.llm.token_files import read_token_files, write_token_files
from rentloom.llm.token_stream import tokenize, resolve_tokenizer_path
from rentloom.llm.toxicity import score_toxicity, train_severity_model
from rentloom.llm.warc import chunk_payloads, read_archives, write_archives
from rentloom.operators.scratch import scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"

_PAGE_URN_PREFIX = "urn:x-rentloom:page:"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity of at least 0.85."""
    return find_near_duplicate_components(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on high-quality documents, and flag the lowest-perplexity 90% of each language as kept."""
    docs = read_table(spark, data_dir, "documents")
    training_docs = keep_documents_by_id(
        docs, read_table(spark, data_dir, "labels").filter("quality = 1")
    )
    return classify_quality(docs, train_language_model(training_docs))


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example per assistant reply, with all preceding turns as context."""
    return expand_conversations(
        read_table(spark, data_dir, "conversations"), keep_unanswered=False
    )


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, and aggregate their counts and digests per conversation."""
    examples = expand_conversations(turns).select(
        "conv_id",
        F.struct("n_turns", extract_loss_text().alias("text")).alias("loss"),
        F.length("text").alias("formatted_chars"),
        F.when(F.col("is_last"), parse_turns(F.col("text"))).alias("turns"),
    )
    transcript = F.expr(
        r"array_join(transform(turns, turn -> turn.role || '\n' || turn.text || '\n'), '')"
    )
    conversations = examples.groupBy("conv_id").agg(
        F.max(F.array_size("turns")).cast("bigint").alias("n_turns"),
        F.max(F.sha2(transcript, 256)).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("loss"))["text"], "").alias("loss"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "turns_sha256",
        "CAST(length(loss) AS bigint) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and keep the largest id in each group."""
    return find_duplicate_groups(
        read_table(spark, data_dir, "documents")
    ).withColumnRenamed("digest", "text_sha256")


def token_file_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all documents to entropy-coded token files in id order, then read them back and summarize each document."""
    folder = folder or scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        tokenize(
            docs, resolve_tokenizer_path(TOKENIZER_FILE), end_id=1, in_id_order=True
        ),
        folder,
    )
    decoded_docs = read_token_files(spark, folder).documents
    return decoded_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_archive_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, with revisit records for duplicate payloads, then read back and summarize each record."""
    folder = folder or scratch_path(spark, "archives")
    pages = read_table(spark, data_dir, "pages").select(
        F.concat(F.lit(_PAGE_URN_PREFIX), "page_id").alias("record_id"),
        F.col("page_id").alias("rank"),
        F.col("url").alias("target_uri"),
        F.lit("text/html; charset=utf-8").alias("content_type"),
        F.lit(None).cast("timestamp").alias("captured_at"),
        F.col("html").alias("payload"),
    )
    write_archives(pages, chunk_payloads(pages), folder)

    last_chunks = read_archives(spark, folder).filter("is_last")
    records = last_chunks.select(
        _parse_page_id(F.col("record_id")).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        _parse_page_id(F.col("headers")["warc-refers-to"]).alias("refers_to"),
    )
    records = store(records, "archived-pages")
    responses = records.filter("record_type = 'response'")
    payloads = responses.selectExpr(
        "page_id AS refers_to", "payload_bytes", "payload_digest"
    )
    revisits = records.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    return responses.unionByName(revisits.join(payloads, "refers_to", "left"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a severity model on the labelled documents, and predict the expected severity of every document."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(
        docs, train_severity_model(docs, load_severity_grades(spark, data_dir))
    )


def load_severity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the toxicity labels as ``doc_id`` and ``grade`` columns."""
    return read_table(spark, data_dir, "labels").selectExpr("doc_id", "toxic AS grade")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS bigint) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-word passage that also occurs in an earlier document, and summarize the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x09-\x0D ]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4096-token sequences, and summarize each packed document segment."""
    stream = tokenize(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILE),
        end_id=2,
    )
    return summarize_packed_segments(
        pack_sequences(stream, length=4096), stream.id_type
    )


def summarize_packed_segments(sequences: DataFrame, id_type: np.dtype) -> DataFrame:
    """Return one row per packed document segment, with the CRC-32 of its token ids as little-endian uint32."""
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]

    def summarize_batches(batches: Batches) -> Batches:
        for batch in batches:
            segments = pa.RecordBatch.from_struct_array(
                pc.list_flatten(batch["boundaries"])
            )
            row_indices = pc.list_parent_indices(batch["boundaries"])
            ids = [
                np.frombuffer(sequence.as_buffer(), id_type)
                for sequence in batch["ids"]
            ]
            spans = zip(
                row_indices.to_pylist(),
                segments["offset"].to_pylist(),
                segments["length"].to_pylist(),
            )
            checksums = [
                zlib.crc32(ids[row][offset : offset + length].astype("<u4"))
                for row, offset, length in spans
            ]
            segments = segments.append_column(
                "ids_crc32", pa.array(checksums, pa.int64())
            )
            yield segments.append_column(
                "sequence_id", batch["sequence_id"].take(row_indices)
            ).select(columns)

    return map_batches(
        sequences, summarize_batches, ", ".join(f"{name} bigint" for name in columns)
    )


def _parse_page_id(record_id: Column) -> Column:
    return F.regexp_extract(record_id, rf"{_PAGE_URN_PREFIX}(-?\d+)", 1).cast("bigint")
