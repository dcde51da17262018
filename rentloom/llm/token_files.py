"""Parallel reader and writer for entropy-coded token id files.

An output directory contains the following files. All numbers are little-endian.

``frequencies.bin``
    One 32-bit frequency per token id, computed over the whole corpus and shared by all blocks.
``tokens-<start>.rans``
    Consecutive blocks. Sorted by name, the files contain the full stream in order.
``index``
    A Parquet table with the location of every block. It is committed last; a directory without it is incomplete.

Each block contains whole documents and can be decoded independently. It consists of a header, the document ids
and lengths, the rANS checkpoints, the encoded words and a CRC-32 of all of these. The header also stores CRC-32s
of the frequency table and the token ids, so both corruption and a mismatched table are detected.
"""

from __future__ import annotations

import math
import struct
import zlib
from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.folders import resolve_uri
from rentloom.llm import rans
from rentloom.llm.arrays import counts_to_offsets
from rentloom.llm.storage import (
    create_file,
    create_output_directory,
    open_file,
    write_table,
)
from rentloom.llm.tasks import Batches, map_batches
from rentloom.llm.token_stream import TokenStream

TOKENS_PER_BLOCK = 1 << 21

_BLOCKS_PER_TASK = 16
_FULL_ID_RANGE = (-(2**63), 2**63 - 1)
_MAGIC = b"RANS0001"
# Magic; start offset; token, word, document, lane and checkpoint counts; steps between checkpoints; table and id CRC-32s.
_HEADER = struct.Struct("<8s3Q4I2I")
_INDEX_SCHEMA = "file string, position bigint, size bigint, start bigint, n_tokens bigint, min_id bigint, max_id bigint"


class _Document(NamedTuple):
    doc_id: int
    start: int
    n_tokens: int
    ids: bytes


def write_token_files(
    stream: TokenStream, folder: str, block_tokens: int = TOKENS_PER_BLOCK
) -> DataFrame:
    """Write a token stream to a new directory accessible to all executors and return the block index.

    Documents are never split across blocks, so a very long document produces an oversized block. An empty
    stream produces an empty index. Task retries are idempotent: they write the same bytes to the same files.
    """
    folder = create_output_directory(stream.documents.sparkSession, folder)
    frequencies = rans.FrequencyTable.from_counts(
        _count_token_ids(stream)
    ).frequencies.astype("<u4")
    with create_file(f"{folder}/frequencies.bin") as file:
        file.write(frequencies.tobytes())
    id_type = stream.id_type

    def write_partition(batches: Batches) -> Batches:
        table = rans.FrequencyTable(frequencies)
        for run_start, blocks in groupby(
            _iter_blocks(batches, block_tokens), key=lambda block: block[0]
        ):
            file_name = f"tokens-{run_start:020d}.rans"
            index_entries = []
            with create_file(f"{folder}/{file_name}") as file:
                for _, documents in blocks:
                    doc_ids, starts, lengths, token_bytes = zip(*documents)
                    block = _encode_block(
                        doc_ids,
                        lengths,
                        starts[0],
                        np.frombuffer(b"".join(token_bytes), id_type),
                        table,
                    )
                    location = {
                        "file": file_name,
                        "position": file.tell(),
                        "size": len(block),
                        "start": starts[0],
                    }
                    index_entries.append(
                        {
                            **location,
                            "n_tokens": sum(lengths),
                            "min_id": min(doc_ids),
                            "max_id": max(doc_ids),
                        }
                    )
                    file.write(block)
            yield pa.RecordBatch.from_pylist(index_entries)

    return write_table(
        map_batches(stream.documents, write_partition, _INDEX_SCHEMA), f"{folder}/index"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: tuple[int, int] = _FULL_ID_RANGE
) -> TokenStream:
    """Read the stored documents as a stream of 32-bit token ids. A checksum mismatch fails the job.

    ``doc_ids`` is the inclusive ``(min, max)`` range of documents to read. Blocks outside it are skipped, and
    within a block decoding starts at the last checkpoint before the first requested document.
    """
    folder = resolve_uri(spark, folder)
    with open_file(f"{folder}/frequencies.bin") as file:
        frequencies = np.frombuffer(file.read(), "<u4")

    def read_partition(batches: Batches) -> Batches:
        table = rans.FrequencyTable(frequencies)
        for batch in batches:
            for entry in batch.to_pylist():
                with open_file(f"{folder}/{entry['file']}") as file:
                    block = file.read_at(entry["size"], entry["position"])
                yield from _decode_block(block, table, *doc_ids)

    index = spark.read.schema(_INDEX_SCHEMA).parquet(f"{folder}/index")
    pruned_index = index.filter(
        (F.col("max_id") >= doc_ids[0]) & (F.col("min_id") <= doc_ids[1])
    )
    task_count = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(pruned_index.count() / _BLOCKS_PER_TASK),
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    documents = map_batches(
        pruned_index.repartition(task_count, "start"), read_partition, schema
    )
    return TokenStream(documents, np.dtype("<u4"), len(frequencies))


def _count_token_ids(stream: TokenStream) -> np.ndarray:
    """Count occurrences of each token id. Each task emits, and the driver collects, at most one row per id."""
    id_type = stream.id_type
    vocabulary_size = stream.vocabulary_size

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(vocabulary_size, np.int64)
        for _, documents in _iter_blocks(batches, TOKENS_PER_BLOCK):
            counts += np.bincount(
                np.frombuffer(b"".join(row.ids for row in documents), id_type),
                minlength=vocabulary_size,
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_batches(
        stream.documents, count_partition, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocabulary_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _iter_blocks(
    batches: Batches, block_tokens: int
) -> Iterator[tuple[int, list[_Document]]]:
    """Yield blocks of adjacent documents, each with the start offset of the contiguous run it belongs to."""
    block: list[_Document] = []
    run_start = run_end = None
    for batch in batches:
        for values in zip(*(batch[name] for name in _Document._fields)):
            document = _Document(*(value.as_py() for value in values))
            if block and (
                document.start != run_end or run_end - block[0].start >= block_tokens
            ):
                yield run_start, block
                block = []
            if document.start != run_end:
                run_start = document.start
            block.append(document)
            run_end = document.start + document.n_tokens
    if block:
        yield run_start, block


def _encode_block(
    doc_ids: tuple[int, ...],
    lengths: tuple[int, ...],
    start: int,
    token_ids: np.ndarray,
    table: rans.FrequencyTable,
) -> bytes:
    encoded = rans.encode(token_ids, table)
    checkpoint_count, lane_count = encoded.states.shape
    header_fields = (
        start,
        len(token_ids),
        len(encoded.words),
        len(doc_ids),
        lane_count,
        checkpoint_count,
        encoded.steps,
    )
    metadata = np.concatenate(
        [doc_ids, lengths, encoded.positions, encoded.states.ravel()]
    ).astype("<i8")
    header = _HEADER.pack(
        _MAGIC, *header_fields, _checksum(table.frequencies), _checksum(token_ids)
    )
    body = header + metadata.tobytes() + encoded.words.astype("<u4").tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def _decode_block(
    block: bytes, table: rans.FrequencyTable, min_id: int, max_id: int
) -> Batches:
    if not block.startswith(_MAGIC) or zlib.crc32(block[:-4]) != int.from_bytes(
        block[-4:], "little"
    ):
        raise ValueError("A token block is damaged.")
    (
        _,
        start,
        token_count,
        word_count,
        doc_count,
        lane_count,
        checkpoint_count,
        steps,
        table_crc,
        ids_crc,
    ) = _HEADER.unpack_from(block)
    if table_crc != _checksum(table.frequencies):
        raise ValueError("A token block was written with another frequency table.")
    metadata = np.frombuffer(
        block, "<i8", 2 * doc_count + checkpoint_count * (1 + lane_count), _HEADER.size
    )
    doc_ids, lengths, positions, states = np.split(
        metadata, np.cumsum([doc_count, doc_count, checkpoint_count])
    )
    words = np.frombuffer(block, "<u4", word_count, _HEADER.size + metadata.nbytes)

    selected_idx = np.flatnonzero((doc_ids >= min_id) & (doc_ids <= max_id))
    offsets = counts_to_offsets(lengths)
    if not len(selected_idx):
        return
    decode_offsets = offsets[selected_idx[0] : selected_idx[-1] + 2]
    encoded = rans.EncodedSymbols(
        token_count,
        steps,
        states.reshape(checkpoint_count, lane_count),
        positions,
        words,
    )
    token_ids = rans.decode(
        encoded, table, decode_offsets[0], decode_offsets[-1]
    ).astype("<u4", copy=False)
    if len(token_ids) == token_count and _checksum(token_ids) != ids_crc:
        raise ValueError("A token block does not decode to the ids that were written.")
    token_bytes = pa.array(
        [
            token_ids[first:stop].tobytes()
            for first, stop in pairwise(decode_offsets - decode_offsets[0])
        ]
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids[selected_idx],
            "start": start + offsets[selected_idx],
            "n_tokens": lengths[selected_idx],
            "ids": token_bytes.take(selected_idx - selected_idx[0]),
        }
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(values.astype("<u4", copy=False))
