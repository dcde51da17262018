"""Tokenize a corpus into one contiguous stream of token ids, with a global offset for each document."""

from __future__ import annotations

import json
import os
from dataclasses import dataclass
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rentloom.llm.documents import select_document_texts
from rentloom.llm.storage import store
from rentloom.llm.tasks import Batches, map_batches, iter_text_chunks
from rentloom.llm.tokenizing import encoder_for


@dataclass(frozen=True)
class TokenStream:
    """``documents`` has ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` (bytes of ``id_type``)."""

    documents: DataFrame
    id_type: np.dtype
    vocabulary_size: int


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int, in_id_order: bool = False
) -> TokenStream:
    """Encode each text in full, append ``end_id`` and concatenate the documents into one stream.

    The first pass stores the token ids with partition-local offsets. The second converts these to global
    offsets using a prefix sum of the partition totals. No step processes more than one partition at a time.
    Documents stay in read order unless ``in_id_order`` is set, which sorts by id at the cost of a shuffle.

    Null or empty text encodes to just ``end_id``. Rows with a null id are dropped, and duplicate ids are
    deduplicated by keeping the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary_size = (
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )
    id_type = np.dtype("<u2" if vocabulary_size <= 1 << 16 else "<u4")
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def encode_partition(batches: Batches) -> Batches:
        chunk_offset = 0
        for chunk, texts in iter_text_chunks(batches):
            ids, offsets = encoder_for(broadcast_definition.value).encode(texts)
            ids, offsets = np.insert(
                ids.astype(id_type), offsets[1:], end_id
            ), offsets + np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "part": np.full(
                        len(texts), TaskContext.get().partitionId(), np.int32
                    ),
                    "doc_id": chunk["doc_id"],
                    "start_in_part": chunk_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                }
            )
            chunk_offset += len(ids)

    texts = select_document_texts(docs)
    if in_id_order:
        texts = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    schema = (
        "part int, doc_id bigint, start_in_part bigint, n_tokens bigint, ids binary"
    )
    encoded = store(map_batches(texts, encode_partition, schema), "tokens")

    # Collects only one total per task of the write above.
    totals = dict(encoded.groupBy("part").agg(F.sum("n_tokens")).collect())
    partition_offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    start = F.from_json(F.lit(json.dumps(partition_offsets)), "array<bigint>")[
        F.col("part")
    ] + F.col("start_in_part")
    return TokenStream(
        encoded.select("doc_id", start.alias("start"), "n_tokens", "ids"),
        id_type,
        vocabulary_size,
    )
