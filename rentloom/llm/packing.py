"""Sequence packing: split the concatenated documents into fixed-length training sequences."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.token_stream import TokenStream


def pack_sequences(
    stream: TokenStream, length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Pack a token stream into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``boundaries``.

    Sequence ``n`` starts at stream offset ``n * length`` and stores its token ids as bytes of the stream's id
    type. Only the last sequence can be shorter. It is padded to ``length``, unless its size is a power of two,
    which already batches efficiently. ``n_tokens`` excludes padding.

    ``boundaries`` has one struct per document segment in the sequence: its ``offset`` in the sequence,
    ``doc_id``, ``start`` in the document, ``length`` and the document's ``doc_tokens``. A trainer can build
    attention masks and position ids from these. A long document spans as many sequences as needed, and an
    empty stream produces no rows. Each aggregation group holds at most one sequence of tokens.
    """
    bytes_per_token = stream.id_type.itemsize
    exploded_docs = stream.documents.selectExpr(
        "*",
        f"explode(sequence(start DIV {length}, (start + n_tokens - 1) DIV {length})) AS sequence_id",
    )
    segment_bounds = exploded_docs.selectExpr(
        "*",
        f"greatest(sequence_id * {length} - start, 0) AS first",
        f"least((sequence_id + 1) * {length} - start, n_tokens) AS stop",
    )
    segments = segment_bounds.selectExpr(
        "sequence_id",
        f"""struct((start + first) % {length} AS offset, doc_id, first AS start, stop - first AS length,
                   n_tokens AS doc_tokens) AS boundary""",
        f"substring(ids, first * {bytes_per_token} + 1, (stop - first) * {bytes_per_token}) AS ids",
    )
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("boundary.length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("boundary", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment: F.concat(acc, segment)
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        length
    )
    padding = F.lit(np.array(pad_id, stream.id_type).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.rpad(ids, (padded_length * bytes_per_token).cast("int"), padding).alias(
            "ids"
        ),
        F.col("pieces.boundary").alias("boundaries"),
    )
