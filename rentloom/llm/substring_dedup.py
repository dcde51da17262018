"""Substring deduplication: remove long passages found in earlier documents, using sharded suffix automata.

Documents are split into overlapping segments (``piece`` in column names) of under two hundred words. Matching
every segment against the automata of the whole corpus would take quadratic time, so candidates are first
generated from fingerprints:

1. Winnowing (Schleimer, Wilkerson and Aiken, 2003) finds the documents that may share a window with another.
2. Among those, each segment is paired with earlier segments that share a window fingerprint. Positions are not kept.

The earlier segments form the reference, which is partitioned into shards of bounded size with one automaton each.
Each segment is matched against the shards that hold its candidates. The matching statistics, which compare the
actual words rather than hashes, determine the spans to remove.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import (
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
    stable_argsort,
)
from rentloom.llm.documents import (
    broadcast_if_small,
    select_document_texts,
    keep_documents_by_id,
    count_text_bytes,
)
from rentloom.llm.storage import ScratchWorkspace, store
from rentloom.llm.suffix_automaton import SuffixAutomaton
from rentloom.llm.tasks import (
    Batches,
    hash_to_block,
    pack_by_block,
    pack_by_document,
    flatten_list_array,
    map_batches,
    map_groups,
    iter_text_chunks,
)
from rentloom.llm.words import (
    WordIndex,
    combine,
    merge_spans,
    compute_window_fingerprints,
)
from rentloom.operators.joins import null_safe_join

MIN_WORDS = 50
WINDOWS_PER_SEGMENT = 128
WORDS_PER_SHARD = 1 << 16
MAX_BROADCAST_SHARDS = 4

# Maximum text size of a broadcast shard. An automaton's size is linear in the size of its text.
_MAX_BROADCAST_TEXT = 1 << 20
# Text bytes per block of window fingerprints: about a million fingerprints for prose, four million at most.
_BYTES_PER_BLOCK = 8 << 20
# Number of adjacent segments assigned to the same shard, so that a long duplicate touches few shards.
_SEGMENTS_PER_GROUP = 8
# Split skewed shards so that each queue holds at most roughly this many times as many segments as a shard.
_SKEW_SPLIT_FACTOR = 16
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCHES_SCHEMA = "doc_id bigint, start bigint, end bigint"

# Parallel arrays for a chunk: 64-bit key, row index of the text, and segment index within that text.
KeyArrays = tuple[np.ndarray, np.ndarray, np.ndarray]


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    piece_windows: int = WINDOWS_PER_SEGMENT,
    shard_words: int = WORDS_PER_SHARD,
    broadcast_shards: int = MAX_BROADCAST_SHARDS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and the deduplicated ``text``.

    Words are split on ASCII whitespace and compared without normalization. A word is removed if it is part of
    ``min_words`` consecutive words that also occur in a document with a smaller id, even if they are removed
    from that document too. ``spans`` holds the maximal removed word ranges; the surrounding whitespace is
    preserved. Repeats within a single document are kept.

    The reference grows with the corpus, so only the automata of the ``broadcast_shards`` most queried shards are
    broadcast. Every other shard is sent only to the tasks that match segments against it.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping
    the maximum text. Other columns are ignored, and empty input returns no rows.
    """
    texts = select_document_texts(docs)
    with ScratchWorkspace(docs.sparkSession) as workspace:
        doc_pairs = _find_candidate_pairs(
            texts,
            partial(_compute_minimizer_keys, width=min_words),
            _BYTES_PER_BLOCK * max(1, min_words // 4),
        )
        candidate_ids = doc_pairs.selectExpr(
            "explode(array(doc_id, source_id)) AS doc_id"
        ).distinct()
        candidate_docs = workspace.store(
            keep_documents_by_id(texts, candidate_ids), "suspects"
        )

        window_key_fn = partial(
            _compute_window_keys, width=min_words, piece_windows=piece_windows
        )
        segment_pairs = workspace.store(
            _find_candidate_pairs(candidate_docs, window_key_fn, _BYTES_PER_BLOCK),
            "routes",
        )
        assignments = workspace.store(
            _assign_segments_to_shards(
                segment_pairs, max(1, shard_words // (piece_windows + min_words))
            ),
            "uses",
        )
        segments = workspace.store(
            _extract_segments(candidate_docs, assignments, min_words, piece_windows),
            "pieces",
        )
        match_fn = partial(
            _find_matching_spans, min_words=min_words, piece_windows=piece_windows
        )
        matches = store(
            _match_segments(segments, match_fn, broadcast_shards), "matches"
        )

    spans = _collect_by_document(matches, "spans")
    schema = f"doc_id bigint, n_words bigint, n_removed bigint, spans {dict(spans.dtypes)['spans']}, text binary"
    deduplicated = map_batches(
        texts.join(spans, "doc_id", "left"), _remove_spans, schema
    )
    return deduplicated.withColumn("text", F.col("text").cast("string"))


def _window_starts(words: WordIndex, width: int) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(words.counts - width + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), counts_to_segment_ids(counts)


def _compute_window_keys(words: WordIndex, width: int, piece_windows: int) -> KeyArrays:
    starts, rows = _window_starts(words, width)
    segment_ids = (starts - words.bounds[rows]) // piece_windows
    return (
        compute_window_fingerprints(words.fingerprints(), width)[starts],
        rows,
        segment_ids,
    )


def _compute_minimizer_keys(words: WordIndex, width: int) -> KeyArrays:
    """Key each window by the minimum hash of its half-window n-grams. Adjacent windows usually share one key."""
    starts, rows = _window_starts(words, width)
    ngram_size = (width + 1) // 2
    minimizers = compute_window_fingerprints(
        compute_window_fingerprints(words.fingerprints(), ngram_size),
        width - ngram_size + 1,
        np.minimum,
    )[starts]
    run_starts = find_run_boundaries(rows, minimizers)[:-1]
    return (
        combine(minimizers[run_starts], minimizers[run_starts]),
        rows[run_starts],
        np.zeros_like(run_starts),
    )


def _find_candidate_pairs(
    texts: DataFrame, key_fn: Callable[[WordIndex], KeyArrays], bytes_per_block: int
) -> DataFrame:
    """Pair each segment with a source segment in an earlier document for each of its repeated keys.

    Any earlier document with the key is a valid source. Each chunk therefore resolves repeats among its own
    documents map-side and shuffles each key for only one of them, so a very common passage does not skew a block.
    """
    block_count = count_text_bytes(texts) // bytes_per_block + 1

    def partition_keys(batches: Batches) -> Batches:
        for chunk, chunk_texts in iter_text_chunks(batches):
            keys, rows, segment_ids = key_fn(WordIndex(chunk_texts))
            doc_ids = chunk["doc_id"].to_numpy()[rows]
            segment_hashes = combine(
                doc_ids.view(np.uint64), segment_ids.view(np.uint64)
            )

            # The first document with a key still needs a source for each of its segments containing that key.
            repeat_idx, first_idx = _find_repeated_keys(keys, doc_ids)
            is_resolved = doc_ids[repeat_idx] > doc_ids[first_idx]
            same_doc_idx = repeat_idx[~is_resolved]
            same_doc_idx = same_doc_idx[
                np.unique(
                    combine(keys[same_doc_idx], segment_hashes[same_doc_idx]),
                    return_index=True,
                )[1]
            ]
            unresolved_idx = np.concatenate(
                [same_doc_idx, np.delete(np.arange(len(keys)), repeat_idx)]
            )

            # Emit each locally resolved pair as two entries under a synthetic key, so it is recovered after the shuffle.
            repeat_idx = repeat_idx[is_resolved]
            first_idx = first_idx[is_resolved]
            pair_keys, unique_idx = np.unique(
                combine(segment_hashes[repeat_idx], segment_hashes[first_idx]),
                return_index=True,
            )
            output_idx = np.concatenate(
                [repeat_idx[unique_idx], first_idx[unique_idx], unresolved_idx]
            )
            keys = np.concatenate([pair_keys, pair_keys, keys[unresolved_idx]]).view(
                np.int64
            )
            blocks = hash_to_block(keys, block_count)
            yield pack_by_block(
                blocks,
                keys=keys,
                doc_ids=doc_ids[output_idx],
                pieces=segment_ids[output_idx].astype(np.int32),
            )

    def find_pairs(block: pa.Table) -> pa.Table:
        doc_ids = flatten_list_array(block["doc_ids"])
        segment_ids = flatten_list_array(block["pieces"])
        repeat_idx, first_idx = _find_repeated_keys(
            flatten_list_array(block["keys"]), doc_ids
        )
        columns = {"doc_ids": doc_ids[repeat_idx], "pieces": segment_ids[repeat_idx]}
        columns |= {
            "source_ids": doc_ids[first_idx],
            "source_pieces": segment_ids[first_idx],
        }
        pairs = _drop_duplicate_rows(
            pa.table(columns).filter(doc_ids[repeat_idx] > doc_ids[first_idx])
        )
        return pa.table(
            pack_by_document(
                block_count=block_count,
                **{name: pairs[name].to_numpy() for name in columns},
            )
        )

    def deduplicate_pairs(block: pa.Table) -> pa.Table:
        names = ["doc_id", "piece", "source_id", "source_piece"]
        return _drop_duplicate_rows(
            pa.table({name: flatten_list_array(block[f"{name}s"]) for name in names})
        )

    segment_fields = "doc_ids array<bigint>, pieces array<int>"
    source_fields = "source_ids array<bigint>, source_pieces array<int>"
    key_blocks = map_batches(
        texts, partition_keys, f"block bigint, keys array<bigint>, {segment_fields}"
    )
    pair_blocks = map_groups(
        key_blocks,
        ["block"],
        find_pairs,
        f"block bigint, {segment_fields}, {source_fields}",
    )
    return map_groups(
        pair_blocks,
        ["block"],
        deduplicate_pairs,
        "doc_id bigint, piece int, source_id bigint, source_piece int",
    )


def _drop_duplicate_rows(table: pa.Table) -> pa.Table:
    return table.group_by(table.column_names, use_threads=False).aggregate([])


def _find_repeated_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each repeated occurrence of a key and of its first occurrence, by ``doc_id`` order."""
    # Many keys are unique. A cheap sort on the low bits filters those out first.
    short_keys = keys.view(np.int64) & (2**40 - 1)
    order = stable_argsort(short_keys)
    run_lengths = np.diff(find_run_boundaries(short_keys[order]))
    candidate_idx = order[np.repeat(run_lengths > 1, run_lengths)]
    candidate_idx = candidate_idx[
        np.lexsort((doc_ids[candidate_idx], keys[candidate_idx]))
    ]
    bounds = find_run_boundaries(keys[candidate_idx])
    first_idx = np.repeat(candidate_idx[bounds[:-1]], np.diff(bounds))
    return (
        candidate_idx[candidate_idx != first_idx],
        first_idx[candidate_idx != first_idx],
    )


def _assign_segments_to_shards(pairs: DataFrame, segments_per_shard: int) -> DataFrame:
    """Assign segments to a ``shard`` and ``queue``, as either a query or a reference (``is_reference``).

    ``queue`` is a salt: a skewed shard is split into several queues, and its reference is replicated to each.
    """
    shard_count = (
        pairs.select("source_id", "source_piece").distinct().count()
        // segments_per_shard
        + 1
    )
    shard = F.expr(
        f"pmod(xxhash64(source_id, source_piece DIV {_SEGMENTS_PER_GROUP}), {shard_count}) AS shard"
    )
    queries = pairs.select("doc_id", "piece", shard).distinct()
    references = (
        pairs.select("source_id", "source_piece", shard)
        .distinct()
        .toDF(*queries.columns)
    )
    queue_count = F.ceil(F.count("*") / (_SKEW_SPLIT_FACTOR * segments_per_shard))
    queues_per_shard = queries.groupBy("shard").agg(queue_count.alias("queue_count"))

    def assign_queues(df: DataFrame, queue_expr: str, is_reference: bool) -> DataFrame:
        joined = null_safe_join(df, queues_per_shard, ["shard"])
        return joined.selectExpr(
            *queries.columns,
            f"{queue_expr} AS queue",
            f"{is_reference} AS is_reference",
        )

    salted_queries = assign_queues(
        queries, "pmod(xxhash64(piece, doc_id), queue_count)", False
    )
    return salted_queries.union(
        assign_queues(references, "explode(sequence(0, queue_count - 1))", True)
    )


def _collect_by_document(stored_df: DataFrame, output_col: str) -> DataFrame:
    """Collect narrow rows into one array of structs per ``doc_id``, ready to join to the texts."""
    entry = F.struct(*stored_df.drop("doc_id").columns)
    return broadcast_if_small(
        stored_df.groupBy("doc_id").agg(F.collect_list(entry).alias(output_col)),
        stored_df.count(),
    )


def _extract_segments(
    texts: DataFrame, assignments: DataFrame, min_words: int, piece_windows: int
) -> DataFrame:
    """Add the segment ``text`` to each assignment. Segment ``n`` covers the ``n``-th run of ``piece_windows`` windows."""

    def slice_texts(batches: Batches) -> Batches:
        for chunk, chunk_texts in iter_text_chunks(batches):
            words, segments = WordIndex(chunk_texts), pa.RecordBatch.from_struct_array(
                pc.list_flatten(chunk["uses"])
            )
            rows = counts_to_segment_ids(chunk["uses"].value_lengths().to_numpy())
            first_words = (
                words.bounds[rows]
                + segments["piece"].to_numpy().astype(np.int64) * piece_windows
            )
            last_words = (
                np.minimum(
                    first_words + piece_windows + min_words - 1, words.bounds[rows + 1]
                )
                - 1
            )
            segment_texts = [
                words.data[start:end]
                for start, end in zip(words.starts[first_words], words.ends[last_words])
            ]
            yield segments.add_column(
                0, "doc_id", chunk["doc_id"].take(rows)
            ).append_column("text", pa.array(segment_texts))

    joined = texts.join(_collect_by_document(assignments, "uses"), "doc_id")
    return map_batches(
        joined, slice_texts, f"{assignments.schema.toDDL()}, text binary"
    )


def _match_segments(
    pieces: DataFrame,
    match_fn: Callable[[SuffixAutomaton, pa.Table], pa.Table],
    broadcast_shards: int,
) -> DataFrame:
    """Match each query segment against its shard's automaton: map-side if broadcast, otherwise grouped by queue."""
    is_primary_reference = F.col("is_reference") & (F.col("queue") == 0)
    shard_stats = pieces.groupBy("shard").agg(
        F.count_if(~F.col("is_reference")).alias("visits"),
        F.sum(F.when(is_primary_reference, F.length("text"))).alias("size"),
    )
    broadcast_candidates = shard_stats.filter(
        F.col("size") <= _MAX_BROADCAST_TEXT
    ).orderBy(F.desc("visits"), "shard")
    is_broadcast = F.col("shard").isin(
        [row.shard for row in broadcast_candidates.take(broadcast_shards)]
    )

    def build_pickled_automaton(shard: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [pickle.dumps(_build_automaton(shard))],
            }
        )

    references = pieces.filter(is_broadcast & is_primary_reference)
    automata = map_groups(
        references, ["shard"], build_pickled_automaton, "shard bigint, automaton binary"
    )
    broadcast_automata = pieces.sparkSession.sparkContext.broadcast(
        dict(automata.collect())
    )

    def match_map_side(batches: Batches) -> Batches:
        load_automaton = cache(
            lambda shard: pickle.loads(broadcast_automata.value[shard])
        )
        for batch in batches:
            for shard in pc.unique(batch["shard"]):
                queries = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
                yield from match_fn(load_automaton(shard.as_py()), queries).to_batches()

    def match_queue(queue: pa.Table) -> pa.Table:
        return match_fn(
            _build_automaton(queue.filter(queue["is_reference"])),
            queue.filter(pc.invert(queue["is_reference"])),
        )

    map_side_matches = map_batches(
        pieces.filter(is_broadcast & ~F.col("is_reference")),
        match_map_side,
        _MATCHES_SCHEMA,
    )
    return map_side_matches.union(
        map_groups(
            pieces.filter(~is_broadcast),
            ["shard", "queue"],
            match_queue,
            _MATCHES_SCHEMA,
        )
    )


def _build_automaton(reference: pa.Table) -> SuffixAutomaton:
    ordered = reference.sort_by("doc_id")
    return SuffixAutomaton(
        zip(
            ordered["doc_id"].to_pylist(), map(bytes.split, ordered["text"].to_pylist())
        )
    )


def _find_matching_spans(
    automaton: SuffixAutomaton, pieces: pa.Table, min_words: int, piece_windows: int
) -> pa.Table:
    """Return each segment's maximal spans covered by matches of at least ``min_words`` words with earlier documents."""
    spans = []
    for doc_id, segment_id, text in zip(
        *(pieces[name].to_pylist() for name in ("doc_id", "piece", "text"))
    ):
        statistics = enumerate(
            automaton.matching_statistics(text.split(), min_words),
            segment_id * piece_windows + 1,
        )
        matches = (
            (end - length, end)
            for end, (length, source_id) in statistics
            if length == min_words and source_id < doc_id
        )
        spans += [(doc_id, *span) for span in merge_spans(matches)]
    return pa.table(
        list(np.array(spans, np.int64).reshape(-1, 3).T), ["doc_id", "start", "end"]
    )


def _remove_spans(batches: Batches) -> Batches:
    for chunk, texts in iter_text_chunks(batches):
        words = WordIndex(texts)
        spans = [
            merge_spans((span["start"], span["end"]) for span in row or [])
            for row in chunk["spans"].to_pylist()
        ]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "n_removed": [sum(end - start for start, end in row) for row in spans],
                "spans": pa.array(spans, _SPANS_TYPE),
                "text": [
                    words.without(row, spans[row]) if spans[row] else text
                    for row, text in enumerate(texts)
                ],
            }
        )
