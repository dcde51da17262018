"""Detect benchmark contamination in training text.

Each task splits its documents into shards, builds an FM-index over each shard's words and searches it for the
benchmark phrases. The corpus is never shuffled, and very frequent phrases cause no skew because each shard
processes only its own occurrences.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rentloom.llm.arrays import HashLookup, counts_to_segment_ids, concat_ranges
from rentloom.llm.documents import count_text_bytes
from rentloom.llm.fm_index import FmIndex
from rentloom.llm.storage import store
from rentloom.llm.tasks import prepare_session, iter_text_chunks
from rentloom.llm.words import NON_ALPHANUMERIC, WordIndex, merge_spans

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 16 << 20

_DOCUMENT_END, _FIRST_WORD = 1, 2
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "item_ids": pa.list_(pa.string()),
        "cut_text": pa.binary(),
    }
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find benchmark phrases in each document.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and
    ``clean_text``. ``spans`` holds the merged word ranges that match a phrase, ``n_hit`` is the number of words
    in those ranges, and ``clean_text`` is the text with them removed. ``item_ids`` lists the matched benchmark
    items as sorted, distinct strings.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared by 64-bit fingerprint after
    lowercasing A-Z. A phrase is ``window`` consecutive words of a benchmark item, or the whole item if shorter.

    The benchmark's size is computed first, and it is then broadcast in blocks of about ``block_bytes``, with
    one pass over the corpus per block.

    Each row is evaluated independently, even if its id is null or duplicated. Null and empty texts have no
    words in either input. An item with a null id still produces matches but is omitted from ``item_ids``.
    Other columns are ignored. An empty corpus returns no rows, and an empty benchmark produces no matches.
    """
    findings_df = _search_documents(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes, block_bytes
    )
    return findings_df.selectExpr(
        "row.doc_id",
        *(f"findings.{name}" for name in ("n_words", "n_hit", "spans", "item_ids")),
        "coalesce(CAST(findings.cut_text AS string), row.text) AS clean_text",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all columns."""
    findings_df = _search_documents(
        docs, benchmark, window, SHARD_BYTES, BENCHMARK_BLOCK_BYTES
    )
    return findings_df.where("findings.n_hit = 0").select("row.*")


class _PhraseIndex:
    """Phrases extracted from benchmark items. Phrase ``i`` is ``words[ends[i] - lengths[i] : ends[i]]``."""

    def __init__(self, item_ids: list[str | None], texts: list[bytes], window: int):
        words = WordIndex(texts, NON_ALPHANUMERIC, fold_case=True)
        phrase_lengths = np.minimum(words.counts, window)
        phrase_counts = np.where(
            phrase_lengths > 0, words.counts - phrase_lengths + 1, 0
        )
        self.item_ids = item_ids
        self.items = counts_to_segment_ids(phrase_counts)
        self.words, self.vocabulary = pd.factorize(words.fingerprints())
        self.lengths = phrase_lengths[self.items]
        self.ends = concat_ranges(words.bounds[:-1] + phrase_lengths, phrase_counts)


def _search_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct, with its benchmark matches in a ``findings`` struct."""
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    items_df = items_df.distinct()
    block_count = max(1, math.ceil(count_text_bytes(items_df) / block_bytes))
    findings_df = docs.select(
        F.struct("*").alias("row"),
        F.lit(None).cast(from_arrow_type(_FINDINGS_TYPE)).alias("findings"),
    )
    for block in range(block_count):
        if block:
            findings_df = store(findings_df, "searched")
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(block_count)) == block
        search_udf = _make_block_search_udf(
            items_df.where(in_block), window, shard_bytes
        )
        findings_df = findings_df.withColumn(
            "findings", search_udf("row.text", "findings")
        )
    return findings_df


def _make_block_search_udf(
    items_df: DataFrame, window: int, shard_bytes: int
) -> Callable[[str, str], Column]:
    """Build a UDF that matches texts against one size-bounded benchmark block and merges in previous findings."""
    prepare_session(items_df.sparkSession)
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(
        items_df.toArrow().to_pydict()
    )

    @F.arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def search(
        column_batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        phrases = _PhraseIndex(
            broadcast_items.value["item_id"], broadcast_items.value["text"], window
        )
        batches = (
            pa.record_batch({"text": texts, "earlier": previous})
            for texts, previous in column_batches
        )
        for shard, texts in iter_text_chunks(batches, shard_bytes):
            yield pa.array(
                _search_shard(texts, shard["earlier"].to_pylist(), phrases),
                _FINDINGS_TYPE,
            )

    return search


def _search_shard(
    texts: list[bytes], previous_findings: list[dict | None], phrases: _PhraseIndex
) -> list[tuple]:
    words = WordIndex(texts, NON_ALPHANUMERIC, fold_case=True)
    spans, item_ids = _find_phrase_occurrences(words, phrases)
    findings = []
    for row, (text, previous) in enumerate(zip(texts, previous_findings)):
        if previous:
            spans[row] += [(span["start"], span["end"]) for span in previous["spans"]]
            item_ids[row].update(previous["item_ids"])
        merged_spans = merge_spans(spans[row])
        clean_text = (
            WordIndex([text], NON_ALPHANUMERIC).without(0, merged_spans)
            if merged_spans
            else None
        )
        hit_count = sum(end - start for start, end in merged_spans)
        findings.append(
            (
                words.counts[row],
                hit_count,
                merged_spans,
                sorted(item_ids[row] - {None}),
                clean_text,
            )
        )
    return findings


def _find_phrase_occurrences(
    words: WordIndex, phrases: _PhraseIndex
) -> tuple[defaultdict[int, list], defaultdict[int, set]]:
    """Return the matching word spans and benchmark item ids, each keyed by the text's row in the shard."""
    codes, vocabulary = pd.factorize(words.fingerprints())
    index = FmIndex(np.insert(codes + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END))
    symbols = HashLookup(vocabulary, np.arange(len(vocabulary)) + _FIRST_WORD)[
        phrases.vocabulary
    ][phrases.words]
    first_rows, end_rows = index.search(symbols, phrases.ends, phrases.lengths)

    # Items that share a phrase map to the same suffix array range, so locate each range only once.
    items_by_match = defaultdict(set)
    for phrase in np.flatnonzero(first_rows < end_rows):
        match = (
            first_rows[phrase],
            end_rows[phrase] - first_rows[phrase],
            phrases.lengths[phrase],
        )
        items_by_match[match].add(phrases.item_ids[phrases.items[phrase]])
    range_starts, counts, lengths = (
        np.array(list(items_by_match), np.int64).reshape(-1, 3).T
    )
    positions = index.locate(concat_ranges(range_starts, counts))
    matches = counts_to_segment_ids(counts)

    text_starts = words.bounds + np.arange(len(words.bounds))
    rows = np.searchsorted(text_starts, positions, "right") - 1
    starts = positions - text_starts[rows]
    spans = defaultdict(list)
    item_ids = defaultdict(set)
    match_item_ids = list(items_by_match.values())
    for row, start, end in zip(
        rows.tolist(), starts.tolist(), (starts + lengths[matches]).tolist()
    ):
        spans[row].append((start, end))
    for row, match in set(zip(rows.tolist(), matches.tolist())):
        item_ids[row] |= match_item_ids[match]
    return spans, item_ids
