"""Quality filtering by perplexity under a model trained on trusted text, with a threshold per language.

The model is too large to broadcast, so corpus n-grams are joined with it shard by shard. Two kinds of n-gram
would skew that join, so a bounded number of each is broadcast instead: those frequent in the model are scored
map-side, and those frequent only in the corpus (hot keys) are salted by document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import (
    HashLookup,
    counts_to_offsets,
    counts_to_segment_ids,
    find_run_boundaries,
)
from rentloom.llm.documents import select_document_texts, deduplicate_by_id
from rentloom.llm.kneser_ney import (
    BYTES_PER_PASS,
    LanguageModel,
    hash_ngrams,
    start_context_keys,
    extract_ngrams,
)
from rentloom.llm.storage import store
from rentloom.llm.tasks import (
    Batches,
    hash_to_block,
    pack_by_block,
    pack_by_document,
    flatten_list_array,
    to_list_array,
    map_batches,
    sum_by_document,
    iter_text_chunks,
)
from rentloom.llm.words import combine
from rentloom.operators.joins import null_safe_join, union_all
from rentloom.operators.quantiles import exact_percentiles

KEEP_QUANTILE = 0.9
NGRAMS_PER_SHARD = 1 << 21

# A frequent n-gram needs at least 1/N of the total count, which limits their broadcast to N entries.
_MAX_FREQUENT_NGRAMS = 1 << 22
_MIN_FREQUENT_COUNT = 8
# The hot-key broadcast holds the most common n-grams among those that occur _CROWDED_COUNT or more times in one chunk.
_MAX_CROWDED, _CROWDED_COUNT = 1 << 16, 16
_KEYS_PER_BATCH = 1 << 20
# Each pass rescans the corpus, but shuffles only the n-grams in its own shards.
_MAX_PASSES = 3


def compute_perplexities(
    docs: DataFrame,
    model: LanguageModel,
    shard_grams: int = NGRAMS_PER_SHARD,
    wave_bytes: int = BYTES_PER_PASS,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``n_tokens`` (including the end token) and ``perplexity``.

    A null or empty text is scored as just the end token. Rows with a null id are dropped, and duplicate ids
    are deduplicated by keeping the maximum text. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_document_texts(docs)
    start_weight_col = F.when(
        F.col("key").isin(start_context_keys(model.order)), F.col("weight")
    )
    model_size, total_count, start_weight = model.grams.agg(
        F.count("*"), F.sum("count"), F.sum(start_weight_col)
    ).first()
    is_frequent = F.col("count") >= max(
        _MIN_FREQUENT_COUNT, (total_count or 0) / _MAX_FREQUENT_NGRAMS
    )
    frequent_bc = _broadcast_weights(model.grams.filter(is_frequent))
    rare_ngrams = model.grams.filter(~is_frequent)

    frequent_scores = store(
        _score_frequent_ngrams(texts, model.order, frequent_bc), "tallied"
    )
    hot_keys = (
        frequent_scores.select(F.explode("crowded").alias("key"))
        .groupBy("key")
        .count()
        .orderBy(F.desc("count"), "key")
        .limit(_MAX_CROWDED)
        .select("key")
    )
    hot_ngrams = rare_ngrams.join(F.broadcast(hot_keys), "key", "left_semi")
    hot_bc = _broadcast_weights(hot_keys.join(hot_ngrams, "key", "left").fillna(0))

    corpus_bytes, num_unscored = frequent_scores.agg(
        F.sum("size"), F.sum("unscored")
    ).first()
    num_passes = min(_MAX_PASSES, (corpus_bytes or 0) // wave_bytes + 1)
    shards_per_pass = (model_size + (num_unscored or 0)) // (
        shard_grams * num_passes
    ) + 1
    partial_sums = [frequent_scores.select("doc_id", "n_tokens", "weight")]
    for pass_index in range(num_passes):
        shards = range(pass_index * shards_per_pass, (pass_index + 1) * shards_per_pass)
        pass_ngrams = rare_ngrams.filter(
            f"shiftright(shiftrightunsigned(key, 32) * {num_passes}, 32) = {pass_index}"
        )
        pass_scores = _score_sharded_ngrams(
            texts,
            pass_ngrams,
            model.order,
            frequent_bc,
            hot_bc,
            shards,
            num_passes * shards_per_pass,
        )
        partial_sums.append(
            store(pass_scores, "weights").withColumn("n_tokens", F.lit(0))
        )

    totals = (
        union_all(partial_sums)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("weight").alias("weight"))
    )
    mean_log_prob = model.unknown_log_probability + (
        F.col("weight") + (start_weight or 0.0)
    ) / F.col("n_tokens")
    return totals.select(
        "doc_id", "n_tokens", F.exp(-mean_log_prob).alias("perplexity")
    )


def classify_quality(
    docs: DataFrame, model: LanguageModel, keep_quantile: float = KEEP_QUANTILE
) -> DataFrame:
    """Return the output of ``compute_perplexities`` with ``lang``, the language's ``threshold`` and a ``kept`` flag.

    The threshold is the exact, interpolated ``keep_quantile`` of the perplexities of all documents in the
    language. Documents at or below it are kept, so ties get the same result. A null language forms its own group.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "lang", "text"))
    scored = store(
        docs.select("doc_id", "lang").join(compute_perplexities(docs, model), "doc_id"),
        "perplexities",
    )
    thresholds = exact_percentiles(
        scored, ["lang"], "perplexity", {"threshold": keep_quantile}, "documents"
    )
    with_thresholds = null_safe_join(
        scored, store(thresholds.drop("documents"), "thresholds"), ["lang"]
    )
    return with_thresholds.withColumn("kept", F.col("perplexity") <= F.col("threshold"))


def _broadcast_weights(ngrams: DataFrame) -> Broadcast:
    table = ngrams.select("key", "weight").toArrow()
    return ngrams.sparkSession.sparkContext.broadcast(
        (table["key"].to_numpy(), table["weight"].to_numpy())
    )


def _extract_ngram_keys(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the key and text index of every n-gram up to ``order``, and the token count of each text."""
    words, token_counts = extract_ngrams(texts, order)
    keys = np.column_stack(
        [hash_ngrams(words[start:]) for start in range(order)]
    ).ravel()
    return keys, counts_to_segment_ids(token_counts * order), token_counts


def _score_frequent_ngrams(
    texts: DataFrame, order: int, frequent_bc: Broadcast
) -> DataFrame:
    """Return each document's size, the total ``weight`` of its frequent n-grams and its ``unscored`` n-gram count.

    The first row of each chunk also lists the chunk's hot keys in ``crowded``, once per ``_CROWDED_COUNT`` occurrences.
    """

    def score_batches(batches: Batches) -> Batches:
        frequent_weights = HashLookup(*frequent_bc.value, missing=np.nan)
        for chunk, chunk_texts in iter_text_chunks(batches):
            keys, row_indices, token_counts = _extract_ngram_keys(chunk_texts, order)
            weights = frequent_weights[keys]
            unscored = np.flatnonzero(np.isnan(weights))
            weights[unscored] = 0
            unscored_keys = np.sort(keys[unscored])
            run_bounds = find_run_boundaries(unscored_keys)
            hot_keys = np.repeat(
                unscored_keys[run_bounds[:-1]], np.diff(run_bounds) // _CROWDED_COUNT
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": [len(text) for text in chunk_texts],
                    "n_tokens": token_counts,
                    "weight": np.bincount(row_indices, weights),
                    "unscored": np.bincount(
                        row_indices[unscored], minlength=len(chunk)
                    ),
                    "crowded": to_list_array(
                        hot_keys, np.append(0, np.full(len(chunk), len(hot_keys)))
                    ),
                }
            )

    schema = "doc_id bigint, size bigint, n_tokens bigint, weight double, unscored bigint, crowded array<bigint>"
    return map_batches(texts, score_batches, schema)


def _score_sharded_ngrams(
    texts: DataFrame,
    ngrams: DataFrame,
    order: int,
    frequent_bc: Broadcast,
    hot_bc: Broadcast,
    shards: range,
    num_shards: int,
) -> DataFrame:
    """Sum ``weight`` per document over the ``ngrams`` in ``shards``, a subrange of the ``num_shards`` shards.

    Each task builds a hash table for one model shard at a time and probes it with that shard's streamed corpus
    n-grams. The shard is derived from a key's upper bits, so only the lower 48 bits are shuffled.
    """

    def partition_model(batches: Batches) -> Batches:
        for batch in batches:
            keys = batch["key"].to_numpy()
            yield pack_by_block(
                hash_to_block(keys, num_shards),
                **_split_keys(keys),
                weights=batch["weight"].to_numpy(),
            )

    def partition_corpus(batches: Batches) -> Batches:
        frequent_weights, hot_weights = (
            HashLookup(*bc.value, missing=np.nan) for bc in (frequent_bc, hot_bc)
        )
        for chunk, chunk_texts in iter_text_chunks(batches):
            keys, row_indices, _ = _extract_ngram_keys(chunk_texts, order)
            shard_ids = hash_to_block(keys, num_shards)
            selected = np.flatnonzero(
                (shard_ids >= shards.start) & (shard_ids < shards.stop)
            )
            selected = selected.compress(np.isnan(frequent_weights[keys[selected]]))
            shard_ids = shard_ids[selected]
            keys = keys[selected]
            doc_ids = chunk["doc_id"].to_numpy()[row_indices[selected]]
            hot_indices = np.flatnonzero(~np.isnan(hot_weights[keys]))
            salts = combine(
                doc_ids[hot_indices].view(np.uint64), keys[hot_indices].view(np.uint64)
            )
            shard_ids[hot_indices] = shards.start + hash_to_block(salts, len(shards))
            yield pack_by_block(shard_ids, **_split_keys(keys), doc_ids=doc_ids)

    def join_and_sum(batches: Batches) -> Batches:
        hot_keys, hot_weights = hot_bc.value
        for _, parts in groupby(
            _split_batches_by_shard(batches), key=lambda part: part["block"][0]
        ):
            model_parts = [(_combine_keys(**_split_keys(hot_keys)), hot_weights)]
            weight_lookup = None
            for part in parts:
                keys = _combine_keys(
                    flatten_list_array(part["low"]), flatten_list_array(part["high"])
                )
                if not part["is_corpus"][0].as_py():
                    model_parts.append((keys, flatten_list_array(part["weights"])))
                    continue
                weight_lookup = weight_lookup or HashLookup(
                    *map(np.concatenate, zip(*model_parts))
                )
                doc_ids = flatten_list_array(part["doc_ids"])
                weights = weight_lookup[keys]
                doc_starts = find_run_boundaries(doc_ids)[:-1]
                sums = np.add.reduceat(weights, doc_starts)
                yield pack_by_document(
                    doc_ids[doc_starts][sums != 0], len(shards), weight=sums[sums != 0]
                )

    model_side = map_batches(
        ngrams.select("key", "weight"),
        partition_model,
        _packed_schema("weights array<float>"),
    )
    corpus_side = map_batches(
        texts, partition_corpus, _packed_schema("doc_ids array<bigint>")
    )
    unioned = model_side.unionByName(corpus_side, allowMissingColumns=True).withColumn(
        "is_corpus", F.isnull("weights")
    )
    sharded = unioned.repartition("block").sortWithinPartitions("block", "is_corpus")
    partial_sums = map_batches(
        sharded,
        join_and_sum,
        "block bigint, doc_ids array<bigint>, weight array<float>",
    )
    return sum_by_document(partial_sums, "weight")


def _packed_schema(value_field: str) -> str:
    return f"block bigint, low array<int>, high array<smallint>, {value_field}"


def _split_keys(keys: np.ndarray) -> dict[str, np.ndarray]:
    return {"low": keys.astype(np.int32), "high": (keys >> 32).astype(np.int16)}


def _combine_keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low.view(np.uint32)


def _split_batches_by_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of bounded size, starting a new slice whenever the shard or join side changes."""
    for batch in batches:
        slice_ids = (
            counts_to_offsets(batch["low"].value_lengths().to_numpy())[:-1]
            // _KEYS_PER_BATCH
        )
        bounds = find_run_boundaries(
            batch["block"].to_numpy(),
            batch["is_corpus"].to_numpy(zero_copy_only=False),
            slice_ids,
        )
        yield from (batch[start:end] for start, end in pairwise(bounds.tolist()))
