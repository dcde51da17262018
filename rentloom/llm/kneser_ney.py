"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), estimated with joins.

The model is stored so that scoring is a plain sum. A document's log-probability is its number of tokens times
that of an unknown word, plus the ``weight`` of every n-gram of every order that occurs in it and in the model.
A weight is what knowing the n-gram adds to the log-probability of its last word over backing off, plus the
log of the share that the n-gram, as a context, leaves to the order below.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.llm.arrays import counts_to_offsets, concat_ranges
from rentloom.llm.documents import count_text_bytes
from rentloom.llm.storage import ScratchWorkspace, store
from rentloom.llm.tasks import Batches, hash_to_block, map_batches, iter_text_chunks
from rentloom.llm.words import WordIndex
from rentloom.operators.joins import null_safe_join, union_all

NGRAM_ORDER = 2
# Much text is shuffled in several waves, each of which frees its shuffle files for the next.
BYTES_PER_PASS = 96 << 20

# Each wave of counting reads the text again. Joining the counts shuffles more, but reads only them.
_MAX_COUNTING_WAVES, _JOINS_PER_WAVE = 2, 3
# Discounts for counts of 1, 2 and more, where the text is too small or too regular to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Arbitrary 64-bit values that stand for the start and the end of a document among word fingerprints.
_START = 0x243F6A8885A308D3
_END = 0x13198A2E03707344


@dataclass(frozen=True)
class LanguageModel:
    """``grams`` has each n-gram's 64-bit ``key``, ``weight`` and Kneser-Ney ``count``. It grows with the text."""

    grams: DataFrame
    order: int
    unknown_log_probability: float


def train_language_model(
    trusted: DataFrame, order: int = NGRAM_ORDER, wave_bytes: int = BYTES_PER_PASS
) -> LanguageModel:
    """Estimate a model from every n-gram of every row's ``text``. Nothing is sampled or pruned.

    Tokens are runs without ASCII white space, with A-Z lower-cased, and an end mark after each text; a null
    text is that mark alone. One more token stands for all unknown words. Without any text, all tokens
    have probability 1.
    """
    texts = trusted.select("text")
    waves = min(_MAX_COUNTING_WAVES, count_text_bytes(texts) // wave_bytes + 1)
    names = [f"word_{back}" for back in reversed(range(order))]
    with ExitStack() as scratch:
        workspace, *wave_spaces = (
            scratch.enter_context(ScratchWorkspace(trusted.sparkSession))
            for _ in range(waves + 1)
        )
        # A level is the counts of one order, in parts that share no context.
        levels = [
            [
                space.store(_count_ngrams(texts, names, wave, waves), "counts")
                for wave, space in enumerate(wave_spaces)
            ]
        ]
        for size in range(order - 1, 0, -1):
            levels.insert(
                0,
                [
                    workspace.store(
                        _count_continuations(union_all(levels[0]), names[-size:]),
                        "counts",
                    )
                ],
            )

        unigrams = union_all(levels[0]).withColumn(
            "discount", _estimate_discount(union_all(levels[0]))
        )
        word_count, total, reserved = unigrams.agg(
            F.count("*"), F.sum("count"), F.sum("discount")
        ).first()
        uniform, total, reserved = 1 / (word_count + 1), total or 1, reserved or 1.0
        with_context = unigrams.withColumns(
            {"total": F.lit(total), "reserved": F.lit(reserved)}
        )
        estimates, tables = [_interpolate(with_context, F.lit(uniform))], []

        for size in range(2, order + 1):
            context, suffix = names[-size:-1], names[1 - size :]
            lower = workspace.store(union_all(estimates), "estimates")
            discount = _estimate_discount(union_all(levels[size - 1]))
            parts = [part.withColumn("discount", discount) for part in levels[size - 1]]
            sums = F.sum("count").alias("total"), F.sum("discount").alias("reserved")
            contexts = workspace.store(
                union_all(parts).groupBy(*context).agg(*sums), "contexts"
            )

            backoffs = contexts.select(*context, F.expr("ln(reserved / total)")).toDF(
                *suffix, "backoff"
            )
            weights = _select_ngram_weights(
                lower.join(backoffs, suffix, "full"),
                suffix,
                F.coalesce("backoff", F.lit(0.0)),
            )
            tables.append(store(weights, "n-grams"))
            below = lower.select(*suffix, F.col("probability").alias("below"))
            estimates = [
                _interpolate(
                    null_safe_join(
                        null_safe_join(part, below, suffix), contexts, context
                    ),
                    F.col("below"),
                )
                for part in parts
            ]

        joins = _JOINS_PER_WAVE if waves > 1 else 1
        for part, space in zip(
            estimates, wave_spaces if order > 1 else [workspace], strict=True
        ):
            for join in range(joins):
                share = part.filter(F.pmod(names[-1], F.lit(joins)) == join)
                tables.append(
                    store(_select_ngram_weights(share, names, F.lit(0.0)), "n-grams")
                )
            space.discard()
    return LanguageModel(union_all(tables), order, math.log(reserved / total * uniform))


def extract_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """The n-gram that ends with each token, as one array per position, and each text's number of tokens."""
    words = WordIndex(texts, fold_case=True)
    bounds = counts_to_offsets(words.counts + order)
    tokens = np.full(bounds[-1], _START, np.int64)
    tokens[concat_ranges(bounds[:-1] + order - 1, words.counts)] = (
        words.fingerprints().view(np.int64)
    )
    tokens[bounds[1:] - 1] = _END
    firsts = concat_ranges(bounds[:-1], words.counts + 1)
    return [tokens[firsts + position] for position in range(order)], words.counts + 1


def hash_ngrams(words: Sequence[np.ndarray]) -> np.ndarray:
    """The keys of n-grams given as one array per position: rotate by a bit, then mix in the next word."""
    unsigned = [position.view(np.uint64) for position in words]
    return reduce(lambda key, word: (key << 1 | key >> 63) ^ word, unsigned).view(
        np.int64
    )


def start_context_keys(order: int) -> list[int]:
    """The keys of the runs of start marks, which are the contexts of each document's first token."""
    return [
        int(hash_ngrams([np.array([_START])] * size)[0]) for size in range(1, order)
    ]


def _ngram_key_column(names: Sequence[str]) -> Column:
    """The same keys as ``gram_keys``."""

    def extend(key: Column, word: Column) -> Column:
        return (
            F.shiftleft(key, 1)
            .bitwiseOR(F.shiftrightunsigned(key, 63))
            .bitwiseXOR(word)
        )

    return reduce(extend, map(F.col, names))


def _count_ngrams(
    texts: DataFrame, names: list[str], wave: int, waves: int
) -> DataFrame:
    """How often each of the longest n-grams occurs, for those whose first word belongs to this wave."""

    def grams(batches: Batches) -> Batches:
        for _, chunk_texts in iter_text_chunks(batches):
            words, _ = extract_ngrams(chunk_texts, len(names))
            chosen = np.flatnonzero(hash_to_block(words[0], waves) == wave)
            yield pa.record_batch([position[chosen] for position in words], names)

    return (
        map_batches(texts, grams, ", ".join(f"{name} bigint" for name in names))
        .groupBy(*names)
        .count()
    )


def _count_continuations(longer: DataFrame, names: list[str]) -> DataFrame:
    """The number of distinct words before each n-gram. One at a document's start has none, and keeps its count."""
    counted = F.when(F.col(names[0]) == _START, F.col("count")).otherwise(1)
    return longer.groupBy(*names).agg(F.sum(counted).alias("count"))


def _estimate_discount(counts: DataFrame) -> Column:
    """What is taken from a count of 1, of 2 and of more, estimated from how many n-grams have the counts 1 to 4."""
    having = counts.agg(
        *(F.count_if(F.col("count") == count) for count in (1, 2, 3, 4))
    ).first()
    discounts = _FALLBACK_DISCOUNTS
    if all(having):
        base = having[0] / (having[0] + 2 * having[1])
        estimated = [
            count - (count + 1) * base * having[count] / having[count - 1]
            for count in (1, 2, 3)
        ]
        discounts = estimated if min(estimated) > 0 else discounts
    return (
        F.when(F.col("count") == 1, discounts[0])
        .when(F.col("count") == 2, discounts[1])
        .otherwise(discounts[2])
    )


def _interpolate(counts: DataFrame, below: Column) -> DataFrame:
    """Add each n-gram's ``probability``, given that in the order below, and its log ``gain`` over backing off."""
    own = F.col("count") - F.col("discount")
    backed_off = F.col("reserved") * below
    return counts.withColumns(
        {
            "probability": (own + backed_off) / F.col("total"),
            "gain": F.log1p(own / backed_off),
        }
    )


def _select_ngram_weights(
    estimates: DataFrame, names: Sequence[str], backoff: Column
) -> DataFrame:
    weight = (F.coalesce("gain", F.lit(0.0)) + backoff).cast("float")
    count = F.coalesce("count", F.lit(0))
    return estimates.select(
        _ngram_key_column(names).alias("key"),
        weight.alias("weight"),
        count.alias("count"),
    )
