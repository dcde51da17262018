"""Test perplexity scores against a recursive reference model, and the quality thresholds derived from them."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.llm import jobs
from rentloom.llm.documents import read_table
from rentloom.llm.kneser_ney import train_language_model
from rentloom.llm.quality import classify_quality, compute_perplexities
from tests.comparing import to_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, documents, texts_by_id


class ReferenceKneserNeyModel:
    """Textbook implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in range(order - 1, 0, -1):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == "<s>" else 1
        self.vocabulary = len(counts[1]) + 1
        self.kept = {}
        self.total = defaultdict(int)
        self.reserved = defaultdict(float)
        for ngram_counts in counts.values():
            discounts = self.discounts(Counter(ngram_counts.values()))
            for ngram, count in ngram_counts.items():
                self.kept[ngram] = count - discounts[min(count, 3) - 1]
                self.total[ngram[:-1]] += count
                self.reserved[ngram[:-1]] += discounts[min(count, 3) - 1]

    @staticmethod
    def discounts(count_of_counts: Counter) -> list[float]:
        if all(count_of_counts[count] for count in (1, 2, 3, 4)):
            base_discount = count_of_counts[1] / (
                count_of_counts[1] + 2 * count_of_counts[2]
            )
            estimates = [
                count
                - (count + 1)
                * base_discount
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                return estimates
        return [0.5, 1.0, 1.5]

    def grams(self, text: str | None) -> list[tuple]:
        tokens = (
            ["<s>"] * (self.order - 1)
            + (text or "").encode().lower().split()
            + ["</s>"]
        )
        return [
            tuple(tokens[start : start + self.order])
            for start in range(len(tokens) - self.order + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / self.vocabulary
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if context not in self.total:
            return lower_order_prob
        return (
            self.kept.get(ngram, 0) + self.reserved[context] * lower_order_prob
        ) / self.total[context]

    def perplexity(self, text: str) -> float:
        return math.exp(
            -np.mean([math.log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def generate_zipf_text(seed: int, length: int) -> str:
    return " ".join(
        f"W{rank}" for rank in np.random.default_rng(seed).zipf(1.5, length)
    )


TRUSTED_ROWS = [
    *((seed, generate_zipf_text(seed, seed)) for seed in range(150)),
    (None, None),
]
ROWS_TO_SCORE = [
    *EDGE_CASE_ROWS,
    *((seed, generate_zipf_text(seed, seed % 90)) for seed in range(100, 220)),
    (300, generate_zipf_text(300, 40_000)),
    (301, "w30 w1 w45 unheard " * 500),
]


@pytest.mark.parametrize("order, wave_bytes", [(1, 1 << 30), (2, 30_000), (3, 1 << 30)])
def test_perplexities_match_reference_model(spark, order, wave_bytes):
    reference = ReferenceKneserNeyModel([text for _, text in TRUSTED_ROWS], order)
    next_words = {ngram[-1] for ngram in reference.kept} | {"unknown"}
    assert sum(
        reference.probability((*[b"w1"] * (order - 1), word)) for word in next_words
    ) == pytest.approx(1)

    model = train_language_model(documents(spark, TRUSTED_ROWS), order, wave_bytes)
    actual = compute_perplexities(
        documents(spark, ROWS_TO_SCORE),
        model,
        shard_grams=2000,
        wave_bytes=3 * wave_bytes,
    ).collect()
    texts = texts_by_id(ROWS_TO_SCORE)
    assert {row.doc_id: row.n_tokens for row in actual} == {
        doc_id: len(reference.grams(texts[doc_id])) for doc_id in texts
    }
    expected = {doc_id: reference.perplexity(texts[doc_id]) for doc_id in texts}
    assert {row.doc_id: row.perplexity for row in actual} == pytest.approx(
        expected, rel=1e-5
    )


def test_job_sets_threshold_per_language_and_rejects_only_low_quality_documents(
    spark, sample_dir
):
    labels_df = read_table(spark, sample_dir, "labels")
    actual = to_pandas(
        jobs.document_quality(spark, sample_dir).join(labels_df, "doc_id", "left")
    )
    assert len(actual) == read_table(spark, sample_dir, "documents").count()
    for _, lang_group in actual.groupby("lang"):
        assert lang_group["threshold"].to_numpy() == pytest.approx(
            np.quantile(lang_group["perplexity"], 0.9)
        )
    assert (actual["kept"] == (actual["perplexity"] <= actual["threshold"])).all()
    assert actual.loc[actual["quality"] == 1, "kept"].all()
    assert actual.loc[actual["quality"] == 0, "kept"].mean() < 0.5


def test_empty_training_set_gives_equal_perplexities_and_keeps_all_documents(spark):
    model = train_language_model(documents(spark, []))
    docs_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "lang", F.when(F.col("doc_id") % 2 == 0, "en")
    )
    actual = classify_quality(docs_df, model).collect()
    assert {row.doc_id: (row.perplexity, row.kept) for row in actual} == dict.fromkeys(
        texts_by_id(EDGE_CASE_ROWS), (1, True)
    )
    assert classify_quality(docs_df.limit(0), model).count() == 0
