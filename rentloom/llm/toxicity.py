"""Toxicity severity scoring using ordinal regression on sparse word features.

A document's features are its lowercased words and their prefixes, which approximate stemming for inflected
languages. Features are identified by 64-bit fingerprints so that benign words do not collide with toxic ones.
The model is trained on a bounded sample of labelled documents and then scores every row without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.llm.arrays import (
    HashLookup,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    find_run_boundaries,
)
from rentloom.llm.documents import deduplicate_by_id
from rentloom.llm.ordinal import (
    SparseMatrix,
    exceedance_probabilities,
    fit_ordinal_regression,
)
from rentloom.llm.storage import ScratchWorkspace
from rentloom.llm.tasks import Batches, map_batches, prepare_session, iter_text_chunks
from rentloom.llm.words import (
    NON_ALPHANUMERIC,
    WordIndex,
    fingerprints,
    compute_shingle_sets,
)

MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 1024
STEM_LENGTHS_BYTES = (4, 5, 6, 7, 8)
TOXICITY_THRESHOLD = 0.5

# Length normalization pivot: beyond this word count, each feature occurrence is increasingly down-weighted.
_PIVOT_WORDS = 100


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal regression model: feature weights, ascending grades, and the thresholds between adjacent grades."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_features: int = MAX_FEATURES,
    penalty: float = 0.5,
) -> SeverityModel:
    """Train a severity model from ``labels``, which maps ``doc_id`` to an integer ``grade`` (higher is more toxic).

    At most ``max_rows`` labelled documents are sampled by id hash, then exact and near duplicates are removed.
    Spark selects the ``max_features`` features most correlated with high grades, so the training matrix is
    sparse and at most ``max_rows`` by ``max_features``.

    Labels with a null id, a null grade or no matching document are ignored. Duplicate labels resolve to the
    highest grade. With only one distinct grade the model always predicts it; with none it predicts 0.
    """
    valid_labels = (
        labels.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("grade").cast("int").alias("grade"))
    )
    sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    with ScratchWorkspace(docs.sparkSession) as workspace:
        labelled = docs.select(F.col("doc_id").cast("bigint"), "text").join(
            F.broadcast(sampled_labels), "doc_id"
        )
        hashed = map_batches(
            labelled,
            _with_minhash,
            "doc_id bigint, text string, grade int, family bigint",
        )
        hashed = deduplicate_by_id(workspace.store(hashed, "labelled"))
        deduplicated = hashed.groupBy("family", "grade").agg(
            F.min_by(F.struct("doc_id", "text"), "doc_id").alias("row")
        )
        sample = workspace.store(deduplicated.select("row.*", "grade"), "sample")

        sample_labels = sample.select("doc_id", "grade").toArrow().sort_by("doc_id")
        distinct_grades, levels = np.unique(
            sample_labels["grade"].to_numpy(), return_inverse=True
        )
        if len(distinct_grades) < 2:
            constant_grade = np.append(distinct_grades, 0)[:1].astype(np.int32)
            return SeverityModel(
                np.zeros(0, np.int64), np.zeros(0), constant_grade, np.zeros(0)
            )
        features = _select_top_features(
            sample, sample_labels["grade"].to_numpy(), max_features
        )
        matrix = _collect_feature_matrix(
            sample, sample_labels["doc_id"].to_numpy(), features
        )

    weights, thresholds = fit_ordinal_regression(matrix, levels, len(features), penalty)
    return SeverityModel(
        features[weights != 0], weights[weights != 0], distinct_grades, thresholds
    )


def score_toxicity(
    docs: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, the median ``grade`` and ``toxic`` for each row of ``docs``.

    A row is toxic if its expected grade is at least ``threshold``. Every row is scored on its full text, even
    if its id is null or duplicated. Null and empty texts have no features, so they score the same as any text
    with no known features. Other columns are ignored, and empty input produces empty output.
    """
    scored = docs.select(
        "doc_id", _predict_severity(docs.sparkSession, model).alias("severity")
    ).select("doc_id", "severity.*")
    return scored.withColumn("toxic", F.col("expected_severity") >= threshold)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` flags as toxic, preserving all columns."""
    return docs.where(
        _predict_severity(docs.sparkSession, model)["expected_severity"] < threshold
    )


def _predict_severity(spark: SparkSession, model: SeverityModel) -> Column:
    prepare_session(spark)

    @F.arrow_udf("expected_severity double, grade int")
    def severity(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for _, texts in iter_text_chunks(
            pa.record_batch({"text": text_array}) for text_array in text_arrays
        ):
            scores = _build_feature_matrix(texts, model.features).scores(
                model.weights, len(texts)
            )
            exceedance = exceedance_probabilities(scores, model.thresholds)
            expected = model.grades[0] + exceedance @ np.diff(model.grades)
            median = model.grades[(exceedance >= 0.5).sum(axis=1)]
            yield pa.StructArray.from_arrays(
                [pa.array(expected), pa.array(median)], ["expected_severity", "grade"]
            )

    return severity("text")


def _extract_word_features(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count per text, the vocabulary index of each word, and a feature row per vocabulary entry.

    Each row holds the hashes of a word's stems, followed by that of the full word. Stems longer than the word are 0.
    """
    words = WordIndex(texts, NON_ALPHANUMERIC, fold_case=True)
    word_ids, vocab_hashes = pd.factorize(words.fingerprints())
    last_occurrence = np.zeros(len(vocab_hashes), np.int64)
    last_occurrence[word_ids] = np.arange(len(word_ids))
    starts = words.starts[last_occurrence]
    ends = words.ends[last_occurrence]
    stems = [
        fingerprints(words.data, starts, starts + size) * (starts + size <= ends)
        for size in STEM_LENGTHS_BYTES
    ]
    return (
        words.counts,
        word_ids,
        np.column_stack([*stems, ~vocab_hashes]).view(np.int64),
    )


def _count_features(
    word_counts: np.ndarray, word_ids: np.ndarray, vocab_columns: np.ndarray
) -> SparseMatrix:
    """Count feature occurrences per text, given each vocabulary entry's feature column indices (-1 if absent)."""
    features_per_word = (vocab_columns >= 0).sum(axis=1)
    positions = np.flatnonzero(features_per_word[word_ids])
    counts = features_per_word[word_ids[positions]]
    columns = vocab_columns[vocab_columns >= 0][
        concat_ranges(counts_to_offsets(features_per_word)[word_ids[positions]], counts)
    ]
    packed_keys = np.sort(
        np.repeat(counts_to_segment_ids(word_counts)[positions], counts) << 32 | columns
    )
    bounds = find_run_boundaries(packed_keys)
    return SparseMatrix(
        packed_keys[bounds[:-1]] >> 32,
        packed_keys[bounds[:-1]] & 0xFFFFFFFF,
        np.diff(bounds),
    )


def _build_feature_matrix(texts: list[bytes], features: np.ndarray) -> SparseMatrix:
    """Build a sparse text-by-feature matrix of log-scaled, length-normalized counts."""
    word_counts, word_ids, vocab_features = _extract_word_features(texts)
    columns = (
        HashLookup(features, np.arange(1, len(features) + 1))[vocab_features.ravel()]
        - 1
    )
    rows, columns, counts = _count_features(
        word_counts, word_ids, columns.reshape(vocab_features.shape)
    )
    return SparseMatrix(
        rows,
        columns,
        np.log1p(counts) / np.sqrt(1 + np.log1p(word_counts[rows] / _PIVOT_WORDS) ** 2),
    )


def _with_minhash(batches: Batches) -> Batches:
    """Append each text's MinHash (minimum shingle hash) as ``family``. Most near duplicates share this value."""
    for chunk, texts in iter_text_chunks(batches):
        shingles, bounds = compute_shingle_sets(texts, 5)
        min_hashes = np.append(shingles, 0)[bounds[:-1]] * (np.diff(bounds) > 0)
        yield chunk.append_column("family", pa.array(min_hashes))


def _select_top_features(
    sample: DataFrame, grades: np.ndarray, limit: int
) -> np.ndarray:
    """Return up to ``limit`` features whose presence is most positively correlated with the grade."""

    def compute_partial_stats(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            word_counts, word_ids, vocab_features = _extract_word_features(texts)
            columns, features = pd.factorize(vocab_features.ravel())
            counts = _count_features(
                word_counts,
                word_ids,
                np.where(
                    vocab_features != 0, columns.reshape(vocab_features.shape), -1
                ),
            )
            doc_freq = np.bincount(counts.columns, minlength=len(features))
            grade_sums = np.bincount(
                counts.columns, chunk["grade"].to_numpy()[counts.rows], len(features)
            )
            yield pa.record_batch(
                {
                    "feature": features,
                    "holders": doc_freq,
                    "grade_sum": grade_sums.astype(float),
                }
            )

    partial_stats = map_batches(
        sample,
        compute_partial_stats,
        "feature bigint, holders bigint, grade_sum double",
    )
    totals = partial_stats.groupBy("feature").agg(
        F.sum("holders").alias("holders"), F.sum("grade_sum").alias("grade_sum")
    )
    doc_freq = F.col("holders")
    centred_sum = F.col("grade_sum") - doc_freq * float(grades.mean())
    ranked = totals.where(
        (doc_freq > 1) & (doc_freq < len(grades)) & (centred_sum > 0)
    ).orderBy(
        F.desc(centred_sum / F.sqrt(doc_freq * (1 - doc_freq / len(grades)))), "feature"
    )
    return ranked.limit(limit).toArrow()["feature"].to_numpy()


def _collect_feature_matrix(
    sample: DataFrame, sorted_ids: np.ndarray, features: np.ndarray
) -> SparseMatrix:
    def compute_entries(batches: Batches) -> Batches:
        for chunk, texts in iter_text_chunks(batches):
            rows, columns, values = _build_feature_matrix(texts, features)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "column": columns,
                    "value": values,
                }
            )

    entries = map_batches(
        sample, compute_entries, "doc_id bigint, column bigint, value double"
    ).toArrow()
    doc_ids, columns, values = entries.sort_by(
        [("doc_id", "ascending"), ("column", "ascending")]
    ).columns
    return SparseMatrix(
        np.searchsorted(sorted_ids, doc_ids.to_numpy()),
        columns.to_numpy(),
        values.to_numpy(),
    )
