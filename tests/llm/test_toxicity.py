"""Test the severity model on parameter recovery and held-out accuracy. The toxic terms are synthetic."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from rentloom.llm import jobs
from rentloom.llm.documents import read_table
from rentloom.llm.ordinal import SparseMatrix, fit_ordinal_regression
from rentloom.llm.toxicity import drop_toxic, score_toxicity, train_severity_model
from tests.comparing import to_pandas
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words

GRADES_SCHEMA = "doc_id bigint, grade int"
INSULTS_BY_GRADE = {0: [], 2: ["grumbl"], 5: ["grumbl", "snarg"]}


def generate_graded_text(seed: int) -> tuple[int, str]:
    rng = random.Random(seed)
    grade = rng.choice([0, 0, 0, 2, 5])
    words = generate_words(seed, rng.randrange(5, 200), vocabulary=800)
    words += [
        stem + "".join(rng.choices("aeiounst", k=3))
        for stem in INSULTS_BY_GRADE[grade]
        for _ in range(3)
    ]
    return grade, " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((seed, generate_graded_text(seed)[1]) for seed in range(400)),
        ],
    )
    labels = [(seed, generate_graded_text(seed)[0]) for seed in range(400)]
    edge_case_labels = [
        (None, 5),
        (9003, None),
        (9000, 0),
        (9006, 0),
        (9006, 0),
        (123_456, 5),
    ]
    return train_severity_model(
        docs_df,
        spark.createDataFrame(labels + edge_case_labels, GRADES_SCHEMA),
        max_rows=350,
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(5)
    features = rng.random((20_000, 4)) < 0.3
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_ordinal_regression(
        SparseMatrix(*np.nonzero(features), np.ones(features.sum())),
        levels,
        4,
        penalty=0.5,
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.1
    )


def test_predicts_three_grades_on_unseen_documents_and_word_forms(spark, model):
    held_out = {seed: generate_graded_text(seed) for seed in range(1000, 1300)}
    scores = to_pandas(
        score_toxicity(
            documents(spark, [(seed, text) for seed, (_, text) in held_out.items()]),
            model,
        )
    )
    scores["truth"] = [held_out[doc_id][0] for doc_id in scores["doc_id"]]
    assert (scores["grade"] == scores["truth"]).mean() > 0.97
    assert (scores["expected_severity"] - scores["truth"]).abs().mean() < 0.2


def test_held_out_accuracy_on_sample_labels(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    docs_df = read_table(spark, data_dir, "documents")
    grades_df = jobs.load_severity_grades(spark, data_dir)
    scores_df = score_toxicity(
        docs_df.where("doc_id % 4 = 0"),
        train_severity_model(docs_df, grades_df.where("doc_id % 4 != 0")),
    )
    held_out = to_pandas(scores_df.drop("grade").join(grades_df, "doc_id"))
    assert held_out.loc[held_out["grade"] == 1, "toxic"].mean() > 0.85
    assert held_out.loc[held_out["grade"] == 0, "toxic"].mean() < 0.01


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = (
        " ".join(generate_words(1, 30_000, vocabulary=1)) + " snargle grumbles" * 300
    )
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, long_text)])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(map(repr, EDGE_CASE_ROWS)) == sorted(
        repr((row.doc_id, row.text)) for row in filtered_df.collect()
    )


@pytest.mark.parametrize(
    "labels, severity",
    [([], 0), ([(9003, 1), (9005, 1)], 1)],
    ids=["no grade", "one grade"],
)
def test_predicts_constant_severity_with_fewer_than_two_grades(spark, labels, severity):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    scores = score_toxicity(
        docs_df,
        train_severity_model(docs_df, spark.createDataFrame(labels, GRADES_SCHEMA)),
    ).collect()
    assert [row.expected_severity for row in scores] == [severity] * len(EDGE_CASE_ROWS)


def test_empty_table(spark, model):
    assert score_toxicity(documents(spark, []), model).collect() == []
