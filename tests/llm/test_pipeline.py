"""Test the corpus pipeline on a corpus with one injected case per stage. The toxic term is synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from rentloom.llm.documents import read_table
from rentloom.llm.storage import store
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_words, texts_by_id

TOXIC_DOCS = {
    seed: generate_words(seed, 60) + ["snargle"] * 3 for seed in range(100, 130)
}
CLEAN_DOCS = {seed: generate_words(seed, 200) for seed in range(60)}
EXACT_COPY, NEAR_COPY, LEAK = -1, 201, 202
PLANTED_DOCS = {
    EXACT_COPY: [word.upper() for word in CLEAN_DOCS[5]],
    NEAR_COPY: CLEAN_DOCS[6][:-3],
    LEAK: generate_words(300, 40) + generate_words(999, 12),
}


def write_tables(spark, data_dir: str, rows: list[tuple]) -> str:
    labels = [
        (seed, int(seed in TOXIC_DOCS)) for seed in (*range(40), *range(100, 120))
    ]
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, " ".join(generate_words(999, 30)))], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in {**TOXIC_DOCS, **CLEAN_DOCS, **PLANTED_DOCS}.items()
    ]
    return write_tables(spark, str(tmp_path), [*EDGE_CASE_ROWS, *rows])


def test_stages_remove_expected_documents_and_remainder_is_packed(spark, corpus):
    docs_df = read_table(spark, corpus, "documents")
    removed_ids_by_stage = [
        set(TOXIC_DOCS),
        {EXACT_COPY, None, 9000, 9003},
        {NEAR_COPY},
        {LEAK},
    ]
    for (name, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = store(stage(spark, docs_df, corpus), name)
        before, after = set(docs_df.collect()), set(filtered_df.collect())
        assert filtered_df.columns == docs_df.columns and after <= before
        assert {row.doc_id for row in before} - {
            row.doc_id for row in after
        } == removed_ids
        docs_df = filtered_df
    packed_ids = {
        segment.doc_id
        for row in corpus_pipeline.pack(spark, docs_df, corpus).collect()
        for segment in row.boundaries
    }
    assert packed_ids == set(CLEAN_DOCS) | set(texts_by_id(EDGE_CASE_ROWS)) - {
        9000,
        9003,
    }


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_tables(spark, str(tmp_path), [])
        ).count()
        == 0
    )
