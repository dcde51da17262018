"""Tests for the corpus jobs against their reference SQL, using the sample tables."""

from __future__ import annotations

import duckdb
import pytest

from rentloom.llm import definitions, jobs
from rentloom.llm.__main__ import main
from tests.comparing import assert_same_table

REFERENCE_SQL_BY_JOB = {
    jobs.near_duplicates: definitions.NEAR_DUPLICATES_SQL,
    jobs.exact_duplicates: definitions.EXACT_DUPLICATES_SQL,
    jobs.page_archive_round_trip: definitions.ARCHIVED_PAGES_SQL,
    jobs.benchmark_contamination: definitions.BENCHMARK_CONTAMINATION_SQL,
    jobs.repeated_passages: definitions.REPEATED_PASSAGES_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, sample_dir, job):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    assert_same_table(
        job(spark, sample_dir),
        connection.sql(REFERENCE_SQL_BY_JOB[job]).to_arrow_table(),
    )


def test_cli_writes_parquet_output_and_warc_files(spark, tiny_dir, tmp_path):
    main(
        [
            "page_archive_round_trip",
            "--data",
            tiny_dir,
            "--output",
            f"{tmp_path}/out",
            "--folder",
            f"{tmp_path}/warc",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(f"{tiny_dir}/pages.parquet").count()
    )
    assert list((tmp_path / "warc").glob("*.warc.gz"))
