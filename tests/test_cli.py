"""Test the command-line interface."""

from __future__ import annotations

import pytest

from rentloom.catalogue import JOBS
from rentloom.cli import main
from tests.comparing import assert_same_rows


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_passes_options_to_job_and_writes_output(spark, tiny_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "stamp_loaded_at",
            "--data",
            tiny_dir,
            "--loaded-at",
            "2030-01-02T03:04:05",
            "--output",
            output_path,
        ]
    )
    timestamps_df = (
        spark.read.parquet(output_path).selectExpr("string(loaded_at)").distinct()
    )
    assert_same_rows(timestamps_df, [("2030-01-02 03:04:05",)])


def test_rejects_option_not_supported_by_job(tiny_dir):
    with pytest.raises(SystemExit):
        main(["rent_changes", "--data", tiny_dir, "--cutoff", "2025-01-01"])
