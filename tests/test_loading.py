"""Tests for loading and appending extract files."""

from __future__ import annotations

import pandas as pd

from rentloom.plans import jobs
from tests.builders import make_input_df, make_listing
from tests.comparing import assert_same_rows, rows_of


def make_extracts_df(spark, rows_by_extract):
    rows = [
        row | {"extract_id": extract_id}
        for extract_id, extract_rows in rows_by_extract.items()
        for row in extract_rows
    ]
    return make_input_df(spark, "listing_extracts", rows)


def test_each_extract_file_is_loaded_separately(spark, tmp_path):
    rows_by_file = {
        "monday": [make_listing("a", rent=900)],
        "saturday": [make_listing("b")] * 2,
        "tuesday": [make_listing("a", rent=950.5)],
    }
    for file_name, rows in rows_by_file.items():
        pd.DataFrame(rows).drop(columns="loaded_at").to_parquet(
            tmp_path / f"{file_name}.parquet", index=False
        )
    raw_df = jobs.load_raw_listings(spark, "unused", extract_files=str(tmp_path))
    assert_same_rows(
        raw_df.select("extract_id", "listing_id", "rent_min"),
        [(1, "a", 900.0), (3, "a", 950.5)],
    )
