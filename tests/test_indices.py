"""Tests for models with a unique exact solution, checked against results derived directly from the listings."""

from __future__ import annotations
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentloom.models import indices, smoothing
from tests.brute_force import find_connected_components
from tests.builders import make_input_df, latest, make_listing
from tests.comparing import assert_same_rows, connect_duckdb, get_reference_pdf, rows_of


@pytest.fixture(scope="module")
def listings(sample_dir):
    return get_reference_pdf("latest_listings", sample_dir)


def test_index_is_null_for_months_disconnected_from_base_month(spark):
    observations = [
        ("a", 500, 1, 900),
        ("b", 500, 1, 1000),
        ("c", 500, 2, 1100),
        ("d", 700, 5, 2000),
        ("e", 700, 6, 2500),
    ]
    rows = [
        make_listing(
            listing_id, rent=rent, size=size, loaded_at=datetime(2024, month, 3)
        )
        for listing_id, size, month, rent in observations
    ]
    result_df = indices.compute_repeat_listing_index(
        latest(spark, rows).withColumn("city_id", F.lit(1).cast("bigint"))
    )
    assert_same_rows(
        result_df.selectExpr("month(month_start)", "rent_index"),
        [(1, 100.0), (2, 110.0), (5, None), (6, None)],
    )


def test_smoothing_preserves_mean_of_area_without_neighbours(spark):
    def make_area(postal_fsa, west):
        ring = [(west, 0), (west + 1, 0), (west + 1, 1), (west, 1), (west, 0)]
        return {
            "postal_fsa": postal_fsa,
            "boundary": [{"longitude": x, "latitude": y} for x, y in ring],
        }

    areas_df = make_input_df(
        spark,
        "postal_areas",
        [
            make_area("AAA", 0),
            make_area("BBB", 1),
            make_area("CCC", 5),
            make_area("DDD", 9),
        ],
    )
    listings_df = latest(
        spark,
        [
            make_listing("a", rent=1000, postal_code="AAA"),
            make_listing("c", rent=3000, postal_code="CCC"),
        ],
    )
    result_df = (
        smoothing.smooth_area_rents(listings_df, areas_df)
        .filter("bedrooms = 1")
        .select("postal_fsa", "neighbour_count", "smoothed_rent")
    )
    assert_same_rows(
        result_df,
        [("AAA", 1, 1000.0), ("BBB", 1, 1000.0), ("CCC", 0, 3000.0), ("DDD", 0, None)],
    )
