"""Tests for ML models: accuracy on held-out listings and absence of target leakage."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from rentloom.market.data import MarketData
from rentloom.models import estimator, exits, jobs, segments, valuation
from rentloom.operators.scratch import materialize
from tests import builders
from tests.builders import make_listing
from tests.comparing import assert_same_rows, get_reference_pdf, to_pandas, rows_of


@pytest.fixture(scope="module")
def data(spark, sample_dir) -> MarketData:
    return MarketData(spark, sample_dir)


@pytest.fixture(scope="module")
def latest(data):
    return materialize(data.latest, "latest")


@pytest.fixture(scope="module")
def listings(sample_dir) -> pd.DataFrame:
    return (
        get_reference_pdf("latest_listings", sample_dir)
        .set_index("listing_id")
        .sort_index()
    )


def to_pandas_by_listing(df) -> pd.DataFrame:
    return to_pandas(df).set_index("listing_id").sort_index()


def median_relative_error(predicted, actual) -> float:
    return ((predicted - actual).abs() / actual).median()


def test_rent_predictions_are_null_without_training_data(spark, data):
    listings_df = builders.latest(
        spark, [make_listing("a", loaded_at=datetime(2025, 2, 1))]
    )
    assert rows_of(
        valuation.predict_fair_rents(listings_df, data.areas, jobs.RENT_TRAINING_CUTOFF)
    ) == [("a", 1000, None, None)]
    assert rows_of(
        valuation.predict_fair_rent_intervals(
            listings_df, data.areas, jobs.RENT_TRAINING_CUTOFF
        )
    ) == [("a", 1000, None, None, None)]


def test_size_is_imputed_when_any_other_listing_has_a_size(spark):
    def estimate_sizes(size_by_id):
        listings_df = builders.latest(
            spark,
            [
                make_listing(listing_id, size=size, beds=None)
                for listing_id, size in size_by_id.items()
            ],
        )
        return dict(
            rows_of(
                valuation.impute_sizes(listings_df).select(
                    "listing_id", "estimated_size"
                )
            )
        )

    assert estimate_sizes({"a": 600, "b": None}) == {"a": None, "b": 600}
    ids_df = spark.range(50).selectExpr("string(id) AS listing_id")
    (first_id,), (second_id,) = ids_df.where(
        estimator.assign_fold(estimator.NUM_FOLDS) == 0
    ).take(2)
    assert estimate_sizes({first_id: 600, second_id: 900}) == {
        first_id: 900,
        second_id: 600,
    }


def test_exit_probability_defaults_to_half_without_training_data(spark):
    load_time_by_id = {
        "first": datetime(2024, 1, 1),
        "scored": datetime(2024, 11, 1),
        "last": datetime(2025, 3, 1),
    }
    daily_df = builders.daily(
        spark,
        [
            make_listing(listing_id, loaded_at=loaded_at)
            for listing_id, loaded_at in load_time_by_id.items()
        ],
    )
    result_df = exits.predict_quick_exits(daily_df, jobs.EXIT_TRAINING_CUTOFF)
    assert rows_of(result_df.drop("first_seen")) == [("scored", True, 0.5)]


@pytest.mark.parametrize("different_rents", [1, 6])
def test_few_distinct_points_yield_one_segment_each(spark, different_rents):
    segment_ids = [1] * 40 + list(range(1, different_rents + 1))
    listings_df = builders.latest(
        spark,
        [
            make_listing(str(index), rent=1000 * segment_id)
            for index, segment_id in enumerate(segment_ids)
        ],
    )
    assert_same_rows(
        segments.segment_listings(listings_df).drop("listing_id"),
        [(1000.0 * segment_id, segment_id, 0.0) for segment_id in segment_ids],
    )
