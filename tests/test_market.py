"""Tests for market analytics edge cases that the sample tables may not cover."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rentloom.market import benchmarks, dashboards, supply, trends
from rentloom.market.listings import get_monthly_observations
from tests.builders import daily, make_input_df, latest, make_listing
from tests.comparing import assert_same_rows

START = datetime(2024, 1, 1, 6)


def days_after_start(days: float) -> datetime:
    return START + timedelta(days=days)


def with_constant_city_id(df):
    return df.withColumn("city_id", F.lit(1))


def test_cube_counts_listing_once_per_subtotal_when_dimensions_change(spark):
    states = [
        (0, 1, "condo"),
        (1, None, "condo"),
        (2, 1, "house"),
        (40, None, "house"),
        (41, 1, "condo"),
    ]
    loads = [
        make_listing(
            "a",
            beds=beds,
            property_type=property_type,
            loaded_at=days_after_start(days),
        )
        for days, beds, property_type in states
    ]
    daily_df = with_constant_city_id(
        daily(
            spark,
            [*loads, make_listing("b", beds=None, loaded_at=days_after_start(40))],
        )
    )
    reference_cube = daily_df.withColumn(
        "month_start", F.trunc("full_date", "month")
    ).cube(*dashboards.CUBE_DIMENSIONS)
    expected_df = reference_cube.agg(
        F.grouping_id(), F.count("*"), F.count_distinct("listing_id")
    )
    result_df = dashboards.build_rent_cube(daily_df).select(
        *dashboards.CUBE_DIMENSIONS, "total_mask", "observation_count", "listing_count"
    )
    assert_same_rows(result_df, [tuple(row) for row in expected_df.collect()])


def test_reload_without_rent_drops_daily_row_but_keeps_monthly_row(spark):
    rent_by_day = {0: 1000, 1: 1100, 1.5: 0}
    daily_df = daily(
        spark,
        [
            make_listing("a", rent=rent, loaded_at=days_after_start(days))
            for days, rent in rent_by_day.items()
        ]
        * 2,
    )
    assert_same_rows(
        daily_df.select("full_date", "rent"), [(days_after_start(0).date(), 1000.0)]
    )
    assert_same_rows(get_monthly_observations(daily_df).select("rent"), [(1000.0,)])


def test_trend_ratio_is_null_when_comparison_month_is_missing(spark):
    rent_by_load_time = {
        datetime(2024, 1, 5): 1000,
        datetime(2024, 2, 5): 1100,
        datetime(2025, 1, 5): 1500,
    }
    daily_df = daily(
        spark,
        [
            make_listing("a", rent=rent, loaded_at=loaded_at)
            for loaded_at, rent in rent_by_load_time.items()
        ],
    )
    trend_df = trends.compute_median_trend(
        with_constant_city_id(get_monthly_observations(daily_df)),
        make_input_df(spark, "cities", []),
    )
    expected = [
        (date(2024, 1, 1), None, None),
        (date(2024, 2, 1), 1.1, None),
        (date(2025, 1, 1), None, 1.5),
    ]
    assert_same_rows(
        trend_df.select("month_start", "month_ratio", "year_ratio"), expected
    )


def test_rent_range_counts_in_every_overlapping_budget_band(spark):
    daily_df = daily(
        spark,
        [
            make_listing("a", rent=(-100, 500)),
            make_listing("b", rent=(9_999, 1e12)),
            make_listing("c", rent=(1, 249)),
        ],
    )
    bands_df = dashboards.count_by_budget_band(with_constant_city_id(daily_df)).drop(
        "full_date", "city_id"
    )
    assert_same_rows(
        bands_df, [(0, 2, 2), (250, 1, 0), (500, 1, 0), (9_750, 1, 0), (10_000, 1, 1)]
    )


def test_correlation_is_null_for_constant_or_missing_measure(spark):
    listings_df = latest(
        spark,
        [
            make_listing(str(n), rent=1000 + n**3, beds=n, bath=1.1, size=None)
            for n in range(4)
        ],
    )
    result_df = dashboards.compute_rent_correlations(
        with_constant_city_id(listings_df)
    ).select("measure_name", "pair_count", "spearman")
    expected = [
        ("beds_avg", 4, 1.0),
        ("bath_avg", 4, None),
        ("size_avg", 0, None),
        ("images_count", 0, None),
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(("step", "flagged"), [(10, [("dear", True)]), (0, [])])
def test_outlier_detection_requires_nonzero_group_spread(spark, step, flagged):
    rows = [make_listing(str(n), rent=1000 + step * n) for n in range(9)] + [
        make_listing("dear", rent=(None, 25_000))
    ]
    result_df = benchmarks.find_rent_outliers(
        with_constant_city_id(latest(spark, rows))
    )
    assert_same_rows(result_df.select("listing_id", "is_luxury"), flagged)


def test_returning_or_relocated_listing_is_not_counted_as_new(spark):
    rows = [
        make_listing("stays", loaded_at=days_after_start(0)),
        make_listing("pauses", loaded_at=days_after_start(0)),
        make_listing("pauses", loaded_at=days_after_start(14)),
    ]
    rows += [
        make_listing("stays", postal_code="K1A", loaded_at=days_after_start(days))
        for days in (7, 14)
    ]
    flows_df = supply.compute_area_supply_flows(daily(spark, rows)).withColumn(
        "full_date", F.day("full_date")
    )
    expected = [
        (1, "M5V", 2, 2, 0, 0),
        (8, "M5V", 0, 0, 0, 1),
        (8, "K1A", 1, 0, 0, 0),
        (15, "M5V", 1, 0, 1, 0),
        (15, "K1A", 1, 0, 0, 0),
    ]
    assert_same_rows(flows_df, expected)


def test_spells_split_on_gaps_over_three_weeks_and_survival_reaches_zero(spark):
    spells_df = supply.build_market_spells(
        daily(
            spark,
            [
                make_listing("a", loaded_at=days_after_start(days))
                for days in (0, 21, 43, 65)
            ],
        )
    )
    expected = [(1, 22, False), (2, 1, False), (3, 1, True)]
    assert_same_rows(
        spells_df.select("spell_no", "days_on_market", "is_open"), expected
    )
    assert_same_rows(
        supply.estimate_survival_curves(spells_df).drop("property_group"),
        [(1, 3, 1, 1, 2 / 3), (22, 1, 1, 0, 0.0)],
    )
