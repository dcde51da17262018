"""Tests for panel estimators against dummy-variable regression and synthetic markets with a known effect."""

from __future__ import annotations

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from rentloom.short_stays import effects, jobs
from tests.builders import make_input_df, make_listing, make_df
from tests.comparing import assert_same_rows, to_pandas

PANEL_SCHEMA = """
    postal_fsa string, month_start date, stay_count bigint, stays_per_1000 double,
    listing_count bigint, median_rent double"""
TRUE_EFFECT = 0.01


def test_estimates_are_null_when_density_is_collinear_with_fixed_effects(spark):
    cells = [
        (area, month) for area in range(4) for month in range(1, 5) if area != month
    ]
    panel_df = make_df(
        spark,
        PANEL_SCHEMA,
        [
            (f"A{a}", date(2024, m, 1), 5, a * 0.7 + m * 0.3, 3, 1000.0 + a * m)
            for a, m in cells
        ],
    )
    assert_same_rows(
        effects.estimate_density_slopes(panel_df),
        [(outcome, 13, 4, None, None) for outcome in ("rent", "supply")],
    )
    assert (
        to_pandas(effects.estimate_counterfactuals(panel_df))
        .rent_without_growth.isna()
        .all()
    )


def test_counterfactuals_are_robust_to_confounding_shocks(spark):
    rng = np.random.default_rng(1)
    rows, true_counterfactuals = [], {}
    for area in range(120):
        base_density = rng.uniform(5, 30)
        base_log_rent = rng.normal(7.5, 0.2)
        for month in range(1, 13):
            shock = rng.normal() if month > 1 else 0
            density = base_density * (1 + 0.1 * (month - 1)) + 2 * shock
            log_rent = base_log_rent + 0.003 * month + 0.05 * shock
            rows.append(
                (
                    f"A{area}",
                    date(2024, month, 1),
                    round(10 * density),
                    density,
                    50,
                    np.exp(log_rent + TRUE_EFFECT * density),
                )
            )
            true_counterfactuals[rows[-1][:2]] = np.exp(
                log_rent + TRUE_EFFECT * base_density
            )
    panel_df = make_df(spark, PANEL_SCHEMA, rows)

    assert (
        effects.estimate_density_slopes(panel_df)
        .where("outcome = 'rent'")
        .first()
        .slope
        > 1.5 * TRUE_EFFECT
    )
    result_pdf = to_pandas(effects.estimate_counterfactuals(panel_df))
    expected = np.array(
        [
            true_counterfactuals[cell]
            for cell in zip(result_pdf.postal_fsa, result_pdf.month_start)
        ]
    )
    assert len(result_pdf) == len(rows)
    assert result_pdf.rent_without_growth.to_numpy() == pytest.approx(
        expected, rel=0.04
    )
    assert (
        (result_pdf.rent_without_growth_low <= expected + 1e-6)
        & (expected - 1e-6 <= result_pdf.rent_without_growth_high)
    ).all()
    assert result_pdf.supply_without_growth.to_numpy() == pytest.approx(50)


def write_synthetic_market(spark, output_dir, effect: float) -> str:
    """Write input tables for 40 synthetic square areas, half of which see short-stay growth from month 5."""
    rng = np.random.default_rng(2)
    corners = ((0, 0), (1, 0), (1, 1), (0, 1), (0, 0))
    tables = {"postal_areas": [], "short_stay_listings": [], "raw_listings": []}
    for area in range(40):
        postal_fsa, west, base_log_rent = (
            f"A{area:02}",
            -80 + area / 50,
            rng.normal(7.5, 0.2),
        )
        ring = [
            {"longitude": west + x / 50, "latitude": 43 + y / 50} for x, y in corners
        ]
        tables["postal_areas"].append(
            {
                "postal_fsa": postal_fsa,
                "city_id": 1,
                "dwellings": 1000,
                "boundary": ring,
            }
        )
        for month in range(1, 13):
            stay_count = 2 + area % 5 + area % 2 * 3 * max(month - 4, 0)
            stay_fields = {
                "snapshot_date": date(2024, month, 9),
                "longitude": west + 0.01,
                "latitude": 43.01,
            }
            tables["short_stay_listings"] += [
                {"stay_id": 100 * area + stay_index, **stay_fields}
                for stay_index in range(stay_count)
            ]
            rent = np.exp(
                base_log_rent
                + 0.004 * month
                + effect * stay_count
                + rng.normal(0, 0.01)
            )
            tables["raw_listings"].append(
                make_listing(
                    postal_fsa,
                    rent,
                    postal_code=postal_fsa,
                    loaded_at=datetime(2024, month, 9),
                )
            )
    for table_name, rows in tables.items():
        make_input_df(spark, table_name, rows).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("effect", [TRUE_EFFECT, 0])
def test_causal_impact_job_recovers_zero_and_nonzero_effects(spark, tmp_path, effect):
    result_pdf = to_pandas(
        jobs.short_stay_causal_impact(
            spark, write_synthetic_market(spark, tmp_path, effect)
        )
    )
    estimates = result_pdf.iloc[0]
    assert len(result_pdf) == 480 and result_pdf.is_high_growth.sum() == 240
    assert abs(estimates.rent_effect - effect) < 3 * estimates.rent_effect_error < 0.001
    assert abs(estimates.rent_earlier_trend) < 3 * estimates.rent_earlier_trend_error
    expected = result_pdf.median_rent * np.exp(-effect * result_pdf.density_growth)
    assert result_pdf.rent_without_growth.to_numpy() == pytest.approx(
        expected.to_numpy(), rel=0.015
    )
