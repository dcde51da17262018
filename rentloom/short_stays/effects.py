"""Effects of short stays on long-term rent and supply, estimated on the monthly panel of postal areas."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import to_month_index
from rentloom.operators.regression import with_two_way_residuals
from rentloom.operators.scratch import materialize

# Maps each outcome to the panel column whose log is the dependent variable.
OUTCOMES = {"rent": "median_rent", "supply": "listing_count"}
DENSITY_COLUMN = "stays_per_1000"
MIN_VARIATION = 1e-12
# Fraction of the observed months used as the baseline period.
BASELINE_SHARE = 1 / 3
_Z_95 = 1.96


class _RegressionSpec(NamedTuple):
    """Column names for one regression. Using the regressor as its own instrument gives ordinary least squares."""

    outcome: str
    regressor: str
    instrument: str


def estimate_density_slopes(panel: DataFrame) -> DataFrame:
    """Regress each log outcome on short-stay density with area and month fixed effects.

    Standard errors are clustered by area. The slopes are associations, not causal effects: hosts may
    move into areas where rents are already rising.
    """
    residuals = _remove_fixed_effects(panel, [DENSITY_COLUMN])
    fits = _fit_slopes(
        residuals,
        {
            outcome: _RegressionSpec(outcome, DENSITY_COLUMN, DENSITY_COLUMN)
            for outcome in OUTCOMES
        },
    )
    outcome_fits = fits.unpivot(
        ["row_count", "area_count"], list(OUTCOMES), "outcome", "fit"
    )
    return outcome_fits.select("outcome", "row_count", "area_count", "fit.*")


def estimate_counterfactuals(panel: DataFrame) -> DataFrame:
    """Estimate rent and supply per area and month had short-stay density stayed at its initial level.

    Uses a difference-in-differences design. Areas with above-median density growth from the baseline to the
    post period are the treatment group, and the rest are the control group. The effect of one more stay per 1000
    dwellings is the difference-in-differences of the log outcome divided by that of density (a Wald estimator).
    Group assignment is cross-fitted: odd months use the growth measured in even months and vice versa, so a
    transitory shock to both stays and rents cannot determine the group of the observation it affects.

    A causal interpretation requires parallel trends. ``*_earlier_trend`` reports the pre-trend (the relative
    monthly divergence between the groups in the baseline) with its standard error, and ``first_stage_f`` measures
    instrument strength. Each estimate includes 95% confidence bounds based on standard errors clustered by
    area. All estimates are null if density growth does not vary across areas.
    """

    def treatment_interaction(time_col: Column) -> Column:
        demeaned = time_col - F.avg(time_col).over(
            Window.partitionBy("postal_fsa", "parity")
        )
        return F.col("is_high_growth").cast("double") * demeaned

    panel_with_groups = materialize(_with_growth_groups(panel), "growth-groups")
    exposure_panel = panel_with_groups.withColumn(
        "exposure", treatment_interaction(F.expr("double(NOT is_baseline)"))
    )
    residuals = _remove_fixed_effects(exposure_panel, [DENSITY_COLUMN, "exposure"])
    regressions = {
        outcome: _RegressionSpec(outcome, DENSITY_COLUMN, "exposure")
        for outcome in OUTCOMES
    }
    regressions["first_stage"] = _RegressionSpec(DENSITY_COLUMN, "exposure", "exposure")
    f_statistic = F.expr("pow(try_divide(first_stage.slope, first_stage.std_error), 2)")
    fits = (
        _fit_slopes(residuals, regressions)
        .withColumn("first_stage_f", f_statistic)
        .first()
    )

    pre_panel = panel_with_groups.filter("is_baseline").withColumn(
        "drift", treatment_interaction(F.col("month_no"))
    )
    pre_residuals = _remove_fixed_effects(pre_panel, ["drift"])
    pre_trends = _fit_slopes(
        pre_residuals,
        {outcome: _RegressionSpec(outcome, "drift", "drift") for outcome in OUTCOMES},
    ).first()

    model_stats = {"first_stage_f": fits.first_stage_f}
    for outcome in OUTCOMES:
        for name, fit in (
            (f"{outcome}_effect", fits[outcome]),
            (f"{outcome}_earlier_trend", pre_trends[outcome]),
        ):
            model_stats |= {name: fit.slope, f"{name}_error": fit.std_error}
    return residuals.select(
        *(
            "postal_fsa",
            "month_start",
            DENSITY_COLUMN,
            "density_growth",
            "is_high_growth",
            "is_baseline",
        ),
        *_counterfactual_columns("rent", fits.rent),
        *_counterfactual_columns("supply", fits.supply),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in model_stats.items()
        ),
    )


def _counterfactual_columns(outcome: str, fit: Row) -> list[Column]:
    """Return columns for the observed outcome, its counterfactual without density growth, and 95% confidence bounds."""
    observed = F.col(OUTCOMES[outcome])
    growth = F.col("density_growth")
    estimate = observed * F.exp(-F.lit(fit.slope).cast("double") * growth)
    margin_factor = F.exp(_Z_95 * F.lit(fit.std_error).cast("double") * F.abs(growth))
    name = f"{outcome}_without_growth"
    return [
        observed,
        estimate.alias(name),
        (estimate / margin_factor).alias(f"{name}_low"),
        (estimate * margin_factor).alias(f"{name}_high"),
    ]


def _with_growth_groups(panel: DataFrame) -> DataFrame:
    """Add ``density_growth``, ``is_baseline`` and ``is_high_growth`` to valid rows in months with short-stay data.

    Unpartitioned windows are safe here because the panel has one row per area and month, regardless of listing volume.
    """
    area_window = Window.partitionBy("postal_fsa")
    global_window = Window.partitionBy()
    first_month = F.min("month_no").over(global_window)
    last_month = F.max("month_no").over(global_window)
    area_months = (
        panel.withColumn(
            "all_stays", F.sum("stay_count").over(Window.partitionBy("month_start"))
        )
        .filter("all_stays > 0")
        .withColumn(
            "density_growth",
            F.col(DENSITY_COLUMN)
            - F.first(DENSITY_COLUMN).over(area_window.orderBy("month_start")),
        )
        .filter(f"{DENSITY_COLUMN} IS NOT NULL AND listing_count > 0")
        .withColumn("month_no", to_month_index("month_start"))
        .withColumn("parity", F.col("month_no") % 2)
        .withColumn(
            "is_baseline",
            F.col("month_no") - first_month
            < BASELINE_SHARE * (last_month - first_month + 1),
        )
    )
    area_months = materialize(area_months, "cells")
    pre_mean, post_mean = (
        F.avg(F.when(F.col("is_baseline") == flag, F.col(DENSITY_COLUMN)))
        for flag in (True, False)
    )
    area_growth = area_months.groupBy("postal_fsa", F.expr("1 - parity AS parity")).agg(
        F.round(post_mean - pre_mean, 9).alias("growth")
    )
    is_high_growth = (
        F.col("growth") > F.median("growth").over(Window.partitionBy("parity"))
    ).eqNullSafe(True)
    return area_months.join(
        area_growth.withColumn("is_high_growth", is_high_growth),
        ["postal_fsa", "parity"],
    )


def _remove_fixed_effects(panel: DataFrame, regressors: list[str]) -> DataFrame:
    valid_panel = panel.filter(f"{DENSITY_COLUMN} IS NOT NULL AND listing_count > 0")
    log_panel = valid_panel.withColumns(
        {outcome: F.log(column) for outcome, column in OUTCOMES.items()}
    )
    return with_two_way_residuals(
        materialize(log_panel, "panel"),
        "postal_fsa",
        "month_start",
        [*regressors, *OUTCOMES],
    )


def _fit_slopes(
    residuals: DataFrame, regressions: Mapping[str, _RegressionSpec]
) -> DataFrame:
    """Return one row with the panel's row and area counts and a ``slope``/``std_error`` struct per regression.

    With instrument z, regressor x and outcome y, the slope is sum(zy) / sum(zx). Its clustered standard
    error requires only the per-area subtotals of those two sums.
    """
    area_sums, slopes, estimates = [], {}, []
    for name, (outcome, regressor, instrument) in regressions.items():
        zy, zx = f"{name}_zy", f"{name}_zx"
        area_sums.append(F.expr(f"sum({instrument}_net * {outcome}_net) AS {zy}"))
        area_sums.append(F.expr(f"sum({instrument}_net * {regressor}_net) AS {zx}"))
        # Unpartitioned windows are safe here because they run after aggregating to one row per postal area.
        total_zx = F.expr(f"sum({zx}) OVER ()")
        slopes[name] = F.when(
            F.abs(total_zx) >= MIN_VARIATION, F.expr(f"sum({zy}) OVER ()") / total_zx
        )
        std_error_sql = (
            f"try_divide(sqrt(sum(pow({zy} - {name} * {zx}, 2))), abs(sum({zx})))"
        )
        estimates.append(
            F.expr(
                f"struct(max({name}) AS slope, {std_error_sql} AS std_error) AS {name}"
            )
        )

    return (
        residuals.groupBy("postal_fsa")
        .agg(F.count("*").alias("rows"), *area_sums)
        .withColumns(slopes)
        .agg(
            F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"),
            F.count("*").alias("area_count"),
            *estimates,
        )
    )
