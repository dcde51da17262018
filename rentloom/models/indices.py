"""Rent models with closed-form solutions: hedonic regression, a repeat-listing index and a trend forecast."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import to_month_index, month_start
from rentloom.models import features
from rentloom.operators.regression import fit_ridge_regressions
from rentloom.operators.scratch import materialize

HEDONIC_TERMS = {
    "beds": "beds_avg",
    "baths": "bath_avg",
    "log_size": "ln(size_avg)",
    "years": features.years_since_epoch("last_seen"),
    **features.GROUP_INDICATORS,
}


def fit_hedonic_coefficients(latest: DataFrame, min_listings: int = 30) -> DataFrame:
    """Fit a ridge regression of log rent and return one coefficient per city and term.

    Apartments are the reference category.
    """
    complete_rows = latest.dropna(
        subset=["city_id", "beds_avg", "bath_avg", "size_avg"]
    )
    feature_array = F.array(
        *(F.expr(f"double({term})") for term in HEDONIC_TERMS.values())
    )
    fits = fit_ridge_regressions(
        complete_rows, "city_id", feature_array, F.log("rent")
    ).where(f"row_count >= {min_listings}")
    coefficients_by_term = F.map_from_arrays(
        F.lit(["intercept", *HEDONIC_TERMS]), "coefficients"
    )
    listing_count = F.col("row_count").alias("listing_count")
    return fits.select(
        "city_id",
        F.explode(coefficients_by_term).alias("term", "coefficient"),
        listing_count,
    )


def compute_repeat_listing_index(latest: DataFrame) -> DataFrame:
    """Compute a monthly Bailey-Muth-Nourse rent index per city from consecutive listings of the same unit.

    Each city's first month is the base (100). Months not connected to it by a chain of pairs have no index.
    Pairs are pre-aggregated in Spark to one row per city and month pair before reaching the pandas solver.
    """

    def solve_city_index(city_pairs: pd.DataFrame) -> pd.DataFrame:
        months, month_indices = np.unique(
            np.concatenate([city_pairs["earlier"], city_pairs["later"]]),
            return_inverse=True,
        )
        earlier_one_hot, later_one_hot = np.eye(len(months))[
            month_indices.reshape(2, -1)
        ]
        design_matrix = later_one_hot - earlier_one_hot
        normal_matrix = (
            design_matrix.T * city_pairs["pairs"].to_numpy()
        ) @ design_matrix
        rhs = design_matrix.T @ city_pairs["change"].to_numpy()

        is_connected = np.arange(len(months)) == 0
        for _ in months:
            is_connected = (normal_matrix[is_connected] != 0).any(axis=0)
        unknowns = np.flatnonzero(is_connected)[1:]
        log_index = np.where(is_connected, 0.0, np.nan)
        log_index[unknowns] = np.linalg.solve(
            normal_matrix[np.ix_(unknowns, unknowns)], rhs[unknowns]
        )
        return pd.DataFrame(
            {
                "city_id": city_pairs["city_id"].iloc[0],
                "month_start": months,
                "pair_count": normal_matrix.diagonal().astype("int64"),
                "rent_index": 100 * np.exp(log_index),
            }
        )

    schema = "city_id bigint, month_start date, pair_count bigint, rent_index double"
    return (
        _aggregate_repeat_pairs(latest)
        .groupBy("city_id")
        .applyInPandas(solve_city_index, schema)
    )


def forecast_median_rents(
    medians: DataFrame, months_ahead: int = 3, min_months: int = 6
) -> DataFrame:
    """Forecast monthly median rent per city and bedroom count from a log-linear trend weighted by listing count."""
    series_keys = ["city_id", "bedrooms"]
    medians = materialize(medians, "medians")
    points = medians.withColumn(
        "last_month", medians.agg(F.max("month_start")).scalar()
    ).withColumns(
        {
            "x": to_month_index("month_start") - to_month_index("last_month"),
            "y": F.log("median_rent"),
        }
    )
    moment_terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    trend_fits = (
        points.groupBy(*series_keys, "last_month")
        .agg(
            F.count("*").cast("int").alias("month_count"),
            *(
                F.expr(f"sum(listing_count * {term}) / sum(listing_count)").alias(name)
                for name, term in moment_terms.items()
            ),
        )
        .where(f"month_count >= {min_months}")
        .withColumn("slope", F.expr("(xy - x * y) / (xx - x * x)"))
    )
    return trend_fits.withColumn(
        "ahead", F.explode(F.lit(list(range(1, months_ahead + 1))))
    ).selectExpr(
        *series_keys,
        "add_months(last_month, ahead) AS month_start",
        "month_count",
        "exp(y + slope * (ahead - x)) AS forecast_rent",
        "exp(slope) AS monthly_growth",
    )


def _aggregate_repeat_pairs(latest: DataFrame) -> DataFrame:
    """Count pairs of consecutive listings of a unit and sum their log rent changes, per city and month pair."""
    unit_keys = ["city_id", "street", "postal_code", "beds_avg", "bath_avg", "size_avg"]
    sort_key = F.struct("first_seen", "listing_id")
    # A pair spans two different months, so only a unit's first and last listing of each month can be paired.
    unit_months = (
        latest.withColumn("street", F.lower("street"))
        .dropna(subset=unit_keys)
        .groupBy(*unit_keys, month_start("first_seen").alias("later"))
        .agg(
            F.min_by("first_rent", sort_key).alias("opening"),
            F.max_by("first_rent", sort_key).alias("closing"),
        )
    )
    unit_window = Window.partitionBy(*unit_keys).orderBy("later")
    return (
        unit_months.withColumn("earlier", F.lag("later").over(unit_window))
        .withColumn(
            "change", F.log(F.col("opening") / F.lag("closing").over(unit_window))
        )
        .where("earlier IS NOT NULL")
        .groupBy("city_id", "earlier", "later")
        .agg(F.count("*").alias("pairs"), F.sum("change").alias("change"))
    )
