"""Model job entry points. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentloom.market.data import MarketData
from rentloom.market.trends import compute_monthly_medians
from rentloom.models import exits, indices, segments, smoothing, suspicion, valuation

# Listings first seen before these dates are used for training; later ones are scored.
RENT_TRAINING_CUTOFF = date(2025, 1, 1)
EXIT_TRAINING_CUTOFF = date(2024, 10, 1)


def hedonic_rent_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of bedrooms, bathrooms, size, time and property group on rent in each city."""
    data = MarketData(spark, data_dir)
    return indices.fit_hedonic_coefficients(data.with_city(data.latest))


def repeat_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a constant-quality monthly rent index per city from units that were listed more than once."""
    data = MarketData(spark, data_dir)
    return indices.compute_repeat_listing_index(data.with_city(data.latest))


def rent_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast median rent three months ahead for each city and bedroom count."""
    data = MarketData(spark, data_dir)
    return indices.forecast_median_rents(
        compute_monthly_medians(data.with_city(data.monthly))
    )


def smoothed_area_rents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate stable rents for postal areas with few or no listings by smoothing over neighbouring areas."""
    data = MarketData(spark, data_dir)
    return smoothing.smooth_area_rents(data.latest, data.areas)


def fair_rent_model(
    spark: SparkSession, data_dir: str, cutoff: date = RENT_TRAINING_CUTOFF
) -> DataFrame:
    """Train the fair rent model on listings before ``cutoff`` and score the later ones."""
    data = MarketData(spark, data_dir)
    return valuation.predict_fair_rents(data.latest, data.areas, cutoff)


def fair_rent_intervals(
    spark: SparkSession, data_dir: str, cutoff: date = RENT_TRAINING_CUTOFF
) -> DataFrame:
    """Compute an 80% prediction interval for the asking rent of each listing first seen on or after ``cutoff``."""
    data = MarketData(spark, data_dir)
    return valuation.predict_fair_rent_intervals(data.latest, data.areas, cutoff)


def undervalued_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listing against its out-of-fold fair rent and rank the active undervalued listings."""
    data = MarketData(spark, data_dir)
    return valuation.rank_undervalued_listings(data.latest, data.areas)


def impute_missing_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing floor areas so that rent per square foot covers the whole market."""
    return valuation.impute_sizes(MarketData(spark, data_dir).latest)


def quick_exit_model(
    spark: SparkSession, data_dir: str, cutoff: date = EXIT_TRAINING_CUTOFF
) -> DataFrame:
    """Predict, when a listing first appears, whether it will leave the market within four weeks."""
    return exits.predict_quick_exits(MarketData(spark, data_dir).daily, cutoff)


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listings into six segments by rent, room counts and size."""
    return segments.segment_listings(MarketData(spark, data_dir).latest)


def suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings by their risk of being scams or data entry errors."""
    data = MarketData(spark, data_dir)
    return suspicion.score_suspicious_listings(
        data.table("raw_listings"), data.table("listing_feed")
    )
