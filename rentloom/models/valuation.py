"""Fair rent prediction, undervalued listing ranking and floor area imputation, all estimated out of sample."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.market.listings import with_active_flag
from rentloom.models import features
from rentloom.models.estimator import LocationEffectsModel
from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.quantiles import collect_global_percentiles
from rentloom.operators.scratch import materialize

UNDERVALUED_RATIO = 0.8

UNIT_COLUMNS = ("property_group", "beds_avg", "bath_avg", "size_avg")
AREA_COLUMNS = ("postal_fsa", "city_id", "median_income")
RENT_MODEL = LocationEffectsModel(
    amount="rent",
    features=(
        *features.ROOM_FEATURES,
        *features.SIZE_FEATURES,
        features.INCOME_FEATURE,
        features.years_since_epoch("last_seen"),
    ),
    places=("city_id", "postal_fsa", "postal_code"),
)
SIZE_MODEL = LocationEffectsModel(
    amount="size_avg",
    features=features.ROOM_FEATURES,
    places=("postal_fsa", "postal_code"),
)


def build_regional_rent_model(date_column: str) -> LocationEffectsModel:
    """Build a rent model that uses only listing columns. Its input must have a ``region`` column."""
    feature_exprs = (
        *features.ROOM_FEATURES,
        *features.SIZE_FEATURES,
        features.years_since_epoch(date_column),
    )
    return LocationEffectsModel(
        amount="rent",
        features=feature_exprs,
        places=("region", "postal_fsa", "postal_code"),
    )


def predict_fair_rents(
    latest_df: DataFrame, areas_df: DataFrame, cutoff: date
) -> DataFrame:
    """Predict fair rent for listings first seen on or after ``cutoff``, training on the earlier ones.

    The median rent of the training set is included as a baseline.
    """
    df = prepare_rent_model_input(latest_df, areas_df)
    is_training = F.col("first_seen") < F.lit(cutoff)
    (median,) = collect_global_percentiles(df.filter(is_training), "rent", [0.5])
    predictions_df = RENT_MODEL.with_estimates(
        df, is_training, "fair_rent", folds=0
    ).filter(~is_training)
    return predictions_df.select(
        "listing_id",
        "rent",
        F.lit(median).cast("double").alias("baseline_rent"),
        "fair_rent",
    )


def predict_fair_rent_intervals(
    latest_df: DataFrame, areas_df: DataFrame, cutoff: date, coverage: float = 0.8
) -> DataFrame:
    """Return rent prediction intervals with the target ``coverage`` for listings first seen on or after ``cutoff``.

    The intervals are cross-conformal: their width comes from the model's out-of-fold errors on earlier listings.
    """
    df = prepare_rent_model_input(latest_df, areas_df)
    is_training = F.col("first_seen") < F.lit(cutoff)
    predictions_df = RENT_MODEL.with_estimates(df, is_training, "fair_rent")
    predictions_df = materialize(
        predictions_df.select("listing_id", "first_seen", "rent", "fair_rent"),
        "fair-rents",
    )
    errors_df = (
        predictions_df.filter(is_training)
        .selectExpr("rent / fair_rent AS ratio")
        .dropna()
    )
    low_ratio, high_ratio = collect_global_percentiles(
        errors_df, "ratio", [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    intervals_df = predictions_df.filter(~is_training).select(
        "listing_id",
        "rent",
        (F.col("fair_rent") * (low_ratio or 1.0)).alias("rent_low"),
        (F.col("fair_rent") * (high_ratio or 1.0)).alias("rent_high"),
    )
    verdict = (
        F.when(F.expr("rent < rent_low"), "below")
        .when(F.expr("rent <= rent_high"), "fair")
        .when(F.expr("rent > rent_high"), "above")
    )
    return intervals_df.withColumn("verdict", verdict)


def rank_undervalued_listings(latest_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Compare each listing's rent with its cross-fitted fair rent and rank the active undervalued listings."""
    df = with_active_flag(prepare_rent_model_input(latest_df, areas_df))
    scored_df = (
        RENT_MODEL.with_estimates(df, F.lit(True), "fair_rent")
        .select("listing_id", "rent", "is_active", "fair_rent")
        .withColumn("value_ratio", F.expr("rent / fair_rent"))
        .withColumn(
            "is_undervalued",
            (F.col("value_ratio") <= UNDERVALUED_RATIO).eqNullSafe(True),
        )
    )
    scored_df = materialize(scored_df, "fair-rents")
    is_deal = F.col("is_active") & F.col("is_undervalued")
    deals_df = with_sequential_id(
        scored_df.filter(is_deal), "deal_rank", order=["value_ratio", "listing_id"]
    )
    return scored_df.filter(~is_deal).unionByName(deals_df, allowMissingColumns=True)


def impute_sizes(latest_df: DataFrame) -> DataFrame:
    """Estimate the floor area of every listing and use the estimate to fill missing sizes."""
    df = materialize(
        latest_df.select("listing_id", "rent", *UNIT_COLUMNS, *SIZE_MODEL.places),
        "model-rows",
    )
    return SIZE_MODEL.with_estimates(
        df, F.isnotnull("size_avg"), "estimated_size"
    ).selectExpr(
        "listing_id",
        "size_avg",
        "estimated_size",
        "size_avg IS NULL AS is_imputed",
        "coalesce(size_avg, estimated_size) AS filled_size",
        "rent / coalesce(size_avg, estimated_size) AS rent_per_sqft",
    )


def prepare_rent_model_input(latest_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return the listings with all ``RENT_MODEL`` input columns, materialized because it makes several passes."""
    df = latest_df.select(
        "listing_id",
        "first_seen",
        "last_seen",
        "rent",
        *UNIT_COLUMNS,
        "postal_fsa",
        "postal_code",
    )
    return materialize(
        df.join(areas_df.select(*AREA_COLUMNS), "postal_fsa", "left"), "model-rows"
    )
