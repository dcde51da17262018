"""Risk scoring for likely scams and data entry errors, so that they are not shown as bargains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.geo import Point, distance_m, clean_coordinates
from rentloom.functions.properties import property_group
from rentloom.functions.text import postal_fsa
from rentloom.market.feed import with_listing_details
from rentloom.models import features
from rentloom.models.valuation import build_regional_rent_model
from rentloom.operators.joins import null_safe_join
from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import first_per_key
from rentloom.plans.dimensions import HAS_NO_LOCATION
from rentloom.plans.facts import INVALID_RANGES
from rentloom.plans.staging import staging_columns

# Signal name -> (weight, metric expression, threshold where it starts to count, value where it saturates).
# There are no labelled scams to train on, so the weights are heuristic.
RISK_SIGNALS = {
    "rent_not_positive": (0.95, "int(least(rent_min, rent_max) <= 0)", 0, 1),
    "inverted_range": (0.9, f"int({' OR '.join(INVALID_RANGES.values())})", 0, 1),
    "rent_far_below_fair": (0.9, "rent / fair_rent", 0.75, 0.4),
    "rent_far_above_fair": (0.6, "rent / fair_rent", 2, 8),
    "negative_rooms": (
        0.6,
        "int(least(beds_min, beds_max, bath_min, bath_max) < 0)",
        0,
        1,
    ),
    "implausibly_small": (0.5, "size_avg / (beds_avg + 1)", 80, 30),
    "implausibly_large": (0.5, "size_avg / (beds_avg + 1)", 1500, 4000),
    "rent_swings_between_edits": (0.4, "rent_swing", 1.4, 3),
    "far_from_its_postal_area": (0.35, "km_from_area", 15, 100),
    "moves_between_areas": (0.3, "int(has_moved)", 0, 1),
    "no_rent": (0.3, "int(NOT has_rent)", 0, 1),
    "no_name": (0.3, "int(coalesce(listing_name, '') = '')", 0, 1),
    "no_location": (0.3, f"int({HAS_NO_LOCATION})", 0, 1),
    "edited_before_posted": (0.15, "int(is_backdated)", 0, 1),
    "few_photos": (0.15, "images_count", 3, 0),
    "no_street": (0.1, "int(street IS NULL)", 0, 1),
    "unverified": (0.05, "int(NOT verified <=> true)", 0, 1),
}


def score_suspicious_listings(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return each listing's suspicion score (0 to 1), triggered risk signals and rank, most suspicious first.

    Listings are scored on their latest raw record, so errors that exclude them from the warehouse also count.
    Signals are combined as independent probabilities (noisy-OR), so several weak signals add up.
    """
    latest_df = first_per_key(
        raw_df.filter("listing_id IS NOT NULL"),
        ["listing_id"],
        [F.desc_nulls_last("loaded_at")],
    )
    staged_df = latest_df.select(*staging_columns()).withColumns(
        {
            "rent": F.col("rent_avg"),
            "last_seen": F.coalesce(F.to_date("loaded_at"), F.lit(features.EPOCH)),
            "property_group": property_group(F.col("property_type")),
            "postal_fsa": postal_fsa("postal_code"),
            **clean_coordinates(),
        }
    )
    df = materialize(
        staged_df.selectExpr("*", f"{features.REGION_EXPR} AS region"), "model-rows"
    )
    predictions_df = build_regional_rent_model("last_seen").with_estimates(
        df, F.expr("(rent > 0) IS TRUE"), "fair_rent"
    )
    metrics_df = (
        null_safe_join(
            predictions_df, _compute_area_centres(df), ["postal_fsa"], "left"
        )
        .withColumn("km_from_area", distance_m(Point.of(), Point.of("area_")) / 1000)
        .join(_aggregate_edit_features(feed_df), "listing_id", "left")
    )
    signal_scores = {
        name: _signal_score(*signal) for name, signal in RISK_SIGNALS.items()
    }
    signals_df = materialize(metrics_df, "measures").withColumns(signal_scores)
    no_risk_expr = " * ".join(f"(1 - {name})" for name in RISK_SIGNALS)
    reason_exprs = ", ".join(f"if({name} > 0, '{name}', NULL)" for name in RISK_SIGNALS)
    scored_df = signals_df.selectExpr(
        "listing_id",
        "rent",
        "fair_rent",
        f"1 - {no_risk_expr} AS suspicion_score",
        f"concat_ws(',', {reason_exprs}) AS reasons",
    )
    ranked_df = with_sequential_id(
        scored_df, "suspicion_rank", order=[F.desc("suspicion_score"), "listing_id"]
    )
    return ranked_df.select(*scored_df.columns, "suspicion_rank")


def _signal_score(weight: float, metric: str, start: float, end: float) -> Column:
    """Scale ``metric`` linearly from 0 at ``start`` to ``weight`` at ``end``, clamped to that range. Null scores 0."""
    return F.expr(
        f"{weight}D * least(greatest((double({metric}) - {start}) / ({end} - {start}), 0), 1)"
    )


def _compute_area_centres(df: DataFrame) -> DataFrame:
    """Return the median listing coordinates per postal area. The median is robust to a few bad coordinates."""
    medians = (
        F.percentile_approx(axis, 0.5).alias(f"area_{axis}")
        for axis in ("longitude", "latitude")
    )
    return df.filter("postal_fsa IS NOT NULL").groupBy("postal_fsa").agg(*medians)


def _aggregate_edit_features(feed_df: DataFrame) -> DataFrame:
    return (
        with_listing_details(feed_df)
        .groupBy("listing_id")
        .agg(
            F.expr("max(rent) / min(rent)").alias("rent_swing"),
            F.expr("min(postal_fsa) != max(postal_fsa)").alias("has_moved"),
            F.expr("bool_or(modified_date < created_date)").alias("is_backdated"),
        )
    )
