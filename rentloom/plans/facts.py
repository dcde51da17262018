"""The snapshot fact table: rejection rules, measures and dimension key lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.ranges import safe_divide
from rentloom.functions.rules import passes_all_rules
from rentloom.functions.text import postal_fsa
from rentloom.operators.joins import null_safe_join
from rentloom.plans.dimensions import HAS_NO_LOCATION, LOCATION_KEY, property_attributes
from rentloom.plans.staging import MEASURES

# Rules that reject a staged row from the fact table, keyed by rejection reason.
INVALID_RANGES = {
    f"invalid_{measure}_range": f"invalid_{measure}_range" for measure in MEASURES
}
MISSING_DIMENSIONS = {
    "no_location": HAS_NO_LOCATION,
    "no_load_date": "loaded_at IS NULL",
}
FACT_REJECTIONS = {**INVALID_RANGES, **MISSING_DIMENSIONS}

FACT_MEASURES = (
    "rent_min",
    "rent_max",
    "rent_representative",
    "rent_bound_type",
    "beds_avg",
    "bath_avg",
    "size_avg",
    "rent_per_bed",
    "rent_per_sqft",
    "images_count",
    "loaded_at",
)


def build_fact_rows(staged: DataFrame) -> DataFrame:
    """Build fact rows from the valid staged rows, with measures and natural keys but no surrogate keys.

    This needs no join or shuffle, so streaming jobs and analyses can count facts without the star schema.
    """
    return staged.filter(passes_all_rules(FACT_REJECTIONS)).select(
        "listing_id",
        *LOCATION_KEY,
        postal_fsa("postal_code").alias("postal_fsa"),
        *property_attributes(),
        F.to_date("loaded_at").alias("full_date"),
        F.col("rent_min_clean").alias("rent_min"),
        F.col("rent_max_clean").alias("rent_max"),
        F.col("rent_avg").alias("rent_representative"),
        "rent_bound_type",
        "beds_avg",
        "bath_avg",
        "size_avg",
        *(ratio.alias(name) for name, ratio in unit_rent_columns("rent_avg").items()),
        "images_count",
        "highlight_status",
        "verified",
        "loaded_at",
    )


def unit_rent_columns(rent_col: str) -> dict[str, Column]:
    """Return expressions for the derived measures: rent per bed and rent per square foot."""
    return {
        "rent_per_bed": safe_divide(rent_col, "beds_avg"),
        "rent_per_sqft": safe_divide(rent_col, "size_avg"),
    }


def with_dimension_key(
    df: DataFrame,
    dimension_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Add the dimension's surrogate key through a null-safe join on the natural key. Unmatched rows get null."""
    return null_safe_join(
        df, dimension_df.select(*natural_key, surrogate_key), natural_key, "left"
    )
