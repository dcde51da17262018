"""The staging layer: raw listings with normalized text, cleaned bounds, midpoints and quality flags."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.ranges import (
    PLACEHOLDER_RENT,
    Range,
    rent_range,
    clean_room_range,
    clean_size_range,
)
from rentloom.functions.rules import passes_all_rules
from rentloom.functions.text import (
    blank_to_null,
    normalize_category,
    normalize_postal_code,
)
from rentloom.sources.inputs import read_input
from rentloom.sources.store import Table

STAGED_LISTINGS = Table("staging", "stg_rental_listings")

MEASURES = ("rent", "beds", "bath", "size")

# Staging rejection rules, mapping each reason to a SQL predicate on the cleaned columns.
MISSING_FIELD_RULES = {
    "no_id": "listing_id IS NULL",
    "no_name": "listing_name IS NULL OR listing_name = ''",
    "no_rent": "rent_min IS NULL AND rent_max IS NULL",
}
UNUSABLE_RENT_RULES = {"placeholder_rent": "NOT has_rent"}
STAGING_REJECTIONS = {**MISSING_FIELD_RULES, **UNUSABLE_RENT_RULES}


def stage_listings(
    raw: DataFrame, placeholder_rent: float = PLACEHOLDER_RENT
) -> DataFrame:
    """Clean the raw rows and keep those with an id, a name and a usable rent, in one scan with no shuffle.

    Raw bounds are kept alongside the cleaned ones, and inverted ranges are flagged rather than dropped.
    """
    return raw.select(*staging_columns(placeholder_rent)).filter(
        passes_all_rules(STAGING_REJECTIONS)
    )


def clean_with_raw_row(raw: DataFrame) -> DataFrame:
    """Compute the staging columns for all rows, even rejected ones, keeping the original as the ``raw_row`` struct."""
    return raw.select(F.struct("*").alias("raw_row"), *staging_columns())


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``raw_listings`` input table and apply the staging transformations on the fly."""
    return stage_listings(read_input(spark, data_dir, "raw_listings"))


@cache
def staging_columns(placeholder_rent: float = PLACEHOLDER_RENT) -> tuple[Column, ...]:
    """Return the column expressions that derive the staging table from the raw table."""
    rent = rent_range(*_bound_columns("rent"), placeholder_rent)
    beds = clean_room_range(*_bound_columns("beds"))
    bath = clean_room_range(*_bound_columns("bath"))
    size = clean_size_range(*_bound_columns("size"))
    extra_rent_columns = {
        "rent_bound_type": rent.bound_type,
        **{
            f"rent_{bound}_placeholder_flag": F.col(f"rent_{bound}").eqNullSafe(
                placeholder_rent
            )
            for bound in ("min", "max")
        },
    }
    columns = {
        "listing_name": F.trim("name"),
        **_passthrough_columns("listing_id"),
        "street": blank_to_null("street"),
        "postal_code": normalize_postal_code("postal_code"),
        **_passthrough_columns("longitude", "latitude"),
        **_measure_columns("rent", rent, **extra_rent_columns),
        **_measure_columns("beds", beds),
        **_measure_columns("bath", bath),
        **_measure_columns("size", size),
        **_passthrough_columns("created_date", "modified_date"),
        "highlight_status": normalize_category("highlight_status"),
        **_passthrough_columns("images_count"),
        "property_type": normalize_category("property_type"),
        **_passthrough_columns("verified", "loaded_at"),
        "has_rent": rent.is_known,
        "has_location": F.isnotnull("longitude") & F.isnotnull("latitude"),
        "has_size": size.is_known,
        "has_beds": beds.is_known,
        "has_baths": bath.is_known,
    }
    return tuple(column.alias(name) for name, column in columns.items())


def _measure_columns(
    measure: str, clean_range: Range, **extra_columns: Column
) -> dict[str, Column]:
    return {
        **_passthrough_columns(f"{measure}_min", f"{measure}_max"),
        f"{measure}_min_clean": clean_range.low,
        f"{measure}_max_clean": clean_range.high,
        f"{measure}_avg": clean_range.midpoint,
        **extra_columns,
        f"invalid_{measure}_range": clean_range.is_inverted,
    }


def _bound_columns(measure: str) -> tuple[Column, Column]:
    return F.col(f"{measure}_min"), F.col(f"{measure}_max")


def _passthrough_columns(*names: str) -> dict[str, Column]:
    return {name: F.col(name) for name in names}
