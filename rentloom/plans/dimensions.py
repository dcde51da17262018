"""Source rows for the four dimensions, derived from all staged rows, including those rejected from the fact table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import calendar_attributes
from rentloom.functions.properties import property_group, fill_missing_property_type
from rentloom.functions.text import postal_fsa
from rentloom.operators.selection import first_per_key

LISTING_COLUMNS = (
    "listing_name",
    "listing_id",
    "created_date",
    "modified_date",
    "verified",
)
LOCATION_KEY = ("street", "postal_code", "longitude", "latitude")
# A missing type and the literal "unknown" are stored as the same value and differ only in their group.
PROPERTY_KEY = ("property_type", "property_group")

HAS_NO_LOCATION = " AND ".join(f"{name} IS NULL" for name in LOCATION_KEY)


def latest_listing_rows(staged: DataFrame) -> DataFrame:
    """Return the latest attributes and ``loaded_at`` for each listing. A null ``loaded_at`` counts as oldest."""
    listings = staged.select(*LISTING_COLUMNS, "loaded_at")
    return first_per_key(listings, ["listing_id"], [F.desc_nulls_last("loaded_at")])


def distinct_locations(staged: DataFrame) -> DataFrame:
    """Return the distinct addresses and coordinates, including partial ones, with their postal FSA."""
    locations = (
        staged.filter(f"NOT ({HAS_NO_LOCATION})").select(*LOCATION_KEY).distinct()
    )
    fsa = postal_fsa("postal_code").alias("postal_fsa")
    return locations.select("street", "postal_code", fsa, "longitude", "latitude")


def property_attributes() -> list[Column]:
    """Return the column expressions that derive the property dimension's attributes from a staged row."""
    staged_type = F.col("property_type")
    return [
        fill_missing_property_type(staged_type).alias("property_type"),
        property_group(staged_type).alias("property_group"),
        F.lit(False).alias("is_auxiliary_listing"),
    ]


def distinct_properties(staged: DataFrame) -> DataFrame:
    """Return the distinct property types with their groups."""
    return staged.select("property_type").distinct().select(*property_attributes())


def distinct_load_dates(staged: DataFrame) -> DataFrame:
    """Return the distinct load dates as ``full_date``."""
    return (
        staged.filter("loaded_at IS NOT NULL")
        .select(F.to_date("loaded_at").alias("full_date"))
        .distinct()
    )


def described_load_dates(staged: DataFrame) -> DataFrame:
    """Return the load dates with their calendar attributes. Dates without a load are not included."""
    return distinct_load_dates(staged).withColumns(calendar_attributes("full_date"))
