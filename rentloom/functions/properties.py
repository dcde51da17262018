"""Mapping from property types to reporting groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each reporting group to its normalized property types.
PROPERTY_GROUPS = {
    "house": ("house", "single_family_home", "main_floor"),
    "apartment": ("apartment",),
    "condo": ("condo", "condo_community"),
    "townhouse": ("town_house", "town_house_community"),
    "multi_unit": ("duplex", "triplex", "fourplex", "multi_unit"),
    "room": ("room", "shared_room"),
}
UNKNOWN_TYPE = "unknown"
OTHER_GROUP = "other"
ALL_PROPERTY_GROUPS = (*PROPERTY_GROUPS, OTHER_GROUP, UNKNOWN_TYPE)


def property_group(
    property_type: Column, groups: Mapping[str, Sequence[str]] = PROPERTY_GROUPS
) -> Column:
    """Map a property type to its reporting group. Null maps to ``unknown`` and any unlisted value to ``other``."""
    group_expr = F.when(property_type.isNull(), UNKNOWN_TYPE)
    for group_name, member_types in groups.items():
        group_expr = group_expr.when(property_type.isin(*member_types), group_name)
    return group_expr.otherwise(OTHER_GROUP)


def fill_missing_property_type(property_type: Column) -> Column:
    """Replace a null property type with ``unknown``, since the warehouse column is not nullable."""
    return F.coalesce(property_type, F.lit(UNKNOWN_TYPE))
