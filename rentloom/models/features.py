"""Model features, defined as SQL expressions over a listing row.

Numeric features are clipped to limit the impact of data entry errors and centred on a typical unit, so that
nulls can be imputed with 0. A separate indicator feature flags the missing value.
"""

from __future__ import annotations

from datetime import date

from rentloom.functions.properties import ALL_PROPERTY_GROUPS

EPOCH = date(2024, 1, 1)
BASE_GROUP = "apartment"
GROUP_INDICATORS = {
    group: f"property_group = '{group}'"
    for group in ALL_PROPERTY_GROUPS
    if group != BASE_GROUP
}


def clip(column: str, low: float, high: float) -> str:
    """Return SQL that clips ``column`` to ``[low, high]``, preserving nulls."""
    return f"if({column} > {high}, {high}, if({column} < {low}, {low}, {column}))"


def years_since_epoch(date_column: str) -> str:
    """Return SQL for the time from ``EPOCH`` to ``date_column``, in 365-day years."""
    return f"datediff({date_column}, DATE '{EPOCH}') / 365"


_BEDS = f"coalesce({clip('beds_avg', 0, 6)} - 1.5, 0)"
_BATHS = f"coalesce({clip('bath_avg', 0, 5)} - 1, 0)"

ROOM_FEATURES = (
    _BEDS,
    f"greatest({_BEDS} - 0.5, 0)",
    "beds_avg <=> 0",
    "beds_avg IS NULL",
    _BATHS,
    f"if(beds_avg IS NULL, {_BATHS}, 0)",
    "bath_avg IS NULL",
    *GROUP_INDICATORS.values(),
)
# When floor area is missing, the bedroom count and a single-room indicator serve as proxies.
SIZE_FEATURES = (
    f"coalesce(ln({clip('size_avg', 50, 10_000)} / 750), 0)",
    "size_avg IS NULL",
    f"if(size_avg IS NULL, {_BEDS}, 0)",
    "size_avg IS NULL AND property_group = 'room'",
)
INCOME_FEATURE = f"coalesce(ln({clip('median_income', 10_000, 500_000)} / 75000), 0)"
# One-degree longitude/latitude grid cell, used as a proxy for the city when postal area data is unavailable.
REGION_EXPR = "floor(longitude) * 1000 + floor(latitude)"
