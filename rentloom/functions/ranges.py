"""Expressions for advertised rent, room and size ranges, where either bound may be missing or invalid."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel value that landlords enter when they do not want to disclose the rent.
PLACEHOLDER_RENT = 1.0
# Rents above this threshold are flagged as luxury. They may be genuine, so they are never filtered out.
LUXURY_RENT_THRESHOLD = 20_000.0
# Bedroom counts at or above this value share one bucket.
MAX_BEDROOMS = 4


@dataclass(frozen=True, eq=False)
class Range:
    """The lower and upper bounds of a range. A missing or invalid bound is null."""

    low: Column
    high: Column

    @property
    def is_known(self) -> Column:
        """Whether at least one bound is non-null."""
        return self.low.isNotNull() | self.high.isNotNull()

    @property
    def is_inverted(self) -> Column:
        """Whether the lower bound exceeds the upper bound. Never null."""
        return F.coalesce(self.low > self.high, F.lit(False))

    @property
    def midpoint(self) -> Column:
        """The mean of the non-null bounds, or null for an inverted range."""
        return F.when(
            ~self.is_inverted,
            F.coalesce((self.low + self.high) / 2, self.low, self.high),
        )

    @property
    def bound_type(self) -> Column:
        """A label indicating which bounds the midpoint is computed from."""
        return (
            F.when(self.is_inverted | ~self.is_known, "unknown")
            .when(self.high.isNull(), "lower_bound_only")
            .when(self.low.isNull(), "upper_bound_only")
            .otherwise("range")
        )


def rent_range(
    low: Column, high: Column, placeholder: float = PLACEHOLDER_RENT
) -> Range:
    """Replace placeholder rents with null. Zero, negative and very high rents are kept."""
    return Range(*(F.when(bound != placeholder, bound) for bound in (low, high)))


def clean_room_range(low: Column, high: Column) -> Range:
    """Replace negative bedroom or bathroom counts with null. Zero bedrooms denotes a studio."""
    return Range(*(F.when(bound >= 0, bound) for bound in (low, high)))


def clean_size_range(low: Column, high: Column) -> Range:
    """Replace non-positive floor areas with null."""
    return Range(*(F.when(bound > 0, bound) for bound in (low, high)))


def unpack_pair(pair: Column | str) -> tuple[Column, Column]:
    """Return the first two elements of an array such as ``[min, max]``. Missing elements are null."""
    return F.get(pair, 0), F.get(pair, 1)


def safe_divide(numerator_col: str, denominator_col: str) -> Column:
    """Divide one column by another, returning null unless the denominator is positive."""
    return F.when(
        F.col(denominator_col) > 0, F.col(numerator_col) / F.col(denominator_col)
    )


def bedroom_class(beds: Column) -> Column:
    """Bucket a bedroom count into an integer from 0 to ``MAX_BEDROOMS``, or null if it is missing or negative."""
    return F.when(beds >= 0, F.floor(F.least(beds, F.lit(MAX_BEDROOMS)))).cast("int")


def is_luxury(rent_min: Column | str, rent_max: Column | str) -> Column:
    """Return whether either rent bound exceeds ``LUXURY_RENT_THRESHOLD``. Never null."""
    return F.coalesce(
        F.greatest(rent_min, rent_max) > LUXURY_RENT_THRESHOLD, F.lit(False)
    )
