"""Traces of the staging layer's cleaning rules, each applied to every raw row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions.rules import first_rejection_reason, passes_all_rules
from rentloom.plans.staging import (
    MEASURES,
    MISSING_FIELD_RULES,
    UNUSABLE_RENT_RULES,
    clean_with_raw_row,
)
from rentloom.sources.inputs import read_input
from rentloom.traces.tally import count_by_columns


def trim_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by listing name before and after trimming."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        typed=F.col("raw_row.name"),
        cleaned=F.col("listing_name"),
    )


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by street before and after trimming and converting blanks to null."""
    return _count_before_and_after(_read_cleaned_listings(spark, data_dir), "street")


def normalize_postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by postal code before and after removing spaces and uppercasing."""
    return _count_before_and_after(
        _read_cleaned_listings(spark, data_dir), "postal_code"
    )


def normalize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count property type and highlight status values before and after trimming and lowercasing."""
    return _count_before_and_after(
        _read_cleaned_listings(spark, data_dir), "property_type", "highlight_status"
    )


def null_rent_placeholder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rent bounds before and after replacing the placeholder rent with null."""
    return _count_before_and_after(
        _read_cleaned_listings(spark, data_dir), "rent_min", "rent_max", suffix="_clean"
    )


def null_negative_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bedroom and bathroom bounds before and after replacing negative values with null."""
    return _count_before_and_after(
        _read_cleaned_listings(spark, data_dir),
        "beds_min",
        "beds_max",
        "bath_min",
        "bath_max",
        suffix="_clean",
    )


def null_nonpositive_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count size bounds before and after replacing non-positive values with null."""
    return _count_before_and_after(
        _read_cleaned_listings(spark, data_dir), "size_min", "size_max", suffix="_clean"
    )


def placeholder_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the placeholder flags for minimum and maximum rent."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        "rent_min_placeholder_flag",
        "rent_max_placeholder_flag",
    )


def rent_representative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by advertised rent range and its representative rent."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir), "rent_min", "rent_max", "rent_avg"
    )


def rent_bound_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by advertised rent range and which of its bounds are usable."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        "rent_min",
        "rent_max",
        "rent_bound_type",
    )


def range_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bedroom, bathroom and size ranges by their bounds and midpoint."""
    range_structs = [
        F.expr(
            f"struct('{measure}' AS measure, {measure}_min AS low, {measure}_max AS high, {measure}_avg AS midpoint)"
        )
        for measure in ("beds", "bath", "size")
    ]
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir).select(
            F.inline(F.array(*range_structs))
        ),
        "measure",
        "low",
        "high",
        "midpoint",
    )


def invalid_range_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by which of their four ranges are inverted."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        *(f"invalid_{measure}_range" for measure in MEASURES),
    )


def completeness_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the completeness flags for rent, coordinates, size, bedrooms and bathrooms."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        "has_rent",
        "has_location",
        "has_size",
        "has_beds",
        "has_baths",
    )


def filter_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load by the first missing required field; the reason is null if none is missing."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        "loaded_at",
        reason=first_rejection_reason(MISSING_FIELD_RULES),
    )


def filter_usable_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per load by whether a usable rent remains after removing placeholders."""
    return count_by_columns(
        _read_cleaned_listings(spark, data_dir),
        "loaded_at",
        is_kept=passes_all_rules(UNUSABLE_RENT_RULES),
    )


def _read_cleaned_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_with_raw_row(read_input(spark, data_dir, "raw_listings"))


def _count_before_and_after(
    cleaned: DataFrame, *column_names: str, suffix: str = ""
) -> DataFrame:
    comparison_structs = [
        F.expr(
            f"struct('{name}' AS column_name, raw_row.{name} AS typed, {name}{suffix} AS cleaned)"
        )
        for name in column_names
    ]
    return count_by_columns(
        cleaned.select(F.inline(F.array(*comparison_structs))),
        "column_name",
        "typed",
        "cleaned",
    )
