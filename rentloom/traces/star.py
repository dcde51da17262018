"""Traces of the steps from staged rows to the star schema and the rent summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.functions import properties, text
from rentloom.functions.rules import first_rejection_reason
from rentloom.plans import dimensions, marts, warehouse
from rentloom.plans.facts import INVALID_RANGES, build_fact_rows, with_dimension_key
from rentloom.plans.jobs import rent_summary_preview
from rentloom.plans.staging import read_staged
from rentloom.traces.tally import count_by_columns


def latest_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's latest row, showing which load its dimension row comes from."""
    return dimensions.latest_listing_rows(read_staged(spark, data_dir))


def filter_any_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per load by whether any address or coordinate field is present."""
    return count_by_columns(
        read_staged(spark, data_dir),
        "loaded_at",
        is_kept=~F.expr(dimensions.HAS_NO_LOCATION),
    )


def postal_fsa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by postal code and its forward sortation area (FSA)."""
    return count_by_columns(
        read_staged(spark, data_dir),
        "postal_code",
        postal_fsa=text.postal_fsa("postal_code"),
    )


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location dimension before surrogate keys are assigned."""
    return dimensions.distinct_locations(read_staged(spark, data_dir))


def property_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by property type and property group."""
    group_col = properties.property_group(F.col("property_type"))
    return count_by_columns(
        read_staged(spark, data_dir), "property_type", property_group=group_col
    )


def default_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows by property type and the value stored for it in the warehouse."""
    stored_type_col = properties.fill_missing_property_type(F.col("property_type"))
    return count_by_columns(
        read_staged(spark, data_dir), "property_type", stored_type=stored_type_col
    )


def distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property dimension before surrogate keys are assigned."""
    return dimensions.distinct_properties(read_staged(spark, data_dir))


def load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by load timestamp and reporting date."""
    return count_by_columns(
        build_fact_rows(read_staged(spark, data_dir)), "loaded_at", "full_date"
    )


def distinct_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct load dates."""
    return dimensions.distinct_load_dates(read_staged(spark, data_dir))


def date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load date with its date key."""
    return warehouse.DATE.build(read_staged(spark, data_dir)).select(
        "full_date", "date_key"
    )


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load date with its year, month, day and quarter."""
    return warehouse.DATE.build(read_staged(spark, data_dir)).select(
        "full_date", "year", "month", "day", "quarter"
    )


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each load date with its month and weekday names."""
    return warehouse.DATE.build(read_staged(spark, data_dir)).select(
        "full_date", "month_name", "day_of_week"
    )


def filter_valid_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per load by the inverted range that excludes them from the fact table, if any."""
    return count_by_columns(
        read_staged(spark, data_dir),
        "loaded_at",
        reason=first_rejection_reason(INVALID_RANGES),
    )


def filter_resolved_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged rows per load by the first dimension lookup that fails, if any."""
    staged_df = read_staged(spark, data_dir)
    keyed_df = staged_df.withColumn("full_date", F.to_date("loaded_at"))
    for dimension in (warehouse.LOCATION, warehouse.DATE):
        keyed_df = with_dimension_key(
            keyed_df, dimension.build(staged_df), dimension.natural_key, dimension.key
        )
    unresolved_key_rules = {
        "no_location": "location_key IS NULL",
        "no_load_date": "date_key IS NULL",
    }
    return count_by_columns(
        keyed_df, "loaded_at", reason=first_rejection_reason(unresolved_key_rules)
    )


def lookup_listing_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by listing and look up the listing key."""
    return _lookup_dimension_keys(read_staged(spark, data_dir), warehouse.LISTING)


def lookup_location_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by location and look up the location key with a null-safe join."""
    return _lookup_dimension_keys(read_staged(spark, data_dir), warehouse.LOCATION)


def lookup_property_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by property type and group, and look up the property key."""
    return _lookup_dimension_keys(read_staged(spark, data_dir), warehouse.PROPERTY)


def lookup_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by load date and look up the date key."""
    return _lookup_dimension_keys(read_staged(spark, data_dir), warehouse.DATE)


def rent_per_bed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by rent, bedroom count and rent per bedroom, which is null for studios."""
    return count_by_columns(
        build_fact_rows(read_staged(spark, data_dir)),
        "rent_representative",
        "beds_avg",
        "rent_per_bed",
    )


def rent_per_sqft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows by rent, floor area and rent per square foot."""
    return count_by_columns(
        build_fact_rows(read_staged(spark, data_dir)),
        "rent_representative",
        "size_avg",
        "rent_per_sqft",
    )


def group_listing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count for each summary group."""
    return _select_summary_columns(spark, data_dir, "listing_count")


def group_rent_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum rent for each summary group."""
    return _select_summary_columns(spark, data_dir, "avg_rent", "min_rent", "max_rent")


def group_unit_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average room counts, size, and rent per bedroom and square foot for each summary group."""
    return _select_summary_columns(
        spark,
        data_dir,
        "avg_beds",
        "avg_baths",
        "avg_size",
        "avg_rent_per_bed",
        "avg_rent_per_sqft",
    )


def group_filtered_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary group's conditional counts of listings by size availability and rent type."""
    count_columns = (
        "listings_with_size",
        "listings_with_rent_per_sqft",
        "range_rent_count",
        "upper_bound_only_count",
    )
    return _select_summary_columns(spark, data_dir, *count_columns)


def sort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary sorted in report order."""
    return marts.in_report_order(rent_summary_preview(spark, data_dir))


def _lookup_dimension_keys(
    staged_df: DataFrame, dimension: warehouse.Dimension
) -> DataFrame:
    counts_df = count_by_columns(build_fact_rows(staged_df), *dimension.natural_key)
    return with_dimension_key(
        counts_df, dimension.build(staged_df), dimension.natural_key, dimension.key
    )


def _select_summary_columns(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return rent_summary_preview(spark, data_dir).select(*marts.SUMMARY_KEY, *columns)
