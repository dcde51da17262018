"""Key and completeness checks that report violations without failing the pipeline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.rules import passes_all_rules
from rentloom.operators.constraints import find_duplicate_keys
from rentloom.operators.joins import null_safe_join
from rentloom.plans.dimensions import LOCATION_KEY, property_attributes
from rentloom.plans.facts import FACT_REJECTIONS
from rentloom.plans.warehouse import DIMENSIONS, Dimension


def find_duplicate_listings(df: DataFrame, load_column: str) -> DataFrame:
    """Return the listings that occur more than once in a load, with their total and distinct row counts.

    Duplicate keys are found first, so that only their rows are compared across all columns.
    """
    key_columns = [load_column, "listing_id"]
    rows_with_id = df.filter("listing_id IS NOT NULL")
    duplicates = null_safe_join(
        rows_with_id, find_duplicate_keys(rows_with_id, key_columns), key_columns
    )
    return (
        duplicates.distinct()
        .groupBy(*key_columns, "row_count")
        .agg(F.count("*").alias("variant_count"))
    )


def count_missing_values(df: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Count null (or NaN) and blank values in a single scan, returning one row per column."""

    def build_counts_struct(name: str, data_type: str) -> Column:
        is_null = (
            f"{name} IS NULL OR isnan({name})"
            if data_type in ("float", "double")
            else f"{name} IS NULL"
        )
        blank_count = f"count_if(trim({name}) = '')" if data_type == "string" else "0L"
        return F.expr(
            f"struct('{name}' AS column_name, count(*) AS row_count,"
            f" count_if({is_null}) AS null_count, {blank_count} AS blank_count)"
        )

    totals = df.agg(
        F.array(
            *(build_counts_struct(name, data_type) for name, data_type in df.dtypes)
        ).alias("columns")
    )
    column_stats = totals.select(F.inline("columns")).withColumn(
        "is_required", F.col("column_name").isin(*required_columns)
    )
    return column_stats.withColumn(
        "passed", F.expr("NOT is_required OR null_count = 0")
    )


def count_orphaned_facts(staged: DataFrame, is_known: Column) -> DataFrame:
    """Count orphaned facts per load date and dimension, assuming dimensions built from only the ``is_known`` rows.

    One scan covers all four dimensions: each row is exploded into its four natural keys, and a key is matched if
    any known row has it. The window runs over per-date aggregates for each key rather than individual rows.
    """
    natural_keys = [name for dimension in DIMENSIONS for name in dimension.natural_key]

    def build_key_struct(dimension: Dimension) -> Column:
        fields = (
            f"{name if name in dimension.natural_key else 'NULL'} AS key_{name}"
            for name in natural_keys
        )
        return F.expr(
            f"struct('{dimension.table.name}' AS dimension_name, {', '.join(fields)})"
        )

    flagged = staged.select(
        "listing_id",
        *LOCATION_KEY,
        *property_attributes(),
        F.to_date("loaded_at").alias("full_date"),
        passes_all_rules(FACT_REJECTIONS).alias("is_fact"),
        is_known.eqNullSafe(True).alias("is_known"),
    )
    key_columns = ["dimension_name", *(f"key_{name}" for name in natural_keys)]
    key_usage = (
        flagged.select(
            "full_date",
            "is_fact",
            "is_known",
            F.inline(F.array(*map(build_key_struct, DIMENSIONS))),
        )
        .groupBy("full_date", *key_columns)
        .agg(
            F.count_if("is_fact").alias("facts"),
            F.bool_or("is_known").alias("is_known"),
        )
        .withColumn(
            "is_orphan", ~F.bool_or("is_known").over(Window.partitionBy(*key_columns))
        )
    )
    return (
        key_usage.filter("facts > 0")
        .groupBy("full_date", "dimension_name")
        .agg(
            F.sum("facts").alias("checked_rows"),
            F.expr("sum(if(is_orphan, facts, 0))").alias("orphan_rows"),
            F.count_if("is_orphan").alias("orphan_values"),
        )
    )
