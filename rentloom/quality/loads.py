"""Data quality reports for each load, based on the same cleaning rules that the warehouse build applies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.properties import OTHER_GROUP, property_group
from rentloom.functions.ranges import is_luxury
from rentloom.functions.rules import first_rejection_reason, passes_all_rules
from rentloom.plans.facts import FACT_REJECTIONS, INVALID_RANGES
from rentloom.plans.staging import STAGING_REJECTIONS, clean_with_raw_row
from rentloom.sources.store import Table

QUARANTINE = Table("audit", "rejected_listings")


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows excluded from the fact table, unmodified, with the rejection ``layer`` and ``reason``."""
    rules = {**STAGING_REJECTIONS, **FACT_REJECTIONS}
    rejected = clean_with_raw_row(raw).filter(~passes_all_rules(rules))
    return rejected.select(
        "raw_row.*",
        F.when(passes_all_rules(STAGING_REJECTIONS), "warehouse")
        .otherwise("staging")
        .alias("layer"),
        first_rejection_reason(rules).alias("reason"),
    )


def summarize_quality_by_load_date(raw: DataFrame) -> DataFrame:
    """Count the rows that reach each layer and the staged rows with each quality flag, per load date."""
    metric_conditions = {
        "staged_rows": F.lit(True),
        "fact_rows": passes_all_rules(FACT_REJECTIONS),
        "placeholder_rows": F.expr(
            "rent_min_placeholder_flag OR rent_max_placeholder_flag"
        ),
        "invalid_range_rows": ~passes_all_rules(INVALID_RANGES),
        "no_point_rows": ~F.col("has_location"),
        "no_size_rows": ~F.col("has_size"),
        "luxury_rows": is_luxury("rent_min", "rent_max"),
    }
    cleaned = clean_with_raw_row(raw).withColumn(
        "is_staged", passes_all_rules(STAGING_REJECTIONS)
    )
    return cleaned.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count("*").alias("raw_rows"),
        F.count_distinct("listing_id").alias("raw_listing_ids"),
        *(
            F.count_if(F.col("is_staged") & condition).alias(name)
            for name, condition in metric_conditions.items()
        ),
    )


def find_unmapped_types(staged: DataFrame) -> DataFrame:
    """Return the property types in the ``other`` group, with their frequency and first and last load times."""
    total_row_count = staged.agg(F.count("*")).scalar()
    type_stats = (
        staged.filter(property_group(F.col("property_type")) == OTHER_GROUP)
        .groupBy("property_type")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("listing_id").alias("listing_count"),
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
        )
    )
    row_share = (F.col("row_count") / total_row_count).alias("row_share")
    return type_stats.select(
        "property_type",
        "row_count",
        "listing_count",
        row_share,
        "first_loaded",
        "last_loaded",
    )
