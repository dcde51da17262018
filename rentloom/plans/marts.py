"""The published marts: the denormalized listing table and the rent summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.plans.facts import FACT_MEASURES
from rentloom.plans.warehouse import (
    DIMENSIONS,
    FACT,
    STAR_TABLES,
    StarSchema,
    read_star,
)
from rentloom.sources.store import Draft, Table, TableStore

ENRICHED = Table("mart", "rental_listing_enriched", partition_by="date_key")
SUMMARY = Table("mart", "rent_summary_by_property_location")

SUMMARY_KEY = ("full_date", "postal_fsa", "property_group")

# Maps each mean column of the summary to the fact measure it averages.
_MEAN_COLUMNS = {
    "avg_rent": "rent_representative",
    "avg_beds": "beds_avg",
    "avg_baths": "bath_avg",
    "avg_size": "size_avg",
    "avg_rent_per_bed": "rent_per_bed",
    "avg_rent_per_sqft": "rent_per_sqft",
}
# Partial aggregates that can be summed across batches.
_ADDITIVE_AGGREGATES = {
    **{f"{measure}_sum": f"sum({measure})" for measure in _MEAN_COLUMNS.values()},
    **{f"{measure}_count": f"count({measure})" for measure in _MEAN_COLUMNS.values()},
    "range_rent_count": "count_if(rent_bound_type = 'range')",
    "upper_bound_only_count": "count_if(rent_bound_type = 'upper_bound_only')",
}


def enrich_facts(star: StarSchema) -> DataFrame:
    """Join the fact table to the listing, location, property and date dimensions."""
    enriched = star[FACT]
    for dimension in DIMENSIONS:
        enriched = enriched.join(star[dimension.table], dimension.key)
    return enriched.select(
        "snapshot_key",
        *("listing_id", "listing_name"),
        *("street", "postal_code", "postal_fsa", "longitude", "latitude"),
        *("property_type", "property_group", "is_auxiliary_listing"),
        *("date_key", "full_date", "year", "month", "quarter"),
        *FACT_MEASURES,
    )


def aggregate_summary_totals(facts: DataFrame) -> DataFrame:
    """Compute sums, counts and min/max rent per load date, postal area and property group.

    Unlike means, these can be merged across batches, so the full, incremental and streaming summaries all use them.
    """
    return (
        facts.filter("rent_representative IS NOT NULL")
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.min("rent_representative").alias("min_rent"),
            F.max("rent_representative").alias("max_rent"),
            *(
                F.expr(f"{agg_expr} AS {name}")
                for name, agg_expr in _ADDITIVE_AGGREGATES.items()
            ),
        )
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge the ``aggregate_summary_totals`` results of several batches."""
    return totals.groupBy(*SUMMARY_KEY).agg(
        F.min("min_rent").alias("min_rent"),
        F.max("max_rent").alias("max_rent"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_AGGREGATES),
    )


def finalize_summary(totals: DataFrame) -> DataFrame:
    """Derive the published summary columns from the totals. Each mean ignores nulls in its own measure."""
    avg_rent, *unit_means = (
        f"try_divide({measure}_sum, {measure}_count) AS {alias}"
        for alias, measure in _MEAN_COLUMNS.items()
    )
    return totals.selectExpr(
        "full_date",
        *(f"{part}(full_date) AS {part}" for part in ("year", "month", "quarter")),
        "postal_fsa",
        "property_group",
        "rent_representative_count AS listing_count",
        avg_rent,
        "min_rent",
        "max_rent",
        *unit_means,
        "size_avg_count AS listings_with_size",
        "rent_per_sqft_count AS listings_with_rent_per_sqft",
        "range_rent_count",
        "upper_bound_only_count",
    )


def summarize_rents(facts: DataFrame) -> DataFrame:
    """Compute listing counts and rent statistics per load date, postal area and property group."""
    return finalize_summary(aggregate_summary_totals(facts))


def in_report_order(summary: DataFrame) -> DataFrame:
    """Sort the summary by date, postal area and property group, with nulls last."""
    return summary.orderBy(*map(F.asc_nulls_last, SUMMARY_KEY))


def draft_enriched(
    star: StarSchema, store: TableStore, source_versions: Sequence[str]
) -> Draft:
    """Write a draft of the enriched mart, recording ``source_versions`` as the star table versions it came from.

    Rows are rebalanced by month rather than by date. This keeps a listing's rows for a month together in the
    shuffle, so its name and address compress well, and each date is still written by only one month's tasks.
    """
    rebalanced = enrich_facts(star).hint("rebalance", "year", "month")
    return store.write_draft(
        ENRICHED, rebalanced, clustered=True, sources=source_versions
    )


def publish_enriched(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rebuild and publish the enriched mart from the published star schema."""
    draft = draft_enriched(read_star(store), store, store.versions_of(*STAR_TABLES))
    store.publish(draft, run_id=run_id)
    return draft.rows


def publish_summary(store: TableStore, run_id: str | None = None) -> DataFrame:
    """Rebuild and publish the summary from the published enriched mart."""
    return in_report_order(
        store.replace(SUMMARY, summarize_rents(store.read(ENRICHED)), run_id)
    )
