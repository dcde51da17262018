"""Entry points for the data quality jobs. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.operators.joins import union_all
from rentloom.plans.jobs import DEFAULT_CUTOFF
from rentloom.plans.staging import read_staged
from rentloom.quality import checks, crawls, loads, reconciliation
from rentloom.sources.inputs import read_input
from rentloom.sources.store import TableStore

# Maps each flat input table to the column that identifies a load.
_FLAT_INPUTS = {"raw_listings": "loaded_at", "listing_extracts": "extract_id"}


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each ingested page: reported total, rows returned, new listings and running distinct count."""
    return crawls.audit_pages(read_input(spark, data_dir, "listing_pages"))


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which crawls are complete and where failed crawls should resume."""
    pages, runs, cities = (
        read_input(spark, data_dir, name)
        for name in ("listing_pages", "crawl_runs", "cities")
    )
    return crawls.compute_crawl_statuses(pages, runs, cities)


def page_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and JSON types of listing documents by month to detect schema drift."""
    return crawls.count_fields(read_input(spark, data_dir, "listing_pages"))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate listings within a load or handoff file, distinguishing exact duplicates from conflicts."""
    raw_duplicates, extract_duplicates = (
        checks.find_duplicate_listings(
            read_input(spark, data_dir, table), load_key
        ).withColumn("table_name", F.lit(table))
        for table, load_key in _FLAT_INPUTS.items()
    )
    duplicates = raw_duplicates.unionByName(
        extract_duplicates, allowMissingColumns=True
    )
    return duplicates.select(
        "table_name",
        "extract_id",
        "loaded_at",
        "listing_id",
        "row_count",
        "variant_count",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in every column of the flat inputs and check that ``listing_id`` is populated."""
    return union_all(
        checks.count_missing_values(
            read_input(spark, data_dir, table), ["listing_id"]
        ).select(F.lit(table).alias("table_name"), "*")
        for table in _FLAT_INPUTS
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Count the fact rows that would be orphaned if the dimensions were built only from loads before ``cutoff``."""
    return checks.count_orphaned_facts(
        read_staged(spark, data_dir), F.to_date("loaded_at") < F.lit(cutoff)
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Quarantine every raw row excluded from the fact table, along with its rejection reason."""
    rejected = loads.get_rejected_rows(read_input(spark, data_dir, "raw_listings"))
    quarantined = (store or TableStore.scratch(spark)).replace(
        loads.QUARANTINE, rejected
    )
    return quarantined.select(
        "listing_id", "loaded_at", "rent_min", "rent_max", "layer", "reason"
    )


def load_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per layer and per quality flag for each load date."""
    return loads.summarize_quality_by_load_date(
        read_input(spark, data_dir, "raw_listings")
    )


def unmapped_property_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the property types missing from the property group mapping."""
    return loads.find_unmapped_types(read_staged(spark, data_dir))


def feed_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's rents with the latest prior feed values to detect stale loads."""
    return reconciliation.reconcile_rents(
        read_staged(spark, data_dir), read_input(spark, data_dir, "listing_feed")
    )
