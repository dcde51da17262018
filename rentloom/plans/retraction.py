"""Retract bad loads from every stored layer while preserving the keys of the remaining rows."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.concurrency import run_together
from rentloom.operators.joins import null_safe_join
from rentloom.operators.scratch import materialize
from rentloom.plans import marts, warehouse
from rentloom.plans.load import RAW_LISTINGS
from rentloom.plans.staging import STAGED_LISTINGS
from rentloom.plans.warehouse import DATE, FACT, LISTING, LOCATION, PROPERTY
from rentloom.sources.store import TableStore


def withdraw_loads(store: TableStore, start: datetime, end: datetime) -> None:
    """Rewrite all nine tables as if the loads in ``[start, end)`` had never happened.

    Rows with a null load time are kept, and remaining rows keep their keys. All drafts are written and validated
    before any is published. Tables are then published from the marts back to the raw table, so no fact is ever
    orphaned and an interrupted run can be retried. This is a no-op if the raw table has no matching load. The
    star schema is rejoined only if the enriched mart is missing or stale.
    """
    is_retracted = is_loaded_in_period(start, end)
    if store.read(RAW_LISTINGS).filter(is_retracted).isEmpty():
        return
    star = warehouse.read_star(store)
    raw_draft, staged_draft, fact_draft = run_together(
        store.spark,
        [
            partial(
                store.write_draft,
                table,
                store.read(table).filter(~is_retracted),
                clustered=True,
            )
            for table in (RAW_LISTINGS, STAGED_LISTINGS, FACT)
        ],
    )

    retained = {
        LISTING.table: _roll_back_listings(
            store.read(LISTING.table), staged_draft.rows, is_retracted
        )
    }
    for dimension in (LOCATION, PROPERTY, DATE):
        staged_keys = dimension.entries(staged_draft.rows).select(
            *dimension.natural_key
        )
        retained[dimension.table] = null_safe_join(
            star[dimension.table], staged_keys, dimension.natural_key, "left_semi"
        )
    dimension_drafts = run_together(
        store.spark, [partial(store.write_draft, *args) for args in retained.items()]
    )

    new_star = warehouse.drop_dimension_load_times(
        {draft.table: draft.rows for draft in (fact_draft, *dimension_drafts)}
    )
    warehouse.validate_star(new_star)
    source_versions = [draft.version for draft in (fact_draft, *dimension_drafts)]
    if store.follows(marts.ENRICHED, *warehouse.STAR_TABLES):
        enriched = _roll_back_enriched_mart(
            store, new_star[LISTING.table], is_retracted
        )
        enriched_draft = store.write_draft(
            marts.ENRICHED, enriched, clustered=True, sources=source_versions
        )
    else:
        enriched_draft = marts.draft_enriched(new_star, store, source_versions)
    summary_draft = store.write_draft(
        marts.SUMMARY, marts.summarize_rents(enriched_draft.rows)
    )
    store.publish(summary_draft, enriched_draft)
    # Surrogate keys are unchanged, so the star schema keeps its run id and stays readable throughout.
    store.publish(
        fact_draft, *dimension_drafts, run_id=warehouse.get_star_run_id(store)
    )
    store.publish(staged_draft, raw_draft)


def classify_listing_outcomes(
    listings_before: DataFrame, store: TableStore, start: datetime, end: datetime
) -> DataFrame:
    """Label each row of the pre-retraction listing dimension as removed, reverted or kept."""
    previous = listings_before.select(
        "listing_id",
        F.col(LISTING.key).alias("old_key"),
        is_loaded_in_period(start, end).alias("was_hit"),
    )
    mart_stats = (
        store.read(marts.ENRICHED)
        .groupBy("listing_id")
        .agg(
            F.count("*").alias("mart_rows"),
            F.avg("rent_representative").alias("avg_rent"),
        )
    )
    joined = previous.join(store.read(LISTING.table), "listing_id", "left").join(
        mart_stats, "listing_id", "left"
    )
    return joined.selectExpr(
        "listing_id",
        "CASE WHEN listing_key IS NULL THEN 'removed' WHEN was_hit THEN 'reverted' ELSE 'kept' END AS outcome",
        *("old_key", "listing_key", "listing_name", "modified_date", "verified"),
        "coalesce(mart_rows, 0) AS mart_rows",
        "avg_rent",
    )


def is_loaded_in_period(start: datetime, end: datetime) -> Column:
    """Return a predicate for ``loaded_at`` in ``[start, end)``. It never evaluates to null."""
    start_ts, end_ts = (
        F.lit(bound.isoformat()).cast("timestamp_ntz") for bound in (start, end)
    )
    return (
        F.isnotnull("loaded_at")
        & (F.col("loaded_at") >= start_ts)
        & (F.col("loaded_at") < end_ts)
    )


def _roll_back_listings(
    listings: DataFrame, staged: DataFrame, is_retracted: Column
) -> DataFrame:
    """Revert each listing whose latest row is retracted to its latest remaining row, or drop it if none remains."""
    affected = listings.filter(is_retracted).select(LISTING.key, "listing_id")
    # Select the latest rows before joining so that older ones are dropped before any shuffle.
    return listings.filter(~is_retracted).unionByName(
        affected.join(LISTING.entries(staged), "listing_id")
    )


def _roll_back_enriched_mart(
    store: TableStore, restored_listings: DataFrame, is_retracted: Column
) -> DataFrame:
    """Drop retracted rows from the enriched mart and restore ``listing_name``, the only column that can change."""
    affected = (
        store.read(LISTING.table)
        .filter(is_retracted)
        .selectExpr("listing_id", "listing_name AS withdrawn_name")
    )
    renamed = restored_listings.join(affected, "listing_id").filter(
        "NOT listing_name <=> withdrawn_name"
    )
    # Materialize the names so that Spark knows their size and can broadcast them instead of shuffling the mart.
    restored_names = materialize(
        renamed.selectExpr("listing_id", "listing_name AS restored_name"), "names"
    )
    enriched = store.read(marts.ENRICHED).filter(~is_retracted)
    joined = enriched.join(restored_names, "listing_id", "left")
    return joined.withColumn(
        "listing_name", F.coalesce("restored_name", "listing_name")
    ).select(*enriched.columns)
