"""Incremental merges of new load batches into stored tables, without a full rebuild.

Batches may arrive out of order or more than once, and may extend tables published by a full rebuild. Only
new and changed rows are written, and assigned surrogate keys never change.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import date_key
from rentloom.operators.concurrency import run_together
from rentloom.operators.joins import null_safe_join
from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.scratch import materialize
from rentloom.plans import marts, warehouse
from rentloom.plans.facts import build_fact_rows
from rentloom.plans.warehouse import (
    DATE,
    DIMENSIONS,
    FACT,
    FACT_KEY,
    LISTING,
    Dimension,
)
from rentloom.sources.store import Draft, Table, TableStore

BATCH_TOTALS = Table("warehouse", "rent_summary_batch_totals", partition_by="batch_id")


def merge_dimension(
    dimension: Dimension, staged: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert staged rows into a dimension table, creating it on the first batch, and return the table.

    Natural keys are matched null-safely, and new rows get surrogate keys above the current maximum. An existing
    listing keeps its key and is overwritten only by a later load.
    """
    if not store.exists(dimension.table):
        return store.replace(dimension.table, dimension.build(staged))
    if changes := _draft_dimension_changes(dimension, staged, store):
        store.publish_changes(changes, _get_upsert_key(dimension))
    return store.read(dimension.table)


def merge_star(staged: DataFrame, store: TableStore) -> None:
    """Merge complete loads into the star schema, creating it on the first batch. If validation fails, no table changes.

    Listing loads already in the fact table are skipped; only the batch's dates are scanned to detect them.
    Dimensions are published first, so a published fact never references a missing dimension row.
    """
    if not store.exists(FACT):
        warehouse.rebuild_star(staged, store)
        return

    star = dict(warehouse.read_star(store))
    drafts = run_together(
        store.spark,
        [
            partial(_draft_dimension_changes, dimension, staged, store)
            for dimension in DIMENSIONS
        ],
    )
    changes = {
        dimension: draft for dimension, draft in zip(DIMENSIONS, drafts) if draft
    }
    for dimension, draft in changes.items():
        dimension_df = star[dimension.table]
        if upsert_key := _get_upsert_key(dimension):
            dimension_df = dimension_df.join(draft.rows, upsert_key, "left_anti")
        star[dimension.table] = dimension_df.unionByName(
            draft.rows.select(*dimension_df.columns)
        )

    date_keys = [
        key
        for (key,) in staged.select(date_key("loaded_at")).distinct().dropna().collect()
    ]
    existing_facts = star[FACT].filter(F.col(DATE.key).isin(date_keys))
    new_facts = warehouse.attach_dimension_keys(build_fact_rows(staged), star).join(
        existing_facts, [LISTING.key, "loaded_at"], "left_anti"
    )
    keyed_facts = with_sequential_id(
        new_facts, FACT_KEY, after=get_max_key(star[FACT], FACT_KEY)
    ).select(*star[FACT].columns)
    warehouse.validate_star({**star, FACT: keyed_facts})

    fact_draft = None if keyed_facts.isEmpty() else store.write_draft(FACT, keyed_facts)
    for dimension, draft in changes.items():
        store.publish_changes(draft, _get_upsert_key(dimension))
    if fact_draft:
        store.publish_changes(fact_draft)


def merge_summary(staged: DataFrame, batch_id: int, store: TableStore) -> DataFrame:
    """Merge a batch into the published summary, rewriting only the affected dates, and return those dates.

    Each batch's totals are stored under its ``batch_id``, which starts at 1. Affected dates are recomputed from
    these small aggregates, never from earlier listings. Replaying a batch overwrites its totals, so nothing is
    double-counted. A full rebuild of the summary resets the totals, which are stored as batch 0.
    """
    summary_run_id = store.run_of(marts.SUMMARY)
    if summary_run_id and summary_run_id != store.run_of(BATCH_TOTALS):
        baseline_totals = marts.aggregate_summary_totals(store.read(marts.ENRICHED))
        store.replace(
            BATCH_TOTALS,
            baseline_totals.withColumn("batch_id", F.lit(0).cast("bigint")),
            summary_run_id,
        )

    store.put_partition(
        BATCH_TOTALS, batch_id, marts.aggregate_summary_totals(build_fact_rows(staged))
    )
    all_totals = store.read(BATCH_TOTALS)
    affected_dates = (
        all_totals.filter(F.col("batch_id") == batch_id).select("full_date").distinct()
    )
    summary = marts.finalize_summary(
        marts.combine_totals(all_totals.join(affected_dates, "full_date", "left_semi"))
    )
    if summary_run_id:
        store.publish_changes(
            store.write_draft(marts.SUMMARY, summary), key=["full_date"]
        )
    else:
        store.replace(marts.SUMMARY, summary, store.run_of(BATCH_TOTALS))
    return affected_dates


def get_max_key(df: DataFrame, key_col: str) -> int:
    """Return the maximum value of ``key_col``, or 0 if there is none."""
    return df.agg(F.max(key_col)).first()[0] or 0


def _get_upsert_key(dimension: Dimension) -> list[str]:
    """Return the columns to upsert on. Only listings are updated; the other dimensions are append-only."""
    return [dimension.key] if dimension is LISTING else []


def _draft_dimension_changes(
    dimension: Dimension, staged: DataFrame, store: TableStore
) -> Draft | None:
    """Write a draft of the dimension's inserts and updates, or return ``None`` if there are none."""
    existing = store.read(dimension.table)
    incoming = dimension.entries(staged)
    existing_by_key = existing.select(
        *dimension.natural_key, F.struct("*").alias("stored")
    )
    needs_upsert = F.isnull("stored")
    if dimension is LISTING:
        needs_upsert |= F.expr(
            "loaded_at > stored.loaded_at OR (stored.loaded_at IS NULL AND loaded_at IS NOT NULL)"
        )
    joined = null_safe_join(incoming, existing_by_key, dimension.natural_key, "left")
    changes = materialize(
        joined.filter(needs_upsert).select(
            f"stored.{dimension.key}", *incoming.columns
        ),
        "changes",
    )
    if changes.isEmpty():
        return None
    is_new = F.isnull(dimension.key)
    inserts = dimension.with_keys(
        changes.filter(is_new).drop(dimension.key), get_max_key(existing, dimension.key)
    )
    return store.write_draft(
        dimension.table, changes.filter(~is_new).unionByName(inserts)
    )
