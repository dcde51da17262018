"""Backfill of incremental tables from stored history: an initial load up to a cutoff, then the remaining batches.

The last batch is always replayed to simulate a scheduler retry, so the merges must be idempotent.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.plans import incremental, marts
from rentloom.plans.dimensions import LISTING_COLUMNS
from rentloom.plans.warehouse import LISTING, LOCATION, StarSchema, read_star
from rentloom.sources.store import TableStore


def listings(staged: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Merge monthly batches into the listing dimension and return it with each row's ``merge_result`` since ``cutoff``."""
    initial_batch, *monthly_batches = _split_into_monthly_batches(staged, cutoff)
    baseline = current = incremental.merge_dimension(LISTING, initial_batch, store)
    for batch in monthly_batches:
        current = incremental.merge_dimension(LISTING, batch, store)
    attributes = F.struct(*LISTING_COLUMNS)
    merge_result = (
        F.when(F.isnull("before"), "inserted")
        .when(attributes.eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    joined = current.join(
        baseline.select(LISTING.key, attributes.alias("before")), LISTING.key, "left"
    )
    return joined.select(*current.columns, merge_result.alias("merge_result"))


def catch_up_locations(staged: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Merge monthly batches into the location dimension and return it, flagging rows added since ``cutoff`` as ``is_new``."""
    initial_batch, *monthly_batches = _split_into_monthly_batches(staged, cutoff)
    initial_max_key = incremental.get_max_key(
        incremental.merge_dimension(LOCATION, initial_batch, store), LOCATION.key
    )
    for batch in monthly_batches:
        incremental.merge_dimension(LOCATION, batch, store)
    return store.read(LOCATION.table).withColumn(
        "is_new", F.col(LOCATION.key) > initial_max_key
    )


def catch_up_star(staged: DataFrame, cutoff: date, store: TableStore) -> StarSchema:
    """Build the star schema as of ``cutoff``, or start from the stored one, and merge in all missing loads."""
    before_cutoff, since_cutoff = _split_at_cutoff(staged, cutoff)
    for batch in (before_cutoff, since_cutoff, since_cutoff):
        incremental.merge_star(batch, store)
    return read_star(store)


def catch_up_summary(staged: DataFrame, cutoff: date, store: TableStore) -> DataFrame:
    """Build the summary from the morning loads before ``cutoff``, then merge in all remaining rows.

    The second batch contains newer loads and reloads of published dates. ``refreshed`` flags its dates.
    """
    is_initial = F.expr(
        f"coalesce(loaded_at < {_midnight_literal(cutoff)} AND hour(loaded_at) < 12, false)"
    )
    initial_batch = staged.filter(is_initial)
    update_batch = staged.filter(~is_initial)
    for batch_id, batch in ((1, initial_batch), (2, update_batch), (2, update_batch)):
        affected_dates = incremental.merge_summary(batch, batch_id, store)
    refreshed_dates = affected_dates.withColumn("refreshed", F.lit(True))
    return (
        store.read(marts.SUMMARY)
        .join(refreshed_dates, "full_date", "left")
        .fillna({"refreshed": False})
    )


def _split_at_cutoff(staged: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    cutoff_ts = _midnight_literal(cutoff)
    return staged.filter(
        f"loaded_at IS NULL OR loaded_at < {cutoff_ts}"
    ), staged.filter(f"loaded_at >= {cutoff_ts}")


def _split_into_monthly_batches(staged: DataFrame, cutoff: date) -> list[DataFrame]:
    """Return one batch for all rows before ``cutoff``, then one per later month. Time filters are pushed down to the scan."""
    before_cutoff, since_cutoff = _split_at_cutoff(staged, cutoff)
    months = sorted(
        month
        for (month,) in since_cutoff.select(month_start("loaded_at"))
        .distinct()
        .collect()
    )
    batches = [
        since_cutoff.filter(
            f"loaded_at >= {_midnight_literal(month)} AND loaded_at < {_midnight_literal(month)} + INTERVAL 1 MONTH"
        )
        for month in months
    ]
    return [before_cutoff, *batches, *batches[-1:]]


def _midnight_literal(day: date) -> str:
    return f"TIMESTAMP_NTZ '{day.isoformat()}'"
