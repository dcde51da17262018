"""Entry points of the warehouse build.

Each job reads the input tables in ``data_dir``, publishes its tables to ``store`` and returns the
stored result. Without a store it uses a temporary one, which makes it a dry run. Where a job
takes ``page_files`` or ``extract_files``, it reads that directory instead of its input table.
With ``from_store`` it skips the input tables and reads the layer stored by the upstream stage.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from rentloom.operators.numbering import with_sequential_id
from rentloom.operators.scratch import unique_suffix
from rentloom.plans import (
    catch_up,
    history,
    layers,
    load,
    marts,
    publication,
    refresh,
    retraction,
    warehouse,
)
from rentloom.plans.facts import build_fact_rows
from rentloom.plans.ingest import ingest_pages
from rentloom.plans.staging import STAGED_LISTINGS, read_staged
from rentloom.sources.database import Database, embedded_database
from rentloom.sources.handoff import read_extract_files
from rentloom.sources.inputs import read_non_empty_input, read_input
from rentloom.sources.pages import read_page_files
from rentloom.sources.store import TableStore

# A fixed default keeps reruns comparable; scheduled runs pass their own load time.
DEFAULT_LOAD_TIME = datetime(2025, 4, 7, 6)
# Loads before this date form the initial version of an incrementally maintained table.
DEFAULT_CUTOFF = date(2025, 1, 1)
DELIVERY_INTERVAL = timedelta(weeks=1)
# Loads in this period are retracted unless the caller specifies another one.
DEFAULT_RETRACTION_PERIOD = (datetime(2024, 12, 30, 12), datetime(2025, 1, 21))


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    run_id: str | None = None,
    page_files: str | None = None,
) -> DataFrame:
    """Rebuild all nine tables from the landed pages and return the rent summary.

    Pass the ``run_id`` of an interrupted run to resume it.
    """
    store = store or TableStore.scratch(spark)
    crawls = read_non_empty_input(spark, data_dir, "crawl_runs")
    refresh.run_refresh(_read_pages(spark, data_dir, page_files), crawls, store, run_id)
    return marts.in_report_order(store.read(marts.SUMMARY))


def full_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    stop_after: str = "dimensions",
) -> DataFrame:
    """Test recovery: interrupt a full refresh, resume it, revalidate the keys and return per-table row counts."""
    store = store or TableStore.scratch(spark)
    run_id = unique_suffix()
    pages = _read_pages(spark, data_dir)
    crawls = read_non_empty_input(spark, data_dir, "crawl_runs")
    refresh.run_refresh(pages, crawls, store, run_id, stop_after)
    refresh.run_refresh(pages, crawls, store, run_id)
    warehouse.validate_star(warehouse.read_star(store))
    return refresh.count_table_rows(store)


def ingest_listing_pages(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    page_files: str | None = None,
) -> DataFrame:
    """Flatten landed pages into Parquet extracts, keeping each listing's first occurrence per crawl."""
    return ingest_pages(
        _read_pages(spark, data_dir, page_files), store or TableStore.scratch(spark)
    ).listings


def load_raw_listings(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    extract_files: str | None = None,
) -> DataFrame:
    """Overwrite the raw table with the extract files that pass key and type validation."""
    return load.load_files(
        _read_extracts(spark, data_dir, extract_files),
        store or TableStore.scratch(spark),
        loaded_at,
    )


def append_raw_listings(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    extract_files: str | None = None,
) -> DataFrame:
    """Append each extract file to the raw table atomically and return a per-file report."""
    return load.append_files(
        _read_extracts(spark, data_dir, extract_files),
        store or TableStore.scratch(spark),
        loaded_at,
    )


def append_and_republish(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Append the extract files in two batches a week apart, propagating each to the published marts.

    After each batch, staging, the warehouse and the marts are each rebuilt from their stored upstream layer.
    """
    store = store or TableStore.scratch(spark)
    extracts = _read_extracts(spark, data_dir, None)
    files = with_sequential_id(
        extracts.select("extract_id").distinct(), "file_no", order=["extract_id"]
    )
    middle_file = files.filter(f"file_no = {(files.count() + 1) // 2}").first()
    is_first_batch = extracts["extract_id"] <= (
        middle_file.extract_id if middle_file else 0
    )
    for batch_filter, load_time in (
        (is_first_batch, loaded_at),
        (~is_first_batch, loaded_at + DELIVERY_INTERVAL),
    ):
        load.append_files(extracts.filter(batch_filter), store, load_time)
        summary = layers.build_from_raw(store)
    return summary


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    start: datetime = DEFAULT_RETRACTION_PERIOD[0],
    end: datetime = DEFAULT_RETRACTION_PERIOD[1],
    from_store: bool = False,
) -> DataFrame:
    """Retract the loads in ``[start, end)`` from all nine tables and return the outcome for each listing."""
    store = store or TableStore.scratch(spark)
    if not from_store:
        load.replace_raw(read_input(spark, data_dir, "raw_listings"), store)
        layers.build_from_raw(store)
    listings_before = store.read(warehouse.LISTING.table)
    retraction.withdraw_loads(store, start, end)
    return retraction.classify_listing_outcomes(listings_before, store, start, end)


def publish_warehouse_to_database(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    database: Database | None = None,
    loaded_at: datetime = DEFAULT_LOAD_TIME,
    from_store: bool = False,
) -> DataFrame:
    """Publish the appended raw table and its star schema to a database that enforces their keys, and read them back.

    Uses ``database`` if given, then the one configured in the environment, then an embedded one for local runs.
    """
    store = store or TableStore.scratch(spark)
    with _open_database(spark, database) as target:
        if not from_store:
            append_raw_listings(spark, data_dir, store, loaded_at)
            layers.build_staging(store)
            layers.build_warehouse(store)
        return publication.publish_to_database(store, target)


def export_raw_to_database(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    table: str = "rental_listings",
    loaded_at: datetime = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Export the validated raw rows to a relational database and return per-file totals of the exported rows.

    Uses ``database`` if given, then the one configured in the environment, then an embedded one for local runs.
    """
    with _open_database(spark, database) as target:
        return load.export_raw(
            load_raw_listings(spark, data_dir, loaded_at=loaded_at), target, table
        )


def stg_rental_listings(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Overwrite the staging table with the cleaned raw listings."""
    store = store or TableStore.scratch(spark)
    return (
        layers.build_staging(store)
        if from_store
        else store.replace(STAGED_LISTINGS, read_staged(spark, data_dir))
    )


def dim_listing(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rebuild the listing dimension from each listing's most recent load."""
    return _rebuild_dimension(warehouse.LISTING, spark, data_dir, store)


def dim_location(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rebuild the location dimension from the distinct addresses and coordinates."""
    return _rebuild_dimension(warehouse.LOCATION, spark, data_dir, store)


def dim_property(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rebuild the property dimension, which maps each type to its group."""
    return _rebuild_dimension(warehouse.PROPERTY, spark, data_dir, store)


def dim_date(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Rebuild the date dimension from the load dates."""
    return _rebuild_dimension(warehouse.DATE, spark, data_dir, store)


def fact_rental_listing_snapshot(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Rebuild the star schema and return its fact table."""
    return _rebuild_star(
        spark, data_dir, store or TableStore.scratch(spark), from_store
    )[warehouse.FACT]


def rebuild_warehouse(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Rebuild, validate and publish the star schema, and profile the keys of its five tables."""
    return warehouse.profile_keys(
        _rebuild_star(spark, data_dir, store or TableStore.scratch(spark), from_store)
    )


def rental_listing_enriched(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Rebuild the star schema and publish the fact table joined to its four dimensions."""
    store = store or TableStore.scratch(spark)
    if not from_store:
        _rebuild_star(spark, data_dir, store)
    return marts.publish_enriched(store)


def rent_summary_by_property_location(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    from_store: bool = False,
) -> DataFrame:
    """Rebuild the star schema and both marts, and return rent statistics by date, postal area and property group."""
    store = store or TableStore.scratch(spark)
    if not from_store:
        _rebuild_star(spark, data_dir, store)
    return layers.build_marts(store)


def rent_summary_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rent summary directly from the raw table in one aggregation, without writing any tables."""
    return marts.summarize_rents(build_fact_rows(read_staged(spark, data_dir)))


def dim_listing_upsert(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Upsert the loads since ``cutoff`` into the listing dimension in monthly batches, preserving surrogate keys."""
    return catch_up.listings(
        read_staged(spark, data_dir), cutoff, store or TableStore.scratch(spark)
    )


def dim_location_upsert(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Insert new locations since ``cutoff`` into the dimension in monthly batches, preserving surrogate keys."""
    return catch_up.catch_up_locations(
        read_staged(spark, data_dir), cutoff, store or TableStore.scratch(spark)
    )


def warehouse_incremental_load(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Incrementally update the star schema with the loads since ``cutoff`` and profile its keys."""
    star = catch_up.catch_up_star(
        read_staged(spark, data_dir), cutoff, store or TableStore.scratch(spark)
    )
    return warehouse.profile_keys(star)


def summary_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Update the stored rent summary with new and late-arriving loads, rewriting only the affected dates."""
    return catch_up.catch_up_summary(
        read_staged(spark, data_dir), cutoff, store or TableStore.scratch(spark)
    )


def listing_version_history(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish each listing's versions with their validity periods."""
    versions = history.build_listing_versions(read_staged(spark, data_dir))
    return (store or TableStore.scratch(spark)).replace(
        history.VERSION_HISTORY, versions
    )


def _read_pages(
    spark: SparkSession, data_dir: str, files: str | None = None
) -> DataFrame:
    return (
        read_page_files(spark, files)
        if files
        else read_non_empty_input(spark, data_dir, "listing_pages")
    )


def _read_extracts(spark: SparkSession, data_dir: str, files: str | None) -> DataFrame:
    return (
        read_extract_files(spark, files)
        if files
        else read_non_empty_input(spark, data_dir, "listing_extracts")
    )


def _open_database(
    spark: SparkSession, database: Database | None
) -> AbstractContextManager[Database]:
    database = database or Database.from_environment()
    return nullcontext(database) if database else embedded_database(spark)


def _rebuild_star(
    spark: SparkSession, data_dir: str, store: TableStore, from_store: bool = False
) -> warehouse.StarSchema:
    return (
        layers.build_warehouse(store)
        if from_store
        else warehouse.rebuild_star(read_staged(spark, data_dir), store)
    )


def _rebuild_dimension(
    dimension: warehouse.Dimension,
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None,
) -> DataFrame:
    return warehouse.rebuild_dimension(
        dimension, read_staged(spark, data_dir), store or TableStore.scratch(spark)
    )
