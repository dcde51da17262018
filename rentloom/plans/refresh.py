"""Full refresh of all nine tables from landed pages, restartable at any point."""

from __future__ import annotations

import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.rules import first_rejection_reason
from rentloom.operators.joins import null_safe_join, union_all
from rentloom.operators.scratch import unique_suffix
from rentloom.plans import layers, load, marts, warehouse
from rentloom.plans.ingest import IngestionResult, ingest_pages
from rentloom.plans.reporting import store_findings
from rentloom.plans.staging import STAGED_LISTINGS
from rentloom.sources.store import LAYERS, Table, TableStore

log = logging.getLogger(__name__)

REFUSED_CRAWLS = Table("audit", "refused_crawls")
REFRESHED_TABLES = (
    load.RAW_LISTINGS,
    STAGED_LISTINGS,
    *warehouse.STAR_TABLES,
    marts.ENRICHED,
    marts.SUMMARY,
)
STAGES = ("raw", "staging", "dimensions", "fact", "warehouse", "enriched", "summary")


def run_refresh(
    pages: DataFrame,
    crawls: DataFrame,
    store: TableStore,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> None:
    """Rebuild every layer from the pages, optionally stopping after one of ``STAGES``.

    Each table is published with the run id. When restarted with the same ``run_id`` and input, the
    job skips the completed layers and rebuilds the rest. A new id rebuilds everything.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"stop_after must be one of {STAGES}, not {stop_after!r}.")
    run_id = run_id or unique_suffix()
    for stage in _run_stages(pages, crawls, store, run_id):
        log.info("Refresh %s: stage %s is done", run_id, stage)
        if stop_after and STAGES.index(stage) >= STAGES.index(stop_after):
            break


def load_crawls(
    ingestion: IngestionResult,
    crawls: DataFrame,
    store: TableStore,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the raw table with one load per valid crawl, and record each rejected crawl with a reason.

    ``loaded_at`` is the crawl's start time, so a later run cannot make old listings appear new.
    """
    typed = load.type_listings(ingestion.listings, "crawl_id")
    load_times = crawls.selectExpr("crawl_id", "started_at AS loaded_at")
    crawl_statuses = load.load_verdicts(typed, "crawl_id").join(
        load_times, "crawl_id", "left"
    )
    status = F.coalesce(
        first_rejection_reason({"unknown_crawl": "loaded_at IS NULL"}), "status"
    )
    bad_page_crawls = ingestion.bad_pages.selectExpr(
        "crawl_id", "'bad_page' AS status"
    ).distinct()
    rejected = load.refusals(
        crawl_statuses.select("crawl_id", status.alias("status"))
    ).union(bad_page_crawls)
    accepted = load_times.join(
        store_findings(store, REFUSED_CRAWLS, rejected), "crawl_id", "left_anti"
    )
    return load.replace_raw(
        null_safe_join(typed, accepted, ["crawl_id"]).drop("crawl_id", "has_bad_value"),
        store,
        run_id,
    )


def count_table_rows(store: TableStore) -> DataFrame:
    """Return the row count of each of the nine published tables."""
    return union_all(
        store.read(table).select(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.count("*").alias("row_count"),
        )
        for table in REFRESHED_TABLES
    )


def _run_stages(
    pages: DataFrame, crawls: DataFrame, store: TableStore, run_id: str
) -> Iterator[str]:
    """Run the stages still pending for ``run_id``, yielding each stage's name once its output is stored."""
    store.create_layers(*LAYERS)
    if store.run_of(load.RAW_LISTINGS) != run_id:
        load_crawls(ingest_pages(pages, store), crawls, store, run_id)
    yield "raw"

    if store.run_of(STAGED_LISTINGS) != run_id:
        layers.build_staging(store, run_id)
    yield "staging"

    if warehouse.get_star_run_id(store) != run_id:
        builder = warehouse.StarBuilder(store.read(STAGED_LISTINGS), store)
        drafts = builder.draft_dimensions()
        yield "dimensions"
        drafts.append(builder.draft_fact(drafts))
        yield "fact"
        warehouse.publish_star(drafts, store, run_id)
    yield "warehouse"

    if store.run_of(marts.ENRICHED) != run_id:
        marts.publish_enriched(store, run_id)
    yield "enriched"

    if store.run_of(marts.SUMMARY) != run_id:
        marts.publish_summary(store, run_id)
    yield "summary"
