"""Ingestion of landed response pages into the flattened hand-off table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.concurrency import run_together
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import first_per_key
from rentloom.plans.reporting import store_findings
from rentloom.sources.pages import explode_edges, flat_listing_columns, parse_pages
from rentloom.sources.store import Table, TableStore

HANDOFF = Table("landing", "listing_handoff")
BAD_PAGES = Table("audit", "bad_pages")


@dataclass(frozen=True)
class IngestionResult:
    """Persisted ingestion outputs: the flattened listings and the bad pages that invalidated their crawls."""

    listings: DataFrame
    bad_pages: DataFrame


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Flatten pages to one row per node, with its crawl and position, plus one ``is_bad`` row per bad page."""
    nodes = explode_edges(parse_pages(pages))
    return nodes.select(
        "crawl_id", "page_no", "edge_no", "is_bad", *flat_listing_columns()
    )


def deduplicate_crawl_listings(flattened: DataFrame) -> DataFrame:
    """Keep the first row per listing id in each crawl, and one row per bad page.

    Search results shift during pagination, so a listing can appear twice. All null ids are treated as
    one key. Pages that landed twice are also deduplicated here, so their bodies are never shuffled.
    """
    keyed = flattened.withColumn(
        "bad_page_no", F.when(F.col("is_bad"), F.col("page_no"))
    )
    return first_per_key(
        keyed, ["crawl_id", "listing_id", "bad_page_no"], ["page_no", "edge_no"]
    ).drop("bad_page_no")


def ingest_pages(pages: DataFrame, store: TableStore) -> IngestionResult:
    """Overwrite the hand-off table with the listings from every crawl that has no bad page.

    A crawl with a bad page is dropped entirely, because the listings on that page would otherwise appear
    delisted downstream. The JSON is parsed once for both outputs.
    """
    deduplicated = materialize(
        deduplicate_crawl_listings(flatten_pages(pages)), "page-rows"
    )
    bad_pages = deduplicated.filter("is_bad").select("crawl_id", "page_no")
    listings = deduplicated.join(
        bad_pages.select("crawl_id"), "crawl_id", "left_anti"
    ).drop("page_no", "edge_no", "is_bad")
    writes = [
        lambda: store.replace(HANDOFF, listings),
        lambda: store_findings(store, BAD_PAGES, bad_pages),
    ]
    return IngestionResult(*run_together(store.spark, writes))
