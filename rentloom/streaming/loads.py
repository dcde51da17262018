"""Streaming tables built from landed pages and raw loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.scratch import cached
from rentloom.plans import marts
from rentloom.plans.facts import build_fact_rows
from rentloom.plans.ingest import flatten_pages
from rentloom.plans.staging import stage_listings
from rentloom.sources.keyed_table import KeyedTable
from rentloom.sources.store import Table, TableStore
from rentloom.streaming.live import LiveTable


class CrawledListings(LiveTable):
    """The first occurrence of each listing per crawl, even if pages arrive out of order.

    Bad pages and nodes without an ID go to ``quarantine``; the rest of the crawl is still ingested.
    """

    source = "listing_pages"
    table = Table("live", "crawled_listings")
    key = ("crawl_id", "listing_id")

    def __init__(self, store: TableStore) -> None:
        super().__init__(store)
        self.quarantine = KeyedTable(
            store,
            Table("audit", "unusable_page_rows"),
            ["crawl_id", "page_no", "edge_no"],
        )

    def changes(self, stream: DataFrame) -> DataFrame:
        flattened = flatten_pages(stream)
        position = F.struct("page_no", "edge_no")
        # Group rows without a listing ID by position, so only their duplicates are collapsed.
        fallback_key = F.when(F.isnull("listing_id"), position).alias("own_position")
        first_rows = flattened.groupBy(*self.key, fallback_key).agg(
            F.min_by(F.struct(*flattened.columns), position).alias("first")
        )
        return first_rows.select("first.*")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.rows.merge(
                batch.filter("listing_id IS NOT NULL").drop("is_bad"), batch_id
            )
            invalid_rows = batch.filter("listing_id IS NULL").withColumn(
                "reason", F.expr("if(is_bad, 'bad_page', 'no_id')")
            )
            self.quarantine.merge(invalid_rows.drop("is_bad"), batch_id)


class RentSummary(LiveTable):
    """The streaming rent summary mart, using the same transformations and aggregations as the batch build."""

    source = "raw_listings"
    table = Table("live", "rent_summary")
    key = marts.SUMMARY_KEY

    def changes(self, stream: DataFrame) -> DataFrame:
        return marts.summarize_rents(build_fact_rows(stage_listings(stream)))
