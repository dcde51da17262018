"""Entry points for the streaming jobs.

Each job backfills its table from the history in ``data_dir`` and returns the table. The history is replayed in
several batches, with a stream restart before the last one. A scratch store is used if ``store`` is not given.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rentloom.market.data import MarketData
from rentloom.market.jobs import rent_percentiles
from rentloom.models.jobs import RENT_TRAINING_CUTOFF
from rentloom.models.stored import train_and_publish_rent_model
from rentloom.sources.store import Table, TableStore
from rentloom.streaming.alerts import BargainAlerts, RentDropAlerts
from rentloom.streaming.listings import ActivityPeriods, CurrentListings, WeeklyRents
from rentloom.streaming.loads import CrawledListings, RentSummary
from rentloom.streaming.replay import backfill
from rentloom.streaming.scores import FairRentScores

RENT_BENCHMARKS = Table("mart", "rent_percentiles")


def stream_page_ingest(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Ingest pages as they land, keeping the first occurrence of each listing per crawl."""
    return backfill(CrawledListings(store or TableStore.scratch(spark)), data_dir)


def stream_rent_summary(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Incrementally update the rent summary from a stream of raw loads."""
    return backfill(RentSummary(store or TableStore.scratch(spark)), data_dir)


def stream_listing_upsert(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Upsert the latest row per listing, handling late, out-of-order and duplicate messages."""
    return backfill(CurrentListings(store or TableStore.scratch(spark)), data_dir)


def stream_sliding_rents(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Aggregate posting activity and asking rent per postal area over seven-day windows that slide daily."""
    return backfill(WeeklyRents(store or TableStore.scratch(spark)), data_dir)


def stream_listing_activity(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Sessionize each listing's edits into activity periods and flag those inactive for over thirty days."""
    return backfill(ActivityPeriods(store or TableStore.scratch(spark)), data_dir)


def stream_rent_drop_alerts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Maintain a table of alerts for rent drops of at least 5%."""
    return backfill(RentDropAlerts(store or TableStore.scratch(spark)), data_dir)


def stream_bargain_alerts(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Alert on incoming listings priced at least 20% below the previous month's local benchmark."""
    store = store or TableStore.scratch(spark)
    return backfill(
        BargainAlerts(
            store, store.replace(RENT_BENCHMARKS, rent_percentiles(spark, data_dir))
        ),
        data_dir,
    )


def stream_fair_rent_scores(
    spark: SparkSession,
    data_dir: str,
    store: TableStore | None = None,
    cutoff: date = RENT_TRAINING_CUTOFF,
    stored_model: bool = False,
) -> DataFrame:
    """Train and publish a fair rent model on listings first seen before ``cutoff``, then score incoming messages.

    If ``stored_model`` is set, use the model already in the store instead of reading listings and training one.
    """
    store = store or TableStore.scratch(spark)
    if not stored_model:
        data = MarketData(spark, data_dir)
        train_and_publish_rent_model(
            data.latest.filter(data.latest["first_seen"] < cutoff), data.areas, store
        )
    return backfill(FairRentScores(store), data_dir)
