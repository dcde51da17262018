"""Reconciliation of batch loads against the feed, an independent source for the same listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.market.feed import with_listing_details
from rentloom.market.listings import get_daily_observations


def reconcile_rents(staged: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each listing's loaded rent with its latest feed rent before that day, aggregated by load date.

    A stale load misses recent updates, which lowers its ``agreement_share``.

    This is an as-of join. Both sides are reduced to one row per listing and day and unioned, then the
    feed rent is forward-filled. This avoids joining every observation to every update.
    """
    observations = get_daily_observations(staged).select(
        "listing_id", "full_date", "rent"
    )
    feed_updates = (
        with_listing_details(feed)
        .dropna(subset=["listing_id", "modified_date", "rent"])
        .groupBy(
            "listing_id", F.date_add(F.to_date("modified_date"), 1).alias("full_date")
        )
        .agg(
            F.max_by("rent", F.struct("modified_date", "message_id")).alias("feed_rent")
        )
    )
    as_of_window = Window.partitionBy("listing_id").orderBy("full_date")
    return (
        observations.unionByName(feed_updates, allowMissingColumns=True)
        .withColumn(
            "feed_rent", F.last("feed_rent", ignorenulls=True).over(as_of_window)
        )
        .filter("rent IS NOT NULL")
        .groupBy("full_date")
        .agg(
            F.count("*").alias("listing_count"),
            F.count("feed_rent").alias("compared_count"),
            F.expr("count_if(rent > feed_rent)").alias("above_feed_count"),
            F.expr("count_if(rent < feed_rent)").alias("below_feed_count"),
            F.expr("avg(int(rent = feed_rent))").alias("agreement_share"),
        )
    )
