"""Base datasets for all market analyses: daily, monthly and latest listing observations.

The daily grain is at most one row per listing and date. Window partitions by listing, here and downstream,
are therefore bounded by the number of dates, regardless of duplicates in the raw table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.functions.geo import clean_coordinates
from rentloom.functions.ranges import bedroom_class
from rentloom.operators.selection import first_per_key
from rentloom.plans.dimensions import latest_listing_rows
from rentloom.plans.facts import build_fact_rows
from rentloom.sources.store import Table

DAILY_LISTINGS = Table("mart", "daily_listings", partition_by="full_date")
LATEST_LISTINGS = Table("mart", "latest_listings")

_ADDRESS_COLUMNS = ("street", "postal_code", "postal_fsa")
_UNIT_COLUMNS = (
    "longitude",
    "latitude",
    "property_group",
    "bedrooms",
    "beds_avg",
    "bath_avg",
    "size_avg",
)
_OFFER_COLUMNS = (
    "rent",
    "rent_min",
    "rent_max",
    "images_count",
    "highlight_status",
    "verified",
)
_STATE_COLUMNS = (
    "listing_name",
    *_ADDRESS_COLUMNS,
    "city_id",
    *_UNIT_COLUMNS,
    *_OFFER_COLUMNS,
)
DAILY_COLUMNS = ("listing_id", "full_date", *_STATE_COLUMNS)
LATEST_COLUMNS = (
    "listing_id",
    "first_seen",
    "last_seen",
    "dates_seen",
    "first_rent",
    "is_active",
    *_STATE_COLUMNS,
)


def get_daily_observations(staged: DataFrame) -> DataFrame:
    """Return the latest fact row per listing and load date, keeping it only if its rent is positive.

    Replays and reloads are deduplicated before the shuffle, so a heavily duplicated listing does not cause skew.
    """
    deduplicated = first_per_key(
        build_fact_rows(staged), ["listing_id", "full_date"], [F.desc("loaded_at")]
    )
    priced = deduplicated.withColumnRenamed("rent_representative", "rent").filter(
        "rent > 0"
    )
    enriched = priced.withColumns(
        {"bedrooms": bedroom_class(F.col("beds_avg")), **clean_coordinates()}
    )
    return enriched.select(
        "listing_id", "full_date", *_ADDRESS_COLUMNS, *_UNIT_COLUMNS, *_OFFER_COLUMNS
    )


def get_monthly_observations(daily: DataFrame) -> DataFrame:
    """Return the latest daily row per listing and month, so that long-running listings are not overweighted."""
    with_month = daily.withColumn("month_start", month_start("full_date"))
    return first_per_key(
        with_month, ["listing_id", "month_start"], [F.desc("full_date")]
    )


def get_latest_observations(daily: DataFrame) -> DataFrame:
    """Return each listing's latest daily row, with its first and last seen dates, observation count and first rent."""
    listing_window = Window.partitionBy("listing_id").orderBy("full_date")
    unbounded_window = listing_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_aggs = {
        "first_seen": F.min("full_date"),
        "last_seen": F.max("full_date"),
        "dates_seen": F.count("*"),
        "first_rent": F.first("rent"),
    }
    with_history = daily.withColumns(
        {name: agg.over(unbounded_window) for name, agg in history_aggs.items()}
    )
    return with_history.filter("full_date = last_seen").drop("full_date")


def with_active_flag(latest: DataFrame) -> DataFrame:
    """Add ``is_active``: whether the listing was seen on the latest load date. ``latest`` is scanned twice."""
    return latest.withColumn(
        "is_active", F.col("last_seen") == latest.agg(F.max("last_seen")).scalar()
    )


def with_city(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the ``city_id`` of each row's postal area, or null if the area is unknown."""
    return df.join(areas.select("postal_fsa", "city_id"), "postal_fsa", "left")


def with_listing_name(df: DataFrame, staged: DataFrame) -> DataFrame:
    """Add each listing's most recent name, consistent with the listing dimension."""
    return df.join(
        latest_listing_rows(staged).select("listing_id", "listing_name"), "listing_id"
    )
