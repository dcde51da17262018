"""Transforms for the nested listing feed, which has neighbourhood and amenity fields missing from the flat loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.properties import UNKNOWN_TYPE
from rentloom.functions.ranges import (
    bedroom_class,
    rent_range,
    clean_room_range,
    unpack_pair,
)
from rentloom.functions.text import (
    normalize_category,
    normalize_postal_code,
    postal_fsa,
)
from rentloom.operators.quantiles import exact_median
from rentloom.operators.selection import first_per_key

VALID_YEAR_RANGE = (1800, 2030)
# Maps each amenity to the SQL predicate that detects it in a flattened message.
AMENITIES = {
    "cats": "allows_cats",
    "dogs": "allows_dogs",
    "parking": "has_parking",
    "new_building": "coalesce(year_built >= 2010, false)",
    "renovated": "year_renovated IS NOT NULL",
}
FLAT_COLUMNS = (
    *(
        "message_id",
        "listing_id",
        "modified_date",
        "rent",
        "bedrooms",
        "postal_fsa",
        "neighbourhood",
    ),
    *("allows_cats", "allows_dogs", "has_parking", "year_built", "year_renovated"),
)


def with_listing_details(feed: DataFrame) -> DataFrame:
    """Add rent, bedroom, location and amenity columns, cleaned with the staging rules. Supports streaming input."""
    rent = rent_range(*unpack_pair("rent_range")).midpoint

    def allows_pets(*pet_types: str) -> Column:
        return F.exists(
            "pet_options", lambda option: normalize_category(option).isin(*pet_types)
        ).eqNullSafe(True)

    def clean_year(field: str) -> Column:
        value = F.col("building")[field]
        return F.when(value.between(*VALID_YEAR_RANGE), value)

    return feed.withColumns(
        {
            "rent": F.when(rent > 0, rent),
            "bedrooms": bedroom_class(
                clean_room_range(*unpack_pair("beds_range")).midpoint
            ),
            "postal_fsa": postal_fsa(normalize_postal_code("address.postal_code")),
            "neighbourhood": F.col("address.neighbourhood.path"),
            "allows_cats": allows_pets("cats"),
            "allows_dogs": allows_pets("dogs", "small_dogs"),
            "has_parking": F.expr(
                "coalesce(array_size(parking.parking_types) > 0, false)"
            ),
            "year_built": clean_year("year_built"),
            "year_renovated": clean_year("year_renovated"),
        }
    )


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the most recently modified message for each listing, breaking ties by highest ``message_id``."""
    newest_first = [F.desc_nulls_last("modified_date"), F.desc("message_id")]
    return first_per_key(
        feed.filter("listing_id IS NOT NULL"), ["listing_id"], newest_first
    )


def flatten_messages(feed: DataFrame) -> DataFrame:
    """Flatten each message with a non-null ``listing_id`` to one row, flagging each listing's latest with ``is_latest``."""
    flattened = (
        with_listing_details(feed.filter("listing_id IS NOT NULL"))
        .select(*FLAT_COLUMNS)
        .distinct()
    )
    # Join on message_id rather than listing_id to avoid skew from frequently updated listings.
    latest = get_latest_messages(feed).select(
        "message_id", F.lit(True).alias("is_latest")
    )
    return flattened.join(latest, "message_id", "left").fillna({"is_latest": False})


def summarize_parking_offers(feed: DataFrame) -> DataFrame:
    """Aggregate offer counts and monthly rates per postal area and parking type, using each listing's latest message."""
    offers = (
        get_latest_messages(
            with_listing_details(feed).selectExpr(
                *FLAT_COLUMNS, "parking.parking_types"
            )
        )
        .select("listing_id", "postal_fsa", F.explode("parking_types").alias("offer"))
        .filter("offer IS NOT NULL")
    )
    parking_type = F.coalesce(
        normalize_category("offer.parking_type"), F.lit(UNKNOWN_TYPE)
    )
    paid_rate = F.expr("if(offer.monthly_rate > 0, offer.monthly_rate, NULL)")
    return offers.groupBy("postal_fsa", parking_type.alias("parking_type")).agg(
        F.count("*").alias("offer_count"),
        F.count_distinct("listing_id").alias("listing_count"),
        F.count_if(F.col("offer.monthly_rate") == 0).alias("free_count"),
        F.count(paid_rate).alias("paid_count"),
        F.avg(paid_rate).alias("avg_paid_rate"),
        F.max(paid_rate).alias("max_paid_rate"),
    )


def compute_amenity_premiums(feed: DataFrame) -> DataFrame:
    """Compute the ratio of mean rent with and without each amenity per bedroom count, stratified by postal area."""
    listings = get_latest_messages(with_listing_details(feed)).dropna(
        subset=["rent", "postal_fsa", "bedrooms"]
    )
    amenity_flags = [
        F.expr(condition).alias(name) for name, condition in AMENITIES.items()
    ]
    area_stats = (
        listings.unpivot(
            ["postal_fsa", "bedrooms", "rent"], amenity_flags, "amenity", "has_it"
        )
        .groupBy("amenity", "bedrooms", "postal_fsa")
        .agg(
            F.count_if("has_it").alias("with_it"),
            F.expr("count_if(NOT has_it)").alias("without_it"),
            F.expr(
                "avg(rent) FILTER (WHERE has_it) / avg(rent) FILTER (WHERE NOT has_it)"
            ).alias("ratio"),
        )
    )
    return (
        area_stats.filter("with_it > 0 AND without_it > 0")
        .groupBy("amenity", "bedrooms")
        .agg(
            F.count("*").alias("area_count"),
            F.sum("with_it").alias("with_count"),
            F.sum("without_it").alias("without_count"),
            F.expr("sum(with_it * ratio) / sum(with_it)").alias("rent_ratio"),
        )
    )


def rank_neighbourhoods(feed: DataFrame, min_listings: int = 3) -> DataFrame:
    """Rank neighbourhoods by descending median rent within each city and bedroom count."""
    listings = get_latest_messages(with_listing_details(feed)).dropna(
        subset=["rent", "bedrooms", "neighbourhood"]
    )
    medians = exact_median(
        listings, ["neighbourhood", "bedrooms"], "rent", "median_rent", "listing_count"
    )
    # After aggregation, each window partition has only one row per neighbourhood, so it stays small.
    city_window = Window.partitionBy("city_slug", "bedrooms")
    return (
        medians.filter(f"listing_count >= {min_listings}")
        .select(F.substring_index("neighbourhood", "/", 1).alias("city_slug"), "*")
        .withColumn(
            "rent_rank", F.rank().over(city_window.orderBy(F.desc("median_rent")))
        )
        .withColumn("ranked_count", F.count("*").over(city_window))
    )
