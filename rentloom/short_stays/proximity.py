"""Spatial joins between short stays and nearby long-term listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.operators.radius import with_totals_within_radius
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import first_per_key


def count_nearby_stays(
    latest_listings: DataFrame, stays: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Count the short stays near each listing in the month it was last seen, with the distance to the nearest."""
    coord_cols = ["longitude", "latitude"]
    listings = latest_listings.select(
        "listing_id", month_start("last_seen").alias("month_start"), "rent", *coord_cols
    ).dropna()
    stay_points = stays.selectExpr(
        "month_start",
        *coord_cols,
        "1L AS stay_count",
        "bigint(is_entire_home) AS entire_home_count",
    )
    sum_cols = ["stay_count", "entire_home_count"]
    listings = materialize(listings, "located-rents")
    nearby_totals = with_totals_within_radius(
        listings, stay_points.dropna(), ["month_start"], radius_m, sum_cols
    )
    return nearby_totals.selectExpr(
        "listing_id", "month_start", "rent", *sum_cols, "nearest AS nearest_m"
    )


def find_likely_conversions(
    latest_listings: DataFrame,
    stays: DataFrame,
    radius_m: int = 150,
    max_gap_days: int = 60,
) -> DataFrame:
    """Match each new entire-home stay to the nearest recently delisted listing in the same bedroom class, if any.

    Published stay coordinates are obfuscated by up to the default radius. The date range condition is rewritten
    as an equi-join: each stay is expanded to one row per load date in the ``max_gap_days`` before it appeared.
    """
    match_cols = ["bedrooms", "longitude", "latitude"]
    listings = materialize(
        latest_listings.select("listing_id", "last_seen", "rent", *match_cols).dropna(),
        "located-rents",
    )
    date_pairs = (
        listings.select("last_seen")
        .distinct()
        .selectExpr(
            "last_seen",
            f"explode(sequence(last_seen + 1, last_seen + {max_gap_days})) AS snapshot_date",
        )
    )
    new_stays = first_per_key(stays, ["stay_id"], ["month_start"]).filter(
        "is_entire_home"
    )
    query_points = (
        new_stays.select("stay_id", "snapshot_date", *match_cols)
        .dropna()
        .join(date_pairs, "snapshot_date")
    )
    nearby_totals = with_totals_within_radius(
        materialize(query_points, "new-stays"),
        listings.withColumn("candidate_count", F.lit(1)),
        keys=["bedrooms", "last_seen"],
        radius_m=radius_m,
        sums=["candidate_count"],
        tie_break=["listing_id", "rent"],
    )
    gap_days = F.datediff("snapshot_date", "last_seen").alias("gap_days")
    candidate = F.struct(
        "nearest.distance_m", gap_days, "nearest.listing_id", "nearest.rent"
    )
    return (
        nearby_totals.filter("candidate_count > 0")
        .groupBy("stay_id", "snapshot_date")
        .agg(
            F.min(candidate).alias("best"),
            F.sum("candidate_count").alias("candidate_count"),
        )
        .selectExpr(
            *(
                "stay_id",
                "snapshot_date",
                "best.listing_id",
                "best.distance_m",
                "best.gap_days",
            ),
            *("best.rent AS last_rent", "candidate_count"),
        )
    )
