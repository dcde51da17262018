"""Approximate aggregations using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.sources.store import Table

LISTING_SKETCHES = Table("mart", "daily_listing_sketches")

# 2**14 registers take about 8 kB and give a standard error of 0.8%.
HLL_PRECISION = 14
SKETCHED_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
# A quantile's rank error is at most the group size divided by this value.
QUANTILE_ACCURACY = 1_000
# With this many counters, the error in an address's count is below 0.03% of the total row count.
MAX_TRACKED_ADDRESSES = 10_000


def build_daily_sketches(daily: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of listing ids per load date and city."""
    return daily.groupBy("full_date", "city_id").agg(
        F.count("*").alias("observation_count"),
        F.hll_sketch_agg("listing_id", HLL_PRECISION).alias("listings"),
    )


def estimate_distinct_listings_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct listings per city for every day, month, quarter and year by merging daily sketches."""
    truncated_dates = [
        F.trunc("full_date", grain).alias(grain)
        for grain in ("month", "quarter", "year")
    ]
    period_starts = [F.col("full_date").alias("day"), *truncated_dates]
    periods = sketches.unpivot(
        ["city_id", "observation_count", "listings"],
        period_starts,
        "grain",
        "period_start",
    )
    # The sketch ignores empty ids, but any period with rows has at least one listing.
    estimate = F.greatest(F.hll_sketch_estimate(F.hll_union_agg("listings")), F.lit(1))
    return periods.groupBy("grain", "period_start", "city_id").agg(
        F.sum("observation_count").alias("observation_count"),
        estimate.alias("approx_listings"),
    )


def estimate_rent_quantiles(daily: DataFrame) -> DataFrame:
    """Estimate rent quantiles over all history per city and property group. Each estimate is an observed rent."""
    quantiles = F.percentile_approx(
        "rent", list(SKETCHED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return daily.groupBy("city_id", "property_group").agg(
        F.count("*").alias("observation_count"),
        *(quantiles[i].alias(name) for i, name in enumerate(SKETCHED_QUANTILES)),
    )


def find_frequent_addresses(staged: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find addresses that account for at least ``min_share`` of rows, in one scan with a frequent-items sketch.

    The threshold is set 25% below ``min_share`` so that sketch error cannot cause false negatives.
    """
    threshold = 0.75 * min_share
    # A staged postal code has no spaces, so the first space separates it from the street.
    address = F.concat_ws(" ", "postal_code", "street").alias("address")
    addresses = staged.filter("street IS NOT NULL AND postal_code != ''").select(
        address
    )
    top_k = addresses.agg(
        F.expr(
            f"approx_top_k(address, {MAX_TRACKED_ADDRESSES}, {MAX_TRACKED_ADDRESSES}) AS frequent"
        ),
        F.count("*").alias("total_rows"),
    )
    return (
        top_k.select(F.inline("frequent").alias("address", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= threshold * F.col("total_rows"))
        .withColumn("parts", F.split("address", " ", 2))
        .selectExpr(
            "parts[1] AS street", "parts[0] AS postal_code", "approx_rows", "total_rows"
        )
    )
