"""Area rent benchmarks and outlier detection. All medians are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.ranges import is_luxury
from rentloom.functions.text import distinct_terms
from rentloom.operators.joins import null_safe_join
from rentloom.operators.quantiles import exact_median, exact_percentiles
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import top_n_per_key

BENCHMARK_PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
MIN_PEERS = 3
# Scale factor and conventional outlier threshold for the Iglewicz-Hoaglin modified z-score.
MAD_SCALE = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5


def compute_area_percentiles(monthly: DataFrame) -> DataFrame:
    """Compute rent percentiles per month, postal area and bedroom count."""
    keys = ["month_start", "postal_fsa", "bedrooms"]
    return exact_percentiles(
        monthly, keys, "rent", BENCHMARK_PERCENTILES, "listing_count"
    )


def find_cheapest_listings(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cheapest listings per load date, city and bedroom count, breaking ties by lowest id."""
    keys = ["full_date", "city_id", "bedrooms"]
    listings = daily.filter("city_id IS NOT NULL AND bedrooms IS NOT NULL")
    ranked = top_n_per_key(listings, keys, ["rent", "listing_id"], top_n, "price_rank")
    return ranked.select(
        *keys, "price_rank", "listing_id", "postal_fsa", "property_group", "rent"
    )


def find_undervalued_listings(monthly: DataFrame) -> DataFrame:
    """Return listings priced at least 20% below the median of comparable listings in the same area and month."""
    keys = ["month_start", "postal_fsa", "property_group", "bedrooms"]
    rents = monthly.filter("postal_fsa IS NOT NULL AND bedrooms IS NOT NULL").select(
        "listing_id", *keys, "rent"
    )
    rents = materialize(rents, "monthly-rents")
    medians = exact_median(rents, keys, "rent", "peer_median", "peer_count").filter(
        f"peer_count >= {MIN_PEERS}"
    )
    return (
        null_safe_join(rents, medians, keys)
        .filter("5 * rent <= 4 * peer_median")
        .select(
            "month_start", "listing_id", *keys[1:], "rent", "peer_count", "peer_median"
        )
        .withColumn("discount", F.expr("1 - rent / peer_median"))
    )


def find_rent_outliers(latest: DataFrame, min_group_size: int = 10) -> DataFrame:
    """Return rent outliers within each group, using a modified z-score based on median absolute deviation (MAD)."""
    keys = ["city_id", "property_group", "bedrooms"]
    luxury_flag = is_luxury("rent_min", "rent_max").alias("is_luxury")
    rents = latest.filter("city_id IS NOT NULL AND bedrooms IS NOT NULL").select(
        "listing_id", *keys, "rent", luxury_flag
    )
    rents = materialize(rents, "latest-rents")
    medians = exact_median(rents, keys, "rent", "group_median", "size").filter(
        f"size >= {min_group_size}"
    )
    with_median = null_safe_join(
        rents, materialize(medians.drop("size"), "medians"), keys
    )
    deviations = with_median.withColumn("deviation", F.expr("abs(rent - group_median)"))
    group_mads = exact_median(deviations, keys, "deviation", "group_mad", "size")
    return (
        null_safe_join(with_median, group_mads, keys)
        .withColumn(
            "robust_score",
            F.try_divide(MAD_SCALE * F.expr("rent - group_median"), "group_mad"),
        )
        .filter(F.abs("robust_score") > OUTLIER_SCORE_THRESHOLD)
        .select(
            "listing_id",
            "rent",
            "group_median",
            "group_mad",
            "robust_score",
            "is_luxury",
        )
    )


def compute_affordability(monthly: DataFrame, areas: DataFrame) -> DataFrame:
    """Compute the rent-to-income ratio per month and area, and count listings costing at most 30% of income."""
    keys = ["month_start", "postal_fsa"]
    incomes = areas.selectExpr(
        "postal_fsa", "if(median_income > 0, median_income, NULL) AS income"
    )
    rents = materialize(
        monthly.join(incomes, "postal_fsa").select(*keys, "income", "rent"),
        "monthly-rents",
    )
    # With annual household income, 12 * rent <= 0.3 * income simplifies to 40 * rent <= income.
    affordable_counts = rents.groupBy(*keys, "income").agg(
        F.expr("sum(int(40 * rent <= income)) AS affordable_count")
    )
    return (
        exact_median(rents, keys, "rent", "median_rent", "listing_count")
        .join(affordable_counts, keys)
        .selectExpr(
            *keys,
            "listing_count",
            "median_rent",
            "12 * median_rent / income AS rent_to_income",
            "affordable_count",
            "affordable_count / listing_count AS affordable_share",
        )
    )


def compute_relative_rent_by_term(
    latest: DataFrame, min_listings: int = 5
) -> DataFrame:
    """Compute the median relative rent per listing name term, normalizing by the city and bedroom count median."""
    keys = ["city_id", "bedrooms"]
    rents = latest.filter("city_id IS NOT NULL AND bedrooms IS NOT NULL").select(
        *keys, "rent", "listing_name"
    )
    rents = materialize(rents, "named-rents")
    terms = null_safe_join(
        rents, exact_median(rents, keys, "rent", "norm", "size"), keys
    ).select(
        F.expr("rent / norm AS relative_rent"),
        F.explode(distinct_terms("listing_name")).alias("term"),
    )
    medians = exact_median(
        terms, ["term"], "relative_rent", "median_relative_rent", "listing_count"
    )
    return medians.filter(f"listing_count >= {min_listings}")
