"""Entry points for the market analysis jobs.

Each job reads its input tables from ``data_dir``. Jobs that accept a ``store`` write their output to it,
or to a scratch store if none is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.market import (
    benchmarks,
    dashboards,
    feed,
    listings,
    sketches,
    supply,
    trends,
)
from rentloom.market.data import MarketData
from rentloom.operators.scratch import materialize
from rentloom.sources.inputs import read_input
from rentloom.sources.store import TableStore


def daily_listings(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish one priced row per listing and load date, deduplicating replays and same-day reloads."""
    data = MarketData(spark, data_dir)
    daily = data.with_city(data.with_name(data.daily)).select(*listings.DAILY_COLUMNS)
    return (store or TableStore.scratch(spark)).replace(listings.DAILY_LISTINGS, daily)


def latest_listings(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish each listing's latest state, first and last seen dates, and active flag."""
    data = MarketData(spark, data_dir)
    enriched = materialize(data.with_city(data.with_name(data.latest)), "latest")
    latest = listings.with_active_flag(enriched).select(*listings.LATEST_COLUMNS)
    return (store or TableStore.scratch(spark)).replace(
        listings.LATEST_LISTINGS, latest
    )


def load_change_capture(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish a change log of listing inserts, updates and deletes between consecutive full loads."""
    changes = supply.build_change_log(MarketData(spark, data_dir).daily)
    return (store or TableStore.scratch(spark)).replace(supply.CHANGE_LOG, changes)


def rent_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact monthly rent percentiles by postal area and bedroom count."""
    return benchmarks.compute_area_percentiles(MarketData(spark, data_dir).monthly)


def cheapest_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cheapest listings per load date, city and bedroom count."""
    data = MarketData(spark, data_dir)
    return benchmarks.find_cheapest_listings(data.with_city(data.daily))


def undervalued_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings priced at least 20% below comparable listings in the same area and month."""
    return benchmarks.find_undervalued_listings(MarketData(spark, data_dir).monthly)


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rent outliers for manual review. They may be luxury listings, so they are not removed from any table."""
    data = MarketData(spark, data_dir)
    return benchmarks.find_rent_outliers(data.with_city(data.latest))


def rent_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare asking rents with local household income, by postal area and month."""
    data = MarketData(spark, data_dir)
    return benchmarks.compute_affordability(data.monthly, data.areas)


def listing_name_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms in listing names that are associated with rents above or below the local baseline."""
    data = MarketData(spark, data_dir)
    return benchmarks.compute_relative_rent_by_term(
        data.with_city(data.with_name(data.latest))
    )


def rent_dashboard_cube(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish dashboard metrics by month, city, property group and bedroom count, with all subtotals."""
    data = MarketData(spark, data_dir)
    cube = dashboards.build_rent_cube(data.with_city(data.daily))
    return (store or TableStore.scratch(spark)).replace(dashboards.DASHBOARD_CUBE, cube)


def budget_band_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings affordable at each budget, by load date and city."""
    data = MarketData(spark, data_dir)
    return dashboards.count_by_budget_band(data.with_city(data.daily))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of rent with bedrooms, bathrooms, size and photo count in each city."""
    data = MarketData(spark, data_dir)
    return dashboards.compute_rent_correlations(data.with_city(data.latest))


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year changes in median rent by city and bedroom count."""
    data = MarketData(spark, data_dir)
    return trends.compute_median_trend(
        data.with_city(data.monthly), data.table("cities")
    )


def rolling_rent_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample irregular loads into a gap-free daily series of rolling 28-day rent and supply per postal area."""
    return trends.compute_rolling_area_stats(MarketData(spark, data_dir).daily)


def mix_adjusted_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fixed-basket rent index per city, so that changes in listing mix are not mistaken for growth."""
    data = MarketData(spark, data_dir)
    return trends.compute_fixed_basket_index(data.with_city(data.monthly))


def rent_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's rent distribution drift between loads, to detect bad loads and market shifts."""
    data = MarketData(spark, data_dir)
    return trends.compute_distribution_shift(data.with_city(data.daily))


def rent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every increase and decrease in each listing's asking rent."""
    return trends.detect_price_changes(MarketData(spark, data_dir).daily)


def inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, returned and removed listings by load date and postal area."""
    return supply.compute_area_supply_flows(MarketData(spark, data_dir).daily)


def market_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each listing's observations into market spells, tolerating missed loads."""
    return supply.build_market_spells(MarketData(spark, data_dir).daily)


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-on-market survival curves per property group, treating open spells as censored."""
    return supply.estimate_survival_curves(market_spells(spark, data_dir))


def price_cut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare market exit rates of listings with and without a price cut, controlling for listing age."""
    return supply.compare_exit_rates_by_price_cut(MarketData(spark, data_dir).daily)


def flatten_listing_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten feed documents, keeping their neighbourhood, pet, parking and building details."""
    return feed.flatten_messages(read_input(spark, data_dir, "listing_feed"))


def parking_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise parking types and monthly prices in each postal area."""
    return feed.summarize_parking_offers(read_input(spark, data_dir, "listing_feed"))


def amenity_rent_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rents with and without pets, parking, a new building or a renovation, by area."""
    return feed.compute_amenity_premiums(read_input(spark, data_dir, "listing_feed"))


def neighbourhood_rent_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each city's neighbourhoods by median rent for each bedroom count."""
    return feed.rank_neighbourhoods(read_input(spark, data_dir, "listing_feed"))


def approx_distinct_listings(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per date and city, and merge them to estimate distinct listings per period."""
    data = MarketData(spark, data_dir)
    daily_sketches = sketches.build_daily_sketches(data.with_city(data.daily))
    stored_sketches = (store or TableStore.scratch(spark)).replace(
        sketches.LISTING_SKETCHES, daily_sketches
    )
    return sketches.estimate_distinct_listings_by_period(stored_sketches)


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rent quantiles over all history per city and property group, in bounded memory."""
    data = MarketData(spark, data_dir)
    return sketches.estimate_rent_quantiles(data.with_city(data.daily))


def approx_busiest_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses frequent enough to skew area averages, in bounded memory."""
    return sketches.find_frequent_addresses(MarketData(spark, data_dir).staged)
