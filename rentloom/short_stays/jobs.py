"""Entry points for the short-stay analyses. Each job reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.market.data import MarketData
from rentloom.short_stays import cleaning, effects, proximity, supply
from rentloom.sources.store import TableStore


def short_stay_months(
    spark: SparkSession, data_dir: str, store: TableStore | None = None
) -> DataFrame:
    """Publish one cleaned row per stay and month, with a numeric price and a postal area."""
    stays = _read_stays_with_area(MarketData(spark, data_dir))
    return (store or TableStore.scratch(spark)).replace(cleaning.STAY_MONTHS, stays)


def short_stay_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel of short-stay density, long-term supply and rent for every postal area."""
    data = MarketData(spark, data_dir)
    return supply.build_density_panel(
        _read_stays_with_area(data), data.monthly, data.areas
    )


def short_stay_breakeven(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the booked nights per month needed to match long-term rent, by area and bedroom count."""
    data = MarketData(spark, data_dir)
    return supply.compute_breakeven_nights(_read_stays_with_area(data), data.monthly)


def short_stay_host_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each city's entire-home supply is operated by multi-listing hosts."""
    return supply.compute_host_concentration(
        _read_stays_with_area(MarketData(spark, data_dir))
    )


def short_stay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's clusters of adjacent grid cells with high short-stay density."""
    return supply.find_hotspots(_read_stays(MarketData(spark, data_dir)))


def short_stays_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the short stays within 500 metres of each listing in the month it was last seen."""
    data = MarketData(spark, data_dir)
    return proximity.count_nearby_stays(data.latest, _read_stays(data))


def short_stay_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings that were delisted shortly before a similar short stay appeared nearby."""
    data = MarketData(spark, data_dir)
    return proximity.find_likely_conversions(data.latest, _read_stays(data))


def short_stay_rent_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how rent and supply vary with short-stay density, controlling for area and month fixed effects."""
    return effects.estimate_density_slopes(short_stay_density(spark, data_dir))


def short_stay_causal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's counterfactual rent and supply without short-stay growth."""
    return effects.estimate_counterfactuals(short_stay_density(spark, data_dir))


def _read_stays(data: MarketData) -> DataFrame:
    return cleaning.clean_monthly_stays(data.table("short_stay_listings"))


def _read_stays_with_area(data: MarketData) -> DataFrame:
    return cleaning.with_postal_area(_read_stays(data), data.areas)
