"""Entry points for the geospatial jobs. Each reads its input tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentloom.geography import linkage, maps
from rentloom.market.data import MarketData
from rentloom.plans.dimensions import distinct_locations


def locate_postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location a postal area from its coordinates, to fill missing areas and flag incorrect codes."""
    data = MarketData(spark, data_dir)
    return maps.validate_postal_areas(distinct_locations(data.staged), data.areas)


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for locations with swapped longitude and latitude."""
    data = MarketData(spark, data_dir)
    return maps.find_swapped_coordinates(distinct_locations(data.staged), data.areas)


def rent_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rents into map tiles at three zoom levels, for a monthly heat map."""
    return maps.aggregate_rents_by_tile(MarketData(spark, data_dir).monthly)


def rent_distance_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median rent by distance from each city's centre."""
    data = MarketData(spark, data_dir)
    return maps.compute_distance_gradient(
        data.with_city(data.latest), data.table("cities")
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each listing's fair rent from its ten nearest comparable listings within one kilometre."""
    return maps.compute_comparable_rents(MarketData(spark, data_dir).latest)


def building_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations that refer to the same building despite spelling or geocoding differences."""
    return linkage.resolve_buildings(MarketData(spark, data_dir).staged)


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link listings that repost the same unit under new ids, to measure true supply and time on market."""
    return linkage.chain_relistings(MarketData(spark, data_dir).latest)
