"""Cleaned input datasets for the market analysis jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentloom.market import listings
from rentloom.plans.staging import read_staged
from rentloom.sources.inputs import read_input


class MarketData:
    """Lazy views over a directory of input tables. No rows are cached or shared between jobs.

    Cities and listing names each require a join, so they are added on demand, after the row count is reduced.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_input(self.spark, self.data_dir, name)

    @cached_property
    def areas(self) -> DataFrame:
        """The postal areas table."""
        return self.table("postal_areas")

    @cached_property
    def staged(self) -> DataFrame:
        """Raw rows after staging cleanup."""
        return read_staged(self.spark, self.data_dir)

    @cached_property
    def daily(self) -> DataFrame:
        """One priced observation per listing and load date."""
        return listings.get_daily_observations(self.staged)

    @cached_property
    def monthly(self) -> DataFrame:
        """One priced observation per listing and month."""
        return listings.get_monthly_observations(self.daily)

    @cached_property
    def latest(self) -> DataFrame:
        """The latest priced observation per listing."""
        return listings.get_latest_observations(self.daily)

    def with_city(self, df: DataFrame) -> DataFrame:
        """Add a nullable ``city_id`` column."""
        return listings.with_city(df, self.areas)

    def with_name(self, df: DataFrame) -> DataFrame:
        """Add the ``listing_name`` column."""
        return listings.with_listing_name(df, self.staged)
