"""Cleaning and deduplication of short-stay snapshots to one row per stay and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.functions.geo import clean_coordinates
from rentloom.functions.ranges import bedroom_class
from rentloom.functions.text import normalize_category, parse_price
from rentloom.operators.polygons import with_containing_polygon
from rentloom.operators.selection import first_per_key
from rentloom.sources.store import Table

STAY_MONTHS = Table("mart", "short_stay_months", partition_by="month_start")


def clean_monthly_stays(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot per stay and month, with a parsed price and validated coordinates."""
    cleaned = snapshots.withColumns(clean_coordinates()).select(
        "stay_id",
        month_start("snapshot_date").alias("month_start"),
        "snapshot_date",
        "host_id",
        normalize_category("room_type")
        .eqNullSafe("entire_home")
        .alias("is_entire_home"),
        bedroom_class(F.col("bedrooms")).alias("bedrooms"),
        parse_price("price").alias("nightly_price"),
        "longitude",
        "latitude",
    )
    return first_per_key(cleaned, ["stay_id", "month_start"], [F.desc("snapshot_date")])


def with_postal_area(stays: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``postal_fsa`` and ``city_id`` with a point-in-polygon lookup, since stays have no address."""
    polygons = areas.select(F.struct("postal_fsa", "city_id").alias("area"), "boundary")
    return with_containing_polygon(stays, polygons, "area").select(
        *stays.columns, "area.*"
    )
