"""Entity resolution: match locations to buildings and listing ids to rental units.

Rows that share a match key are never joined pairwise. Each row is linked to a single anchor node in
its group, which yields the same connected components with one edge per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.components import with_connected_component
from rentloom.operators.joins import null_safe_join, union_all
from rentloom.operators.numbering import with_row_id
from rentloom.operators.scratch import materialize
from rentloom.plans.dimensions import HAS_NO_LOCATION, LOCATION_KEY

FULL_POSTAL_CODE_LENGTH = 6
UNIT_ATTRIBUTE_COLUMNS = ("beds_avg", "bath_avg", "size_avg")
_ADDRESS_COLUMNS = ("lower_street", "postal_code")
_COORDINATE_COLUMNS = ("longitude", "latitude")


def resolve_buildings(staged_df: DataFrame) -> DataFrame:
    """Cluster locations into buildings by transitively matching on full address (case-insensitive) or coordinates."""
    listing_locations_df = (
        staged_df.filter(f"NOT ({HAS_NO_LOCATION})")
        .select(*LOCATION_KEY, "listing_id")
        .distinct()
    )
    listing_locations_df = materialize(listing_locations_df, "listing-locations")
    locations_df = with_row_id(
        listing_locations_df.select(*LOCATION_KEY).distinct(), "node"
    )

    full_address_df = locations_df.filter(
        F.length("postal_code") == FULL_POSTAL_CODE_LENGTH
    )
    address_edges_df = _build_anchor_edges(
        full_address_df.withColumn("lower_street", F.lower("street")), _ADDRESS_COLUMNS
    )
    point_edges_df = _build_anchor_edges(
        locations_df.filter("longitude != 0 OR latitude != 0"), _COORDINATE_COLUMNS
    )
    components_df = with_connected_component(
        locations_df, address_edges_df.union(point_edges_df)
    )

    sizes_df = components_df.groupBy("component").agg(
        F.count("*").alias("location_count")
    )
    listing_stats_df = (
        null_safe_join(listing_locations_df, components_df, LOCATION_KEY)
        .groupBy("component")
        .agg(
            F.count_distinct("listing_id").alias("listing_count"),
            F.min("listing_id").alias("min_listing_id"),
        )
    )
    return null_safe_join(
        components_df, sizes_df.join(listing_stats_df, "component"), ["component"]
    ).selectExpr(
        *LOCATION_KEY,
        "component AS building_key",
        "location_count",
        "listing_count",
        "min_listing_id",
    )


def chain_relistings(latest_df: DataFrame, max_gap_days: int = 28) -> DataFrame:
    """Chain listings that share unit attributes and an address or coordinates, with gaps up to ``max_gap_days``."""
    columns = [
        "listing_id",
        "first_seen",
        "last_seen",
        *UNIT_ATTRIBUTE_COLUMNS,
        *_ADDRESS_COLUMNS,
        *_COORDINATE_COLUMNS,
    ]
    listings_df = with_row_id(
        latest_df.withColumn("lower_street", F.lower("street")).select(*columns), "node"
    )
    edges_df = union_all(
        _build_temporal_edges(
            listings_df, [*UNIT_ATTRIBUTE_COLUMNS, *location_cols], max_gap_days
        )
        for location_cols in (_ADDRESS_COLUMNS, _COORDINATE_COLUMNS)
    )
    components_df = with_connected_component(listings_df, edges_df)
    chains_df = components_df.groupBy("component").agg(
        F.min("listing_id").alias("chain_id"),
        F.count("*").alias("chain_size"),
        F.min("first_seen").alias("chain_first_seen"),
        F.max("last_seen").alias("chain_last_seen"),
    )
    return null_safe_join(
        components_df.select("listing_id", "component"), chains_df, ["component"]
    ).drop("component")


def _build_anchor_edges(nodes_df: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    non_null_df = nodes_df.select("node", *match_keys).dropna()
    anchors_df = non_null_df.groupBy(*match_keys).agg(F.min("node").alias("target"))
    return null_safe_join(non_null_df, anchors_df, match_keys).selectExpr(
        "node AS source", "target"
    )


def _build_temporal_edges(
    listings_df: DataFrame, unit_keys: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Sessionize each unit's listings by ``max_gap_days`` and link each listing to the first in its session.

    Listings are pre-aggregated by unit and ``first_seen``, so each window partition has at most one row per date.
    """
    non_null_df = listings_df.select(
        "node", "first_seen", "last_seen", *unit_keys
    ).dropna()
    intervals_df = non_null_df.groupBy(*unit_keys, "first_seen").agg(
        F.max("last_seen").alias("last_seen"), F.min("node").alias("node")
    )
    unit_window = Window.partitionBy(*unit_keys).orderBy("first_seen")
    prev_max_last_seen = F.max("last_seen").over(
        unit_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_node = F.when(
        F.datediff("first_seen", prev_max_last_seen) <= max_gap_days, None
    ).otherwise(F.col("node"))
    anchors_df = intervals_df.withColumn("opener", start_node).select(
        *unit_keys,
        "first_seen",
        F.last("opener", ignorenulls=True).over(unit_window).alias("target"),
    )
    return null_safe_join(
        non_null_df, anchors_df, [*unit_keys, "first_seen"]
    ).selectExpr("node AS source", "target")
