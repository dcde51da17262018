"""Location validation and spatial rent aggregations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.geo import Point, distance_m, map_tile, round_to_metres
from rentloom.functions.ranges import safe_divide
from rentloom.operators.neighbours import with_nearest_neighbours
from rentloom.operators.polygons import with_containing_polygon
from rentloom.operators.quantiles import exact_median
from rentloom.operators.scratch import materialize
from rentloom.plans.dimensions import LOCATION_KEY


def validate_postal_areas(locations_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Find the postal area that contains each location and compare it with the location's postal code."""
    located_df = _with_located_fsa(locations_df, areas_df)
    status = (
        F.when(F.isnull("longitude") | F.isnull("latitude"), "no_point")
        .when(F.isnull("located_fsa"), "outside")
        .when(F.isnull("postal_fsa"), "filled")
        .when(F.col("postal_fsa") == F.col("located_fsa"), "agrees")
        .otherwise("differs")
    )
    return located_df.select(
        *LOCATION_KEY, "postal_fsa", "located_fsa", status.alias("status")
    )


def find_swapped_coordinates(locations_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    """Return locations that fall inside a postal area only after swapping their longitude and latitude.

    ``is_confirmed`` is true when the location's postal code also matches that area.
    """
    unmatched_df = validate_postal_areas(locations_df, areas_df).filter(
        "status = 'outside'"
    )
    swapped_df = unmatched_df.selectExpr(
        "street",
        "postal_code",
        "postal_fsa",
        "latitude AS longitude",
        "longitude AS latitude",
    )
    return (
        _with_located_fsa(swapped_df, areas_df)
        .filter("located_fsa IS NOT NULL")
        .selectExpr(
            *(
                "street",
                "postal_code",
                "latitude AS longitude",
                "longitude AS latitude",
            ),
            *(
                "longitude AS repaired_longitude",
                "latitude AS repaired_latitude",
                "located_fsa",
            ),
            "postal_fsa <=> located_fsa AS is_confirmed",
        )
    )


def aggregate_rents_by_tile(
    monthly_df: DataFrame, zoom_levels: Sequence[int] = (10, 13, 16)
) -> DataFrame:
    """Compute listing counts and mean rents per month, zoom level and Web Mercator tile."""
    max_zoom = max(zoom_levels)
    x, y = map_tile(Point.of(), max_zoom)
    tiled_df = monthly_df.filter("longitude IS NOT NULL").select(
        "month_start", "rent", "size_avg", x.alias("x"), y.alias("y")
    )
    # Tile indices halve with each lower zoom level, so project once at the maximum zoom and bit-shift for the rest.
    tile_cols = [
        F.expr(f"shiftright({axis}, {max_zoom} - zoom)").alias(f"tile_{axis}")
        for axis in "xy"
    ]
    return (
        tiled_df.withColumn("zoom", F.explode(F.lit(list(zoom_levels))))
        .groupBy("month_start", "zoom", *tile_cols)
        .agg(
            F.count("*").alias("listing_count"),
            F.avg("rent").alias("avg_rent"),
            F.avg(safe_divide("rent", "size_avg")).alias("avg_rent_per_sqft"),
        )
    )


def compute_distance_gradient(
    latest_df: DataFrame, cities_df: DataFrame, max_ring_km: int = 30
) -> DataFrame:
    """Compute median rent per one-kilometre ring around each city centre, and its ratio to the innermost ring."""
    centres_df = cities_df.selectExpr(
        "city_id", "longitude AS centre_longitude", "latitude AS centre_latitude"
    )
    distance_km = F.floor(
        round_to_metres(distance_m(Point.of(), Point.of("centre_"))) / 1000
    )
    binned_df = (
        latest_df.filter("longitude IS NOT NULL AND bedrooms IS NOT NULL")
        .join(centres_df, "city_id")
        .withColumn("ring_km", F.least(distance_km, F.lit(max_ring_km)).cast("int"))
    )
    medians_df = exact_median(
        binned_df,
        ["city_id", "bedrooms", "ring_km"],
        "rent",
        "median_rent",
        "listing_count",
    )
    innermost_rent = F.first("median_rent").over(
        Window.partitionBy("city_id", "bedrooms").orderBy("ring_km")
    )
    return medians_df.withColumn(
        "ratio_to_centre", F.col("median_rent") / innermost_rent
    )


def compute_comparable_rents(
    latest_df: DataFrame, k: int = 10, radius_m: int = 1000
) -> DataFrame:
    """Compare each rent with the median of the ``k`` nearest listings in the same property group and bedroom count."""
    match_keys = ["property_group", "bedrooms"]
    listings_df = latest_df.filter("longitude IS NOT NULL AND bedrooms IS NOT NULL")
    listings_df = materialize(
        listings_df.select("listing_id", *match_keys, "longitude", "latitude", "rent"),
        "located-rents",
    )
    median_expr = (
        "(get(rents, (size(rents) - 1) div 2) + get(rents, size(rents) div 2)) / 2"
    )
    return (
        with_nearest_neighbours(
            listings_df, match_keys, "listing_id", ["rent"], k, radius_m
        )
        .withColumn("rents", F.sort_array("neighbours.rent"))
        .selectExpr(
            "listing_id",
            "rent",
            "size(neighbours) AS comparable_count",
            "try_element_at(neighbours, 1).listing_id AS nearest_id",
            "try_element_at(neighbours, -1).distance_m AS farthest_m",
            f"{median_expr} AS comparable_rent",
        )
        .withColumn("rent_ratio", F.expr("rent / comparable_rent"))
    )


def _with_located_fsa(points_df: DataFrame, areas_df: DataFrame) -> DataFrame:
    return with_containing_polygon(
        points_df,
        areas_df.selectExpr("postal_fsa AS located_fsa", "boundary"),
        "located_fsa",
    )
