"""Geospatial expressions: distances, map tiles and a hierarchical grid index over longitude and latitude."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
MAX_LATITUDE = 85
METRES_PER_DEGREE = math.radians(EARTH_RADIUS_M)
# Added to distance bounds so that floating-point error cannot make them too tight.
DISTANCE_TOLERANCE_M = 1e-4


@dataclass(frozen=True, eq=False)
class Point:
    """A pair of longitude and latitude columns, in degrees."""

    longitude: Column
    latitude: Column

    @classmethod
    def of(cls, prefix: str = "") -> Point:
        """Create a point from the columns ``<prefix>longitude`` and ``<prefix>latitude``."""
        return cls(F.col(f"{prefix}longitude"), F.col(f"{prefix}latitude"))


def clean_coordinates() -> dict[str, Column]:
    """Return ``longitude`` and ``latitude``, both null if either is missing or out of range, or both are 0."""
    is_valid = F.expr(
        f"abs(longitude) <= 180 AND abs(latitude) <= {MAX_LATITUDE} AND (longitude != 0 OR latitude != 0)"
    )
    return {name: F.when(is_valid, F.col(name)) for name in ("longitude", "latitude")}


def distance_m(start: Point, end: Point) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.sin(F.radians(end.latitude - start.latitude) / 2)
    lon_term = F.sin(F.radians(end.longitude - start.longitude) / 2)
    haversine = (
        lat_term**2
        + F.cos(F.radians(start.latitude))
        * F.cos(F.radians(end.latitude))
        * lon_term**2
    )
    return (
        2
        * EARTH_RADIUS_M
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(point: Point, prefix: str = "") -> dict[str, Column]:
    """Convert a point to the unit-sphere coordinates ``<prefix>x``, ``<prefix>y`` and ``<prefix>z``."""
    lon = F.radians(point.longitude)
    lat = F.radians(point.latitude)
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return {prefix + axis: value for axis, value in axes.items()}


def cartesian_distance_m(other_prefix: str) -> Column:
    """Compute the great-circle distance between two ``to_cartesian`` points, accurate to a micrometre up to 100 km.

    Avoids trigonometric functions, which are expensive when evaluated for every row pair in a join.
    """
    chord_sq = " + ".join(
        f"({axis} - {other_prefix}{axis}) * ({axis} - {other_prefix}{axis})"
        for axis in "xyz"
    )
    return F.expr(
        f"{EARTH_RADIUS_M}D * sqrt({chord_sq}) * (1 + ({chord_sq}) * (1D / 24 + ({chord_sq}) * 3 / 640))"
    )


def round_to_metres(distance_m: Column) -> Column:
    """Round a distance to the nearest metre. Uses ``floor`` to avoid per-row decimal arithmetic."""
    return F.floor(distance_m + 0.5).cast("int")


def bounding_box() -> list[Column]:
    """Return aggregate expressions for the ``west``, ``east``, ``south`` and ``north`` bounds of a group of points."""
    return [
        F.min("longitude").alias("west"),
        F.max("longitude").alias("east"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
    ]


def max_distance_to_bbox_m(point: Point) -> Column:
    """Return the maximum distance in metres from a point to any point in the row's ``bounding_box``."""
    west, east = F.col("west"), F.col("east")
    farthest_lon = F.when(
        point.longitude - west > east - point.longitude, west
    ).otherwise(east)
    return (
        F.greatest(
            *(
                distance_m(point, Point(farthest_lon, F.col(edge)))
                for edge in ("south", "north")
            )
        )
        + DISTANCE_TOLERANCE_M
    )


def map_tile(point: Point, zoom: int) -> tuple[Column, Column]:
    """Return the x and y indices of the Web Mercator tile that contains a point."""
    tiles_per_axis = 2**zoom
    x = F.least(
        F.floor(tiles_per_axis * (point.longitude + 180) / 360),
        F.lit(tiles_per_axis - 1),
    )
    y = F.floor(
        tiles_per_axis * (1 - F.asinh(F.tan(F.radians(point.latitude))) / math.pi) / 2
    )
    return x.cast("int"), y.cast("int")


def choose_grid_level(min_cell_height_m: float) -> int:
    """Return the finest grid level whose cells are at least ``min_cell_height_m`` tall.

    Level ``n`` has square cells of ``360 / 2**n`` degrees, so each cell is a quarter of its parent.
    """
    return math.floor(math.log2(360 * METRES_PER_DEGREE / min_cell_height_m))


def grid_cell_id(point: Point, level: Column) -> Column:
    """Return the id of the grid cell that contains a point. Supports levels up to 31."""
    return _encode_cell_id(
        _grid_index(point.longitude, level), _grid_index(point.latitude, level), level
    )


def grid_cells_within_radius(point: Point, radius_m: Column, level: Column) -> Column:
    """Return the ids of the grid cells that cover a radius around a point, wrapping at the antimeridian."""
    lat_delta = radius_m / METRES_PER_DEGREE
    lon_delta = lat_delta / F.cos(F.radians(F.abs(point.latitude) + lat_delta))
    x_range = F.sequence(
        _grid_index(point.longitude - lon_delta, level),
        _grid_index(point.longitude + lon_delta, level),
    )
    y_min = _grid_index(point.latitude - lat_delta, level)
    y_max = _grid_index(point.latitude + lat_delta, level)
    return F.flatten(
        F.transform(
            x_range,
            lambda x: F.sequence(
                _encode_cell_id(x, y_min, level), _encode_cell_id(x, y_max, level)
            ),
        )
    )


def _cells_per_axis(level: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), level)


def _grid_index(degrees: Column, level: Column) -> Column:
    return F.floor((degrees + 180) / 360 * _cells_per_axis(level))


def _encode_cell_id(x: Column, y: Column, level: Column) -> Column:
    grid_size = _cells_per_axis(level)
    return F.pmod(x, grid_size) * grid_size + y
