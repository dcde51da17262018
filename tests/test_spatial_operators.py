"""Test the spatial operators against brute-force pairwise comparisons."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rentloom.operators.neighbours import with_nearest_neighbours
from rentloom.operators.polygons import with_containing_polygon
from rentloom.operators.radius import with_totals_within_radius
from tests.brute_force import great_circle_distance_m
from tests.builders import make_df
from tests.comparing import assert_same_rows

POINTS_SCHEMA = "id string, kind int, longitude double, latitude double"


def generate_points(seed: int, within_centimetres: int = 0) -> pd.DataFrame:
    """Generate random point clusters that cover spatial skew and edge cases.

    The clusters include a town, a dense block, duplicate coordinates, points within a metre of
    each other, the antimeridian and high latitudes. `within_centimetres` is the number of extra
    points to place centimetres apart.
    """
    rng = np.random.default_rng(seed)
    clusters = [
        ((-79.5, 43.5), 0.012, 250),
        ((-79.501, 43.502), 0.0004, 150),
        ((-79.503, 43.5), 0, 60),
        ((-79.498, 43.499), 0.000004, 120),
        ((-79.498002, 43.499), 0.0000005, within_centimetres),
        ((180, 10), 0.004, 50),
        ((20, 84.98), 0.004, 40),
        ((0, 0.001), 0.002, 30),
        ((100, -30), 5, 5),
    ]
    points = np.vstack(
        [
            rng.normal(centre, stddev, size=(count, 2))
            for centre, stddev, count in clusters
        ]
    )
    return pd.DataFrame(
        {
            "id": [f"p{index}" for index in rng.permutation(len(points))],
            "kind": rng.integers(2, size=len(points)),
            "longitude": np.where(points[:, 0] > 180, points[:, 0] - 360, points[:, 0]),
            "latitude": points[:, 1],
        }
    )


def rank_neighbors_within_radius(
    point, candidates: pd.DataFrame, radius_m: int
) -> list[tuple[int, str]]:
    distances = great_circle_distance_m(
        point.longitude, point.latitude, candidates["longitude"], candidates["latitude"]
    )
    is_match = (distances <= radius_m) & (candidates["kind"] == point.kind)
    return sorted(zip(distances[is_match].tolist(), candidates["id"][is_match]))


@pytest.mark.parametrize("within_centimetres", [0, 500])
def test_nearest_neighbours_match_brute_force(spark, within_centimetres):
    points = generate_points(1, within_centimetres)
    result_df = with_nearest_neighbours(
        make_df(spark, POINTS_SCHEMA, points.to_dict("records")),
        ["kind"],
        "id",
        [],
        5,
        700,
    )
    expected = []
    for point in points.itertuples():
        nearest = [
            pair
            for pair in rank_neighbors_within_radius(point, points, 700)
            if pair[1] != point.id
        ][:5]
        expected.append(
            (
                point.id,
                [distance for distance, _ in nearest],
                [neighbour_id for _, neighbour_id in nearest],
            )
        )
    assert_same_rows(
        result_df.select("id", "neighbours.distance_m", "neighbours.id"), expected
    )


@pytest.mark.parametrize("sites_per_cell", [12, 10_000])
def test_totals_within_radius_match_brute_force(spark, sites_per_cell):
    probes = generate_points(2)
    targets = generate_points(3)
    result_df = with_totals_within_radius(
        make_df(spark, POINTS_SCHEMA, probes.to_dict("records")),
        make_df(spark, POINTS_SCHEMA, targets.to_dict("records")).withColumn(
            "total", F.lit(1)
        ),
        keys=["kind"],
        radius_m=300,
        sums=["total"],
        tie_break=["id"],
        sites_per_cell=sites_per_cell,
    )
    expected = []
    for point in probes.itertuples():
        neighbours = rank_neighbors_within_radius(point, targets, 300)
        expected.append(
            (
                point.id,
                len(neighbours),
                *(neighbours[0] if neighbours else (None, None)),
            )
        )
    assert_same_rows(result_df.select("id", "total", "nearest.*"), expected)


def test_point_in_polygon_handles_concave_overlapping_and_large_polygons(spark):
    vertices_by_label = {
        "a_notched": [(0, 0), (4, 0), (4, 4), (2, 1), (0, 4)],
        "b_beside": [(4, 0), (4, 4), (6, 4), (6, 0)],
        "a_speck": [(20, 20), (20.001, 20), (20.001, 20.001), (20, 20.001)],
        "c_huge": [(10, -80), (170, -80), (170, 80), (10, 80)],
        "d_empty": [],
    }
    rings = [
        (label, [{"longitude": x, "latitude": y} for x, y in ring + ring[:1]])
        for label, ring in vertices_by_label.items()
    ]
    polygons_df = make_df(
        spark,
        "label string, boundary array<struct<longitude: double, latitude: double>>",
        rings,
    )
    expected = [
        (1, 1, "a_notched"),
        (2, 3, None),
        (2, 1, "a_notched"),
        (3, 2.5, "a_notched"),
        (2, 0, "a_notched"),
        (4, 2, "a_notched"),
        (5, 4, "b_beside"),
        (6, 4, "b_beside"),
        (2, 4, None),
        (-1, 0, None),
        (20.0005, 20.0005, "a_speck"),
        (21, 21, "c_huge"),
        (1e300, 1, None),
        (None, 1, None),
    ]
    points_df = make_df(
        spark, "longitude double, latitude double", [row[:2] for row in expected]
    )
    assert_same_rows(with_containing_polygon(points_df, polygons_df, "label"), expected)
