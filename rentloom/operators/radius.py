"""Exact radius aggregation without a pairwise join of each point to all its neighbours.

Targets in a sparse grid cell are compared individually. A dense cell is split into pre-aggregated
subcells. Subcells fully inside the search radius are added in one step, those fully outside are pruned,
and only those that cross the boundary or may contain the nearest target are refined further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions import geo
from rentloom.functions.geo import Point
from rentloom.operators.joins import null_safe_join, union_all
from rentloom.operators.scratch import materialize

SITES_PER_CELL = 512
_LEVEL_STEP = 2
_FINEST_LEVEL = 30


def with_totals_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    keys: Sequence[str],
    radius_m: int,
    sums: Sequence[str],
    tie_break: Sequence[str] = (),
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Add to each probe the ``sums`` over targets with matching keys within ``radius_m``, or 0 if none match.

    Also adds ``nearest``, the distance to the nearest matching target in whole metres, or null. With
    ``tie_break``, it is instead the minimum struct of that ``distance_m`` and those target columns.
    Both inputs need valid ``longitude`` and ``latitude`` values and non-null keys. ``probes`` is
    scanned twice.
    """
    point_keys = [*keys, "longitude", "latitude"]
    sum_aggs = [F.sum(name).alias(name) for name in sums]
    # A numeric value allows hash aggregation of the pairs; a struct forces sort aggregation.
    nearest_expr = F.expr(
        "struct(near_m AS distance_m, first.*)" if tie_break else "near_m"
    )
    tie_break_agg = F.min(F.struct(*tie_break) if tie_break else F.lit(0)).alias(
        "first"
    )
    sites = materialize(
        targets.groupBy(*point_keys).agg(*sum_aggs, tie_break_agg), "sites"
    )

    level = geo.choose_grid_level(2 * radius_m)
    covering_cells = geo.grid_cells_within_radius(
        Point.of(), F.lit(radius_m + 0.5 + geo.DISTANCE_TOLERANCE_M), F.lit(level)
    )
    probe_cells = (
        probes.select(*point_keys)
        .distinct()
        .withColumn("cell", F.explode(covering_cells))
    )
    partial_results = []
    while True:
        discs, sites = _summarize_cells(sites, keys, sum_aggs, level, sites_per_cell)
        intersections = _join_intersecting_discs(probe_cells, discs, keys, radius_m)
        if sites is None:
            partial_results.append(
                intersections.select(*point_keys, *sums, nearest_expr.alias("nearest"))
            )
            break
        level_results = materialize(
            _aggregate_or_refine_cells(
                intersections, point_keys, sum_aggs, nearest_expr, radius_m
            ),
            "circle-parts",
        )
        partial_results.append(
            level_results.filter("cell IS NULL").select(*point_keys, *sums, "nearest")
        )
        probe_cells = level_results.filter("cell IS NOT NULL").select(
            *point_keys, "cell"
        )
        level += _LEVEL_STEP

    probe_totals = (
        union_all(partial_results)
        .groupBy(*point_keys)
        .agg(*sum_aggs, F.min("nearest").alias("nearest"))
    )
    return null_safe_join(probes, probe_totals, point_keys, "left").fillna(
        0, list(sums)
    )


def _summarize_cells(
    sites: DataFrame,
    keys: Sequence[str],
    sum_aggs: Sequence[Column],
    level: int,
    sites_per_cell: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return each cell's contents as bounding discs with totals, and the sites of any dense cells to refine."""
    cell_keys = [*keys, "cell"]
    indexed_sites = sites.withColumn("cell", geo.grid_cell_id(Point.of(), F.lit(level)))
    dense_cells = (
        indexed_sites.groupBy(*cell_keys)
        .count()
        .filter(f"count > {sites_per_cell}")
        .drop("count")
    )
    point_disc_cols = {"disc_m": F.lit(0.0), "subcell": F.lit(None).cast("bigint")}
    if level + _LEVEL_STEP > _FINEST_LEVEL or dense_cells.isEmpty():
        return indexed_sites.withColumns(point_disc_cols), None

    dense_sites = materialize(
        null_safe_join(indexed_sites, dense_cells, cell_keys, "left_semi"), "sites"
    )
    subcells = (
        dense_sites.groupBy(
            *cell_keys,
            geo.grid_cell_id(Point.of(), F.lit(level + _LEVEL_STEP)).alias("subcell"),
        )
        .agg(*sum_aggs, F.min("first").alias("first"), *geo.bounding_box())
        .selectExpr(
            "*", "(west + east) / 2 AS longitude", "(south + north) / 2 AS latitude"
        )
        .withColumn("disc_m", geo.max_distance_to_bbox_m(Point.of()))
        .drop("west", "east", "south", "north")
    )
    return (
        null_safe_join(indexed_sites, dense_cells, cell_keys, "left_anti")
        .withColumns(point_disc_cols)
        .unionByName(subcells),
        dense_sites,
    )


def _join_intersecting_discs(
    probe_cells: DataFrame, discs: DataFrame, keys: Sequence[str], radius_m: int
) -> DataFrame:
    """Join probes to the discs their radius intersects. ``near_m`` and ``far_m`` bound the distance to a disc's sites."""
    cartesian_discs = discs.withColumns(geo.to_cartesian(Point.of(), "disc_")).drop(
        "longitude", "latitude"
    )
    min_distance, max_distance = (
        geo.round_to_metres(F.expr(f"centre_m {sign} disc_m")) for sign in "-+"
    )
    return (
        probe_cells.withColumns(geo.to_cartesian(Point.of()))
        # Force a sort-merge join: Spark's size estimates ignore the explode of the probes, so a broadcast is unsafe.
        .join(cartesian_discs.hint("merge"), [*keys, "cell"])
        .withColumn("centre_m", geo.cartesian_distance_m("disc_"))
        .withColumns({"near_m": min_distance, "far_m": max_distance})
        .filter(f"near_m <= {radius_m}")
    )


def _aggregate_or_refine_cells(
    intersections: DataFrame,
    point_keys: Sequence[str],
    sum_aggs: Sequence[Column],
    nearest_expr: Column,
    radius_m: int,
) -> DataFrame:
    """Return, per probe, one row for each ``cell`` to refine and one null-``cell`` row with the resolved totals."""
    is_exact = F.expr("near_m = far_m")
    subcell_totals = intersections.groupBy(
        *point_keys, F.when(~is_exact, F.col("subcell")).alias("subcell")
    ).agg(
        *sum_aggs,
        F.min(F.when(is_exact, nearest_expr)).alias("nearest"),
        F.min("near_m").alias("near_m"),
        F.min("far_m").alias("far_m"),
    )
    may_be_nearest = F.col("near_m") <= F.min("far_m").over(
        Window.partitionBy(*point_keys)
    )
    cell_to_refine = F.when(
        (F.col("far_m") > radius_m) | may_be_nearest, F.col("subcell")
    )
    return (
        subcell_totals.withColumn("cell", cell_to_refine)
        .groupBy(*point_keys, "cell")
        .agg(*sum_aggs, F.min("nearest").alias("nearest"))
    )
