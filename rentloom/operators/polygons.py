"""Point-in-polygon lookup using a grid index, implemented with equi-joins and array expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.operators.scratch import materialize

# Each polygon is indexed at a resolution where it spans 2 to 16 cells, so one huge polygon among many
# small ones neither explodes into millions of cells nor forces a coarse grid on the others.
_GRID_STEP = 8
_MIN_CELLS_ACROSS = 2
_MIN_EXTENT = 1e-6


def with_containing_polygon(
    points_df: DataFrame, polygons_df: DataFrame, label_column: str
) -> DataFrame:
    """Add ``label_column`` from the polygon that contains each point, or null if there is none.

    Points have ``longitude`` and ``latitude``, treated as planar coordinates. A polygon's ``boundary`` is
    a closed ring of such points and need not be convex. Points on an edge count as inside. If several polygons
    match, the smallest label is used. The index is materialized so that Spark knows its size; if it is small
    enough to broadcast, the points are not shuffled.
    """
    bounded_df = polygons_df.select(
        label_column, "boundary", *_bounding_box()
    ).withColumn("cell_size", _cell_size())
    # Cell sizes are powers of the grid step, so there are at most a dozen to collect.
    cell_sizes = [
        size for (size,) in bounded_df.select("cell_size").distinct().collect()
    ]
    result_df = points_df.withColumn(
        label_column, F.lit(None).cast(polygons_df.schema[label_column].dataType)
    )
    for size in cell_sizes:
        index_df = materialize(
            _build_grid_index(
                bounded_df.filter(F.col("cell_size") == size), label_column
            ),
            "polygon-index",
        )
        cell_x = F.floor(F.col("longitude") / size)
        cell_y = F.floor(F.col("latitude") / size)
        in_cell = (cell_x == F.col("_x")) & (cell_y == F.col("_y"))
        matched_label = F.array_min(
            F.filter(
                "_candidates", lambda candidate: _contains_point(candidate["edges"])
            )[label_column]
        )
        result_df = (
            result_df.join(index_df, in_cell, "left")
            .withColumn(label_column, F.least(label_column, matched_label))
            .drop(*index_df.columns)
        )
    return result_df


def _bounding_box() -> list[Column]:
    return [
        F.array_min("boundary.longitude").alias("west"),
        F.array_max("boundary.longitude").alias("east"),
        F.array_min("boundary.latitude").alias("south"),
        F.array_max("boundary.latitude").alias("north"),
    ]


def _cell_size() -> Column:
    extent = F.greatest(
        F.expr("east - west"), F.expr("north - south"), F.lit(_MIN_EXTENT)
    )
    return F.pow(
        F.lit(_GRID_STEP), F.floor(F.log(float(_GRID_STEP), extent / _MIN_CELLS_ACROSS))
    )


def _build_grid_index(polygons_df: DataFrame, label_column: str) -> DataFrame:
    """Return the candidate polygons for each grid cell, keeping only the edges that overlap the cell's grid row."""
    # Orient edges south to north so that adjacent polygons agree on which side of a shared edge a nearby point lies.
    edges = F.expr("""transform(boundary, (corner, i) -> sort_array(transform(
               array(corner, boundary[(i + 1) % size(boundary)]),
               point -> named_struct('y', point.latitude, 'x', point.longitude))))""")
    grid_rows_df = polygons_df.withColumn("edges", edges).withColumn(
        "_y",
        F.expr("explode(sequence(floor(south / cell_size), floor(north / cell_size)))"),
    )
    cells_df = grid_rows_df.selectExpr(
        label_column,
        "_y",
        "explode(sequence(floor(west / cell_size), floor(east / cell_size))) AS _x",
        """transform(
               filter(edges, edge -> floor(edge[0].y / cell_size) <= _y AND _y <= floor(edge[1].y / cell_size)),
               edge -> named_struct('x0', edge[0].x, 'y0', edge[0].y, 'x1', edge[1].x, 'y1', edge[1].y)) AS edges""",
    )
    return cells_df.groupBy("_x", "_y").agg(
        F.collect_list(F.struct(label_column, "edges")).alias("_candidates")
    )


def _contains_point(edges: Column) -> Column:
    """Ray casting test: true if an eastward ray from the point crosses an odd number of edges, or it lies on one."""
    x, y = F.col("longitude"), F.col("latitude")

    def cross_product(edge: Column) -> Column:
        return (edge["x1"] - edge["x0"]) * (y - edge["y0"]) - (
            edge["y1"] - edge["y0"]
        ) * (x - edge["x0"])

    def ray_crosses_edge(edge: Column) -> Column:
        return (edge["y0"] <= y) & (y < edge["y1"]) & (cross_product(edge) > 0)

    def is_on_edge(edge: Column) -> Column:
        in_x_range = x.between(
            F.least(edge["x0"], edge["x1"]), F.greatest(edge["x0"], edge["x1"])
        )
        return (
            y.between(edge["y0"], edge["y1"]) & in_x_range & (cross_product(edge) == 0)
        )

    return (F.size(F.filter(edges, ray_crosses_edge)) % 2 == 1) | F.exists(
        edges, is_on_edge
    )
