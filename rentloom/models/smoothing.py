"""Spatial smoothing of rents, to stabilise estimates for postal areas with few listings."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.ranges import MAX_BEDROOMS
from rentloom.operators.components import with_connected_component
from rentloom.operators.numbering import with_row_id

_SMOOTHED_SCHEMA = """
    postal_fsa string, bedrooms int, listing_count bigint, avg_rent double, neighbour_count int, smoothed_rent double"""


def smooth_area_rents(
    latest_df: DataFrame, areas_df: DataFrame, prior_weight: float = 5.0
) -> DataFrame:
    """Return the mean rent per postal area and bedroom count, shrunk towards that of neighbouring areas.

    The neighbours' smoothed mean is weighted as ``prior_weight`` additional listings. This gives a linear
    system with one equation per area, solved exactly for each connected component. Listings are
    aggregated by area first, so the solver's input does not grow with the number of listings.
    """
    area_stats_df = latest_df.groupBy("postal_fsa", "bedrooms").agg(
        F.count("*").alias("listing_count"), F.avg("rent").alias("avg_rent")
    )
    solver_input_df = (
        _with_neighbours_and_component(areas_df)
        .withColumn("bedrooms", F.explode(F.lit(list(range(MAX_BEDROOMS + 1)))))
        .join(area_stats_df, ["postal_fsa", "bedrooms"], "left")
        .fillna({"listing_count": 0})
    )

    def solve_component(pdf: pd.DataFrame) -> pd.DataFrame:
        degrees = pdf["neighbours"].map(len).to_numpy()
        counts = pdf["listing_count"]
        means = pdf["avg_rent"]
        result = pdf.assign(neighbour_count=degrees, smoothed_rent=means).drop(
            columns=["component", "neighbours"]
        )
        if len(pdf) == 1 or not counts.any():
            return result

        area_idx = np.repeat(np.arange(len(pdf)), degrees)
        neighbour_idx = pd.Index(pdf["postal_fsa"]).get_indexer(
            np.concatenate(pdf["neighbours"].to_list())
        )
        matrix = np.diag(counts + float(prior_weight))
        matrix[area_idx, neighbour_idx] = -prior_weight / degrees[area_idx]
        solution = np.linalg.solve(matrix, counts * means.fillna(0))
        # The exact solution lies between the min and max means, so clipping only removes floating-point error.
        return result.assign(smoothed_rent=solution.clip(means.min(), means.max()))

    return solver_input_df.groupBy("component", "bedrooms").applyInPandas(
        solve_component, _SMOOTHED_SCHEMA
    )


def _with_neighbours_and_component(areas_df: DataFrame) -> DataFrame:
    """Return each postal area with its ``neighbours`` (areas sharing a vertex) and its connected ``component``."""
    vertices_df = areas_df.select("postal_fsa", F.inline_outer("boundary"))
    vertex_areas_df = vertices_df.groupBy("longitude", "latitude").agg(
        F.collect_set("postal_fsa").alias("meeting")
    )
    adjacency_df = (
        vertices_df.join(vertex_areas_df, ["longitude", "latitude"], "left")
        .groupBy("postal_fsa")
        .agg(
            F.array_except(
                F.flatten(F.collect_list("meeting")), F.array("postal_fsa")
            ).alias("neighbours")
        )
    )
    nodes_df = with_row_id(adjacency_df, "node")
    sources_df = nodes_df.selectExpr(
        "node AS source", "explode(neighbours) AS postal_fsa"
    )
    targets_df = nodes_df.selectExpr("node AS target", "postal_fsa")
    return with_connected_component(
        nodes_df, sources_df.join(targets_df, "postal_fsa")
    ).drop("node")
