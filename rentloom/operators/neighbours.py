"""Exact k-nearest-neighbour search within one table, avoiding an all-pairs join in dense areas.

Three optimisations keep dense areas cheap without changing the result:

- Rows with identical coordinates form a site, which is searched once. Only its first k + 1 rows can be neighbours.
- Each site's search radius is limited to a distance known to contain enough neighbours, on a grid of that resolution.
- Where many sites are at a rounded distance of 0 metres, ties are broken by ID, so most are pruned by ID.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom.functions import geo
from rentloom.functions.geo import Point
from rentloom.operators.joins import null_safe_join
from rentloom.operators.numbering import with_row_id
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import top_n_per_key

SITES_PER_CELL = 32
# Any two points in the same cell at this level are less than half a metre apart.
_FINEST_LEVEL = geo.choose_grid_level(0.25)


def with_nearest_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    id_column: str,
    payload_columns: Sequence[str],
    k: int,
    radius_m: int,
) -> DataFrame:
    """Add ``neighbours``: the ``k`` nearest other rows with the same keys within ``radius_m``.

    The column is an array of structs of ``distance_m`` (rounded to metres), the unique ``id_column`` and the
    ``payload_columns``, sorted by those fields in that order. Rows must have valid ``longitude`` and
    ``latitude`` and non-null keys. The input is read twice.
    """
    site_keys = [*keys, "longitude", "latitude"]
    limit = k + 1
    members_df = (
        top_n_per_key(
            df.select(*site_keys, id_column, *payload_columns),
            site_keys,
            [id_column],
            limit,
            "_rank",
        )
        .groupBy(*site_keys)
        .agg(
            F.collect_list(F.struct(id_column, *payload_columns)).alias("members"),
            F.min(id_column).alias("first_member"),
        )
    )
    sites_df = with_row_id(members_df.withColumns(geo.to_cartesian(Point.of())), "site")

    site_pairs_df = _find_candidate_sites(sites_df, keys, limit, radius_m)
    pair_members_df = site_pairs_df.join(
        sites_df.selectExpr("site AS other_site", "members"), "other_site"
    )
    candidates_df = pair_members_df.select("site", "distance_m", F.inline("members"))
    nearest_df = (
        top_n_per_key(
            candidates_df, ["site"], ["distance_m", id_column], limit, "_rank"
        )
        .groupBy("site")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("distance_m", id_column, *payload_columns))
            ).alias("neighbours")
        )
    )
    site_neighbours_df = (
        sites_df.select("site", *site_keys).join(nearest_df, "site").drop("site")
    )
    excluding_self = F.filter(
        "neighbours", lambda neighbour: neighbour[id_column] != F.col(id_column)
    )
    return null_safe_join(df, site_neighbours_df, site_keys).withColumn(
        "neighbours", F.slice(excluding_self, 1, k)
    )


def _find_candidate_sites(
    sites_df: DataFrame, keys: Sequence[str], limit: int, radius_m: int
) -> DataFrame:
    """Pair each site with every ``other_site`` that may contain one of its nearest rows, with their ``distance_m``."""
    cell_keys = [*keys, "level", "cell"]
    levels = list(range(geo.choose_grid_level(radius_m), _FINEST_LEVEL + 1))
    indexed_df = sites_df.withColumn("level", F.explode(F.lit(levels)))
    indexed_df = indexed_df.withColumn(
        "cell", geo.grid_cell_id(Point.of(), F.col("level"))
    )
    cell_stats_df = indexed_df.groupBy(*cell_keys).agg(
        F.count("*").alias("sites"),
        F.sum(F.size("members")).alias("rows"),
        *geo.bounding_box(),
    )
    full_cells_df = materialize(cell_stats_df.filter(f"rows >= {limit}"), "full-cells")

    # If a cell has enough rows, the farthest corner of its bounding box bounds the search radius of its sites.
    radius_bound = geo.round_to_metres(geo.max_distance_to_bbox_m(Point.of()))
    search_bounds_df = (
        null_safe_join(indexed_df, full_cells_df, cell_keys)
        .groupBy("site")
        .agg(F.max("level").alias("level"), F.min(radius_bound).alias("reach_m"))
    )
    probes_df = sites_df.join(search_bounds_df, "site", "left").withColumns(
        {
            "level": F.coalesce("level", F.lit(levels[0])),
            "reach_m": F.least("reach_m", F.lit(radius_m)),
        }
    )

    # No probe searches at a finer level than the finest full cell, so finer levels can be pruned.
    is_dense = F.expr(
        f"level = {_FINEST_LEVEL} AND sites > {max(limit, SITES_PER_CELL)}"
    )
    max_level, any_dense = full_cells_df.agg(
        F.greatest(F.max("level"), F.lit(levels[0])), F.bool_or(is_dense)
    ).first()
    targets_df = indexed_df.filter(F.col("level") <= max_level)
    if not any_dense:
        return _join_site_pairs(
            _explode_neighbouring_cells(probes_df, F.col("reach_m")),
            targets_df,
            cell_keys,
        )
    dense_cells_df = full_cells_df.filter(is_dense).select(*cell_keys)
    probes_df = materialize(
        probes_df.withColumn("cell", geo.grid_cell_id(Point.of(), F.col("level"))),
        "probes",
    )
    sparse_df, tied_df = (
        null_safe_join(probes_df, dense_cells_df, cell_keys, how)
        for how in ("left_anti", "left_semi")
    )
    sparse_pairs_df = _join_site_pairs(
        _explode_neighbouring_cells(sparse_df, F.col("reach_m")), targets_df, cell_keys
    )
    return sparse_pairs_df.union(
        _join_site_pairs(
            tied_df,
            _find_tie_break_candidates(sites_df, tied_df, cell_keys, limit),
            cell_keys,
        )
    )


def _find_tie_break_candidates(
    sites_df: DataFrame, tied_df: DataFrame, cell_keys: Sequence[str], limit: int
) -> DataFrame:
    """For each cell in ``tied_df``, return the sites in or adjacent to it that could win the tie-break on ID.

    A site is pruned if its smallest ID is greater than that of each of the cell's first ``limit`` sites.
    """
    top_sites_df = top_n_per_key(tied_df, cell_keys, ["first_member"], limit, "_rank")
    id_cutoffs_df = top_sites_df.groupBy(*cell_keys).agg(
        F.max("first_member").alias("last_wanted")
    )
    adjacent_df = _explode_neighbouring_cells(
        sites_df.withColumn("level", F.lit(_FINEST_LEVEL)), F.lit(0)
    )
    return adjacent_df.join(id_cutoffs_df.hint("merge"), cell_keys).filter(
        "first_member <= last_wanted"
    )


def _explode_neighbouring_cells(
    sites_df: DataFrame, rounded_radius_m: Column
) -> DataFrame:
    cells = geo.grid_cells_within_radius(
        Point.of(), rounded_radius_m + (0.5 + geo.DISTANCE_TOLERANCE_M), F.col("level")
    )
    return sites_df.withColumn("cell", F.explode(cells))


def _join_site_pairs(
    probes_df: DataFrame, targets_df: DataFrame, cell_keys: Sequence[str]
) -> DataFrame:
    others_df = targets_df.selectExpr(
        *cell_keys, *(f"{axis} AS other_{axis}" for axis in "xyz"), "site AS other_site"
    )
    return (
        probes_df.select("site", *cell_keys, "x", "y", "z", "reach_m")
        # Force a sort-merge join: Spark's size estimates ignore the explode on both sides, so a broadcast is unsafe.
        .join(others_df.hint("merge"), cell_keys)
        .withColumn(
            "distance_m", geo.round_to_metres(geo.cartesian_distance_m("other_"))
        )
        .filter("distance_m <= reach_m")
        .select("site", "distance_m", "other_site")
    )
