"""Short-stay supply metrics: density, break-even nights, host concentration and hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.operators.components import with_connected_component
from rentloom.operators.joins import null_safe_join
from rentloom.operators.numbering import with_row_id
from rentloom.operators.quantiles import exact_median
from rentloom.operators.scratch import materialize

CELLS_PER_DEGREE = 256


def build_density_panel(
    stays: DataFrame, monthly_listings: DataFrame, areas: DataFrame
) -> DataFrame:
    """Build a panel of short-stay density, long-term supply and rent for every postal area and observed month."""
    keys = ["postal_fsa", "month_start"]
    stay_stats = stays.groupBy(*keys).agg(
        F.count("*").alias("stay_count"),
        F.count_if("is_entire_home").alias("entire_home_count"),
    )
    rent_stats = exact_median(
        monthly_listings, keys, "rent", "median_rent", "listing_count"
    )
    # Keep rows outside the known areas at this stage, because their months must also appear in the panel.
    area_month_stats = materialize(
        stay_stats.join(rent_stats, keys, "full"), "area-months"
    )
    months = area_month_stats.agg(F.collect_set("month_start")).scalar()
    return (
        areas.withColumn("months", months)
        .select("postal_fsa", "dwellings", F.explode("months").alias("month_start"))
        .join(area_month_stats, keys, "left")
        .fillna(0, ["stay_count", "entire_home_count", "listing_count"])
        .withColumn(
            "stays_per_1000",
            F.expr("if(dwellings > 0, 1000 * stay_count / dwellings, NULL)"),
        )
        .select(
            *keys,
            "stay_count",
            "entire_home_count",
            "stays_per_1000",
            "listing_count",
            "median_rent",
        )
    )


def compute_breakeven_nights(
    stays: DataFrame, monthly_listings: DataFrame
) -> DataFrame:
    """Compute the entire-home nights needed to earn one month's rent, by month, area and bedroom count."""
    keys = ["month_start", "postal_fsa", "bedrooms"]
    entire_homes = (
        stays.filter("is_entire_home").select(*keys, "nightly_price").dropna()
    )
    long_term_listings = (
        monthly_listings.filter("property_group != 'room'")
        .select(*keys, "rent")
        .dropna()
    )
    stay_stats = exact_median(
        entire_homes, keys, "nightly_price", "median_nightly_price", "stay_count"
    )
    rent_stats = exact_median(
        long_term_listings, keys, "rent", "median_rent", "listing_count"
    )
    return stay_stats.join(rent_stats, keys).selectExpr(
        *keys,
        *("stay_count", "listing_count", "median_nightly_price", "median_rent"),
        "median_rent / median_nightly_price AS breakeven_nights",
    )


def compute_host_concentration(stays: DataFrame) -> DataFrame:
    """Summarize entire homes by host for each city and month, with the Herfindahl index as ``concentration``."""
    homes_per_host = (
        stays.filter("is_entire_home AND city_id IS NOT NULL AND host_id IS NOT NULL")
        .groupBy("city_id", "month_start", "host_id")
        .agg(F.count("*").alias("homes"))
    )
    return homes_per_host.groupBy("city_id", "month_start").agg(
        F.sum("homes").alias("home_count"),
        F.count("*").alias("host_count"),
        F.expr("sum(if(homes > 1, homes, 0))").alias("multi_host_homes"),
        F.min_by("host_id", F.struct(-F.col("homes"), "host_id")).alias("top_host_id"),
        F.max("homes").alias("top_host_homes"),
        F.expr("sum(pow(homes, 2)) / pow(sum(homes), 2)").alias("concentration"),
    )


def find_hotspots(stays: DataFrame, density_factor: int = 2) -> DataFrame:
    """Find each month's high-density grid cells and group them into connected components (8-connectivity)."""
    cell_keys = ["month_start", "cell_x", "cell_y"]
    x, y = (
        F.floor(F.col(name) * CELLS_PER_DEGREE).cast("int")
        for name in ("longitude", "latitude")
    )
    stays_by_cell = (
        stays.filter("longitude IS NOT NULL")
        .withColumns({"cell_x": x, "cell_y": y})
        .groupBy(*cell_keys)
    )
    cells = with_row_id(stays_by_cell.agg(F.count("*").alias("stay_count")), "node")
    month_totals = cells.groupBy("month_start").agg(
        F.count("*").alias("all_cells"), F.sum("stay_count").alias("all_stays")
    )
    dense_cells = null_safe_join(cells, month_totals, ["month_start"]).filter(
        f"stay_count * all_cells >= {density_factor} * all_stays"
    )

    # Adjacency is symmetric, so four of the eight neighbour offsets cover every edge.
    offsets = F.array(
        *(
            F.expr(f"struct({dx} AS dx, {dy} AS dy)")
            for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
        )
    )
    neighbours = dense_cells.select("*", F.inline(offsets)).selectExpr(
        "node AS source",
        "month_start",
        "cell_x + dx AS cell_x",
        "cell_y + dy AS cell_y",
    )
    labelled_cells = with_connected_component(
        dense_cells,
        neighbours.join(
            dense_cells.selectExpr("node AS target", *cell_keys), cell_keys
        ),
    )
    hotspot_stats = labelled_cells.groupBy("component").agg(
        F.min(F.expr("struct(cell_x AS hotspot_x, cell_y AS hotspot_y)")).alias(
            "corner"
        ),
        F.count("*").alias("hotspot_cells"),
        F.sum("stay_count").alias("hotspot_stays"),
    )
    cells_with_stats = null_safe_join(labelled_cells, hotspot_stats, ["component"])
    return cells_with_stats.select(
        *cell_keys, "stay_count", "corner.*", "hotspot_cells", "hotspot_stays"
    )
