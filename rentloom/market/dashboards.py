"""Precomputed dashboard aggregates: the rent cube, budget bands and correlations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.functions.ranges import safe_divide
from rentloom.operators.joins import null_safe_join
from rentloom.operators.quantiles import compute_average_ranks
from rentloom.operators.scratch import materialize
from rentloom.sources.store import Table

DASHBOARD_CUBE = Table("mart", "rent_dashboard_cube")

# Maps each cube dimension to the bit set in total_mask when that dimension is rolled up.
CUBE_DIMENSIONS = {"month_start": 8, "city_id": 4, "property_group": 2, "bedrooms": 1}
CORRELATED_MEASURES = ("beds_avg", "bath_avg", "size_avg", "images_count")


def build_rent_cube(daily: DataFrame) -> DataFrame:
    """Compute observation counts, exact listing counts and mean rents for every grouping set of ``CUBE_DIMENSIONS``.

    ``cube`` with a distinct count would shuffle every row 16 times. Instead, rows are repartitioned once by
    listing, so each listing is counted within one task and only partial aggregates are shuffled again. Only a
    listing's first cell in each subtotal is counted, so tasks keep no state per (listing, subtotal) pair.
    """
    observations = daily.withColumn("month_start", month_start("full_date")).select(
        "listing_id",
        *CUBE_DIMENSIONS,
        "rent",
        safe_divide("rent", "size_avg").alias("rent_per_sqft"),
    )
    partial_aggs = {
        "observations": F.count("*"),
        "rent_sum": F.sum("rent"),
        "sized": F.count("rent_per_sqft"),
        "per_sqft_sum": F.sum("rent_per_sqft"),
    }
    preceding_window = (
        Window.partitionBy("listing_id")
        .orderBy(*CUBE_DIMENSIONS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Two cells roll up into the same subtotal if its mask covers every dimension on which they differ.
    diff_mask_sql = " + ".join(
        f"if(cell.{dim} <=> {dim}, 0, {bit})" for dim, bit in CUBE_DIMENSIONS.items()
    )
    is_first_cell = F.expr("NOT exists(differences, axes -> axes & total_mask = axes)")
    cells = (
        observations.repartition("listing_id")
        .groupBy("listing_id", *CUBE_DIMENSIONS)
        .agg(*(agg_expr.alias(name) for name, agg_expr in partial_aggs.items()))
        .withColumn(
            "earlier_cells",
            F.collect_list(F.struct(*CUBE_DIMENSIONS)).over(preceding_window),
        )
        .withColumn(
            "differences",
            F.expr(
                f"array_distinct(transform(earlier_cells, cell -> {diff_mask_sql}))"
            ),
        )
    )
    return (
        cells.withColumn(
            "total_mask", F.explode(F.lit(list(range(2 ** len(CUBE_DIMENSIONS)))))
        )
        .withColumns(
            {
                dim: F.expr(f"if(total_mask & {bit} = 0, {dim}, NULL)")
                for dim, bit in CUBE_DIMENSIONS.items()
            }
        )
        .groupBy("total_mask", *CUBE_DIMENSIONS)
        .agg(
            *(F.sum(name).alias(name) for name in partial_aggs),
            F.count_if(is_first_cell).alias("listing_count"),
        )
        .selectExpr(
            "total_mask",
            *CUBE_DIMENSIONS,
            "observations AS observation_count",
            "listing_count",
            "rent_sum / observations AS avg_rent",
            "try_divide(per_sqft_sum, sized) AS avg_rent_per_sqft",
        )
    )


def count_by_budget_band(
    daily: DataFrame, width: int = 250, max_band_start: int = 10_000
) -> DataFrame:
    """Count listings per load date, city and budget band, both by rent range overlap and by rent midpoint."""

    def to_band(amount_sql: str) -> Column:
        return F.expr(
            f"int(floor(least(greatest({amount_sql}, 0), {max_band_start}) / {width})) * {width}"
        )

    # Pre-aggregate identical ranges so that bands are exploded once per range rather than once per listing.
    range_counts = daily.groupBy(
        "full_date",
        "city_id",
        to_band("coalesce(rent_min, rent_max)").alias("first_band"),
        to_band("coalesce(rent_max, rent_min)").alias("last_band"),
        to_band("rent").alias("centre_band"),
    ).agg(F.count("*").alias("listings"))
    exploded = range_counts.withColumn(
        "band_start", F.explode(F.sequence("first_band", "last_band", F.lit(width)))
    )
    return exploded.groupBy("full_date", "city_id", "band_start").agg(
        F.sum("listings").alias("listing_count"),
        F.expr("sum(if(band_start = centre_band, listings, 0))").alias("centred_count"),
    )


def compute_rent_correlations(latest: DataFrame, min_pairs: int = 3) -> DataFrame:
    """Compute each measure's Pearson and Spearman correlation with rent per city, or null where undefined."""
    keys = ["city_id", "measure_name"]
    measure_cols = [F.col(name).cast("double") for name in CORRELATED_MEASURES]
    measures = materialize(
        latest.filter("city_id IS NOT NULL").select("city_id", "rent", *measure_cols),
        "measures",
    )
    pairs = measures.unpivot(
        ["city_id", "rent"], list(CORRELATED_MEASURES), "measure_name", "value"
    )
    non_null_pairs = pairs.filter("value IS NOT NULL")
    for column in ("value", "rent"):
        pairs = null_safe_join(
            pairs,
            compute_average_ranks(non_null_pairs, keys, column, f"{column}_rank"),
            [*keys, column],
            "left",
        )

    def correlation(x: str, y: str) -> Column:
        non_null_filter = "FILTER (WHERE value IS NOT NULL)"
        has_variance = f"min(value) < max(value) AND min(rent) {non_null_filter} < max(rent) {non_null_filter}"
        coefficient = f"covar_pop({x}, {y}) / (stddev_pop({x}) * stddev_pop({y}) {non_null_filter})"
        return F.expr(
            f"if(count(value) >= {min_pairs} AND {has_variance}, greatest(-1, least(1, {coefficient})), NULL)"
        )

    return pairs.groupBy(*keys).agg(
        F.count("value").alias("pair_count"),
        correlation("value", "rent").alias("pearson"),
        correlation("value_rank", "rent_rank").alias("spearman"),
    )
