"""Time series analyses of rents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentloom.functions.dates import to_month_index
from rentloom.operators.joins import null_safe_join
from rentloom.operators.ordered import log_bucket, with_running_sums
from rentloom.operators.quantiles import exact_median
from rentloom.operators.scratch import materialize


def compute_monthly_medians(monthly: DataFrame) -> DataFrame:
    """Compute the listing count and exact median rent per city, bedroom count and month."""
    valid_rows = monthly.filter("city_id IS NOT NULL AND bedrooms IS NOT NULL")
    return exact_median(
        valid_rows,
        ["city_id", "bedrooms", "month_start"],
        "rent",
        "median_rent",
        "listing_count",
    )


def compute_median_trend(monthly: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute monthly median rents with month-over-month and year-over-year ratios.

    A ratio is null if there is no median exactly one month or one year earlier, respectively.
    """
    series_window = Window.partitionBy("city_id", "bedrooms").orderBy("month_number")

    def ratio_to_prior(lag_months: int) -> Column:
        return F.col("median_rent") / F.max("median_rent").over(
            series_window.rangeBetween(-lag_months, -lag_months)
        )

    return (
        compute_monthly_medians(monthly)
        .withColumn("month_number", to_month_index("month_start"))
        .withColumns(
            {"month_ratio": ratio_to_prior(1), "year_ratio": ratio_to_prior(12)}
        )
        .join(cities.select("city_id", "city_name"), "city_id", "left")
        .select(
            "city_id",
            "city_name",
            "bedrooms",
            "month_start",
            "listing_count",
            "median_rent",
            "month_ratio",
            "year_ratio",
        )
    )


def compute_rolling_area_stats(daily: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute supply and mean rent over the trailing ``window_days`` for every postal area and calendar day.

    An observation counts towards ``listing_count`` only until the listing's next observation in the area, so a
    plain sum counts each listing once per day. Observations are pre-aggregated before being exploded into days.
    """
    next_date = F.lead("full_date").over(
        Window.partitionBy("listing_id", "postal_fsa").orderBy("full_date")
    )
    daily_totals = (
        daily.withColumn(
            "days_standing",
            F.least(F.datediff(next_date, "full_date"), F.lit(window_days)),
        )
        .groupBy("postal_fsa", "full_date", "days_standing")
        .agg(F.count("*").alias("rows"), F.sum("rent").alias("rent_sum"))
    )
    daily_totals = materialize(daily_totals, "sightings")
    rolling_stats = (
        daily_totals.withColumn("age", F.explode(F.lit(list(range(window_days)))))
        .groupBy("postal_fsa", F.date_add("full_date", "age").alias("calendar_date"))
        .agg(
            F.sum("rows").alias("observation_count"),
            F.expr("sum(if(age < days_standing, rows, 0))").alias("listing_count"),
            F.expr("sum(rent_sum) / sum(rows)").alias("avg_rent"),
            F.max("full_date").alias("last_load_date"),
        )
    )
    date_range = daily_totals.agg(
        F.sequence(F.min("full_date"), F.max("full_date"))
    ).scalar()
    areas = (
        daily_totals.filter("postal_fsa IS NOT NULL").select("postal_fsa").distinct()
    )
    date_spine = areas.withColumn("days", date_range).select(
        "postal_fsa", F.explode("days").alias("calendar_date")
    )
    return date_spine.join(rolling_stats, date_spine.columns, "left").fillna(
        0, ["observation_count", "listing_count"]
    )


def compute_fixed_basket_index(monthly: DataFrame) -> DataFrame:
    """Compute a monthly Laspeyres rent index per city, weighted by the listing mix of its first month (= 100)."""
    stratum_keys = ["city_id", "postal_fsa", "property_group", "bedrooms"]
    # Aggregate to one row per stratum and month, so window sizes are bounded by the number of areas and months.
    strata = (
        monthly.filter("city_id IS NOT NULL AND bedrooms IS NOT NULL")
        .groupBy(*stratum_keys, "month_start")
        .agg(F.count("*").alias("listings"), F.avg("rent").alias("mean_rent"))
        .withColumn(
            "is_base",
            F.col("month_start")
            == F.min("month_start").over(Window.partitionBy("city_id")),
        )
    )

    def sum_base_month(column: str, *keys: str) -> Column:
        return F.sum(F.when(F.col("is_base"), F.col(column))).over(
            Window.partitionBy(*keys)
        )

    weighted = strata.withColumns(
        {
            "weight": sum_base_month("listings", *stratum_keys),
            "base_rent": sum_base_month("mean_rent", *stratum_keys),
            "city_weight": sum_base_month("listings", "city_id"),
        }
    )
    return weighted.groupBy("city_id", "month_start").agg(
        F.count("weight").alias("matched_strata"),
        F.expr("100 * (sum(weight * mean_rent) / sum(weight * base_rent))").alias(
            "rent_index"
        ),
        F.expr("coalesce(sum(weight), 0) / max(city_weight)").alias("base_coverage"),
    )


def compute_distribution_shift(daily: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the rents of each city's consecutive loads."""
    load_keys = ["city_id", "full_date"]
    frequencies = (
        daily.filter("city_id IS NOT NULL")
        .groupBy(*load_keys, "rent")
        .agg(F.count("*").alias("rows"))
    )
    frequencies = materialize(frequencies, "rent-frequencies")

    city_window = Window.partitionBy("city_id").orderBy("full_date")
    load_stats = frequencies.groupBy(*load_keys).agg(
        F.sum("rows").alias("listing_count"),
        F.expr("sum(rent * rows) / sum(rows)").alias("mean_rent"),
    )
    next_load_dates = load_stats.select(
        *load_keys, F.lead("full_date").over(city_window).alias("next_date")
    )
    # Each load is used in two comparisons: as "now" on its own date and as "before" on the next load date.
    samples_sql = """array(
        struct(full_date, rows AS now, 0L AS before), struct(next_date AS full_date, 0L AS now, rows AS before))"""
    paired_counts = (
        null_safe_join(frequencies, next_load_dates, load_keys)
        .selectExpr("city_id", "rent", f"inline({samples_sql})")
        .groupBy(*load_keys, "rent")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cdf_diff = F.expr(
        "abs(try_divide(running_now, total_now) - try_divide(running_before, total_before))"
    )
    cumulative_counts = with_running_sums(
        paired_counts, load_keys, "rent", ["now", "before"], log_bucket("rent")
    )
    ks_distances = cumulative_counts.groupBy(*load_keys).agg(
        F.max(cdf_diff).alias("ks_distance")
    )

    with_previous_load = load_stats.select(
        *load_keys,
        F.lag("full_date").over(city_window).alias("previous_date"),
        "listing_count",
        F.lag("listing_count").over(city_window).alias("previous_count"),
        (F.col("mean_rent") / F.lag("mean_rent").over(city_window)).alias("mean_ratio"),
    )
    return (
        with_previous_load.filter("previous_date IS NOT NULL")
        .join(ks_distances, load_keys)
        .select(
            *load_keys,
            "previous_date",
            "listing_count",
            "previous_count",
            "ks_distance",
            "mean_ratio",
        )
    )


def detect_price_changes(daily: DataFrame) -> DataFrame:
    """Return every change in a listing's rent, with the number of days at the previous rent."""
    listing_window = Window.partitionBy("listing_id").orderBy("full_date")
    with_old_rent = daily.select(
        "listing_id",
        "full_date",
        "rent",
        F.lag("rent").over(listing_window).alias("old_rent"),
    )
    # Keep each listing's first row as change 0 until the final filter, so the first real change can reference it.
    changes = with_old_rent.filter("NOT rent <=> old_rent").select(
        "listing_id",
        "full_date",
        (F.row_number().over(listing_window) - 1).alias("change_no"),
        "old_rent",
        F.col("rent").alias("new_rent"),
        F.expr("rent / old_rent").alias("change_ratio"),
        (F.col("rent") / F.first("rent").over(listing_window)).alias("ratio_to_first"),
        F.datediff("full_date", F.lag("full_date").over(listing_window)).alias(
            "days_at_old_rent"
        ),
    )
    return changes.filter("change_no > 0")
