"""Listing supply analyses: change data capture, inventory flows and time on market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentloom.operators.scratch import materialize
from rentloom.sources.store import Table

CHANGE_LOG = Table("mart", "load_changes")

TRACKED_COLUMNS = (
    "rent",
    "beds_avg",
    "bath_avg",
    "size_avg",
    "property_group",
    "postal_code",
)
# Loads are roughly weekly, so a listing can be absent from two in a row and remain in the same spell.
MAX_GAP_DAYS = 21


def build_change_log(daily: DataFrame) -> DataFrame:
    """Derive listing inserts, updates and deletes by diffing the snapshots of consecutive load dates."""
    tracked_values = F.struct(*TRACKED_COLUMNS)
    is_unchanged = tracked_values.eqNullSafe(
        F.lag(tracked_values).over(
            Window.partitionBy("listing_id").orderBy("full_date")
        )
    )
    observations = _with_adjacent_load_presence(
        daily.select(
            "listing_id", "full_date", *TRACKED_COLUMNS, is_unchanged.alias("is_same")
        )
    )
    upsert_type = F.when(~F.col("was_there"), "insert").when(
        ~F.col("is_same"), "update"
    )
    events_sql = """array(
        struct(full_date, arrival AS change_type), struct(gone_on AS full_date, 'delete' AS change_type))"""
    return (
        observations.withColumn("arrival", upsert_type)
        .selectExpr("listing_id", *TRACKED_COLUMNS, f"inline({events_sql})")
        .filter("full_date IS NOT NULL AND change_type IS NOT NULL")
        .select("full_date", "listing_id", "change_type", *TRACKED_COLUMNS)
    )


def compute_area_supply_flows(daily: DataFrame) -> DataFrame:
    """Count active, new, returned and removed listings per load date and postal area."""
    observations = _with_adjacent_load_presence(
        daily.select("listing_id", "full_date", "postal_fsa")
    )
    events_sql = "array(struct(full_date, true AS is_present), struct(gone_on AS full_date, false AS is_present))"
    return (
        observations.selectExpr(
            "postal_fsa", "is_first", "was_there", f"inline({events_sql})"
        )
        .filter("full_date IS NOT NULL")
        .groupBy("full_date", "postal_fsa")
        .agg(
            F.count_if("is_present").alias("active_count"),
            F.expr("count_if(is_present AND is_first)").alias("new_count"),
            F.expr("count_if(is_present AND NOT is_first AND NOT was_there)").alias(
                "returned_count"
            ),
            F.expr("count_if(NOT is_present)").alias("removed_count"),
        )
    )


def build_market_spells(
    daily: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Sessionize each listing's observations into spells. A spell is open if it could continue after the last load."""
    spells = (
        _with_spell_number(daily, max_gap_days)
        .groupBy("listing_id", "spell_no")
        .agg(
            F.min_by("property_group", "full_date").alias("property_group"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            F.expr("datediff(max(full_date), min(full_date)) + 1").alias(
                "days_on_market"
            ),
            F.count("*").alias("dates_seen"),
            F.min_by("rent", "full_date").alias("first_rent"),
            F.max_by("rent", "full_date").alias("last_rent"),
        )
    )
    spells = materialize(spells, "spells")
    last_load_date = spells.agg(F.max("last_date")).scalar()
    return spells.withColumn(
        "is_open", F.datediff(last_load_date, "last_date") <= max_gap_days
    )


def estimate_survival_curves(market_spells: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of time on market per property group, treating open spells as censored."""
    duration_counts = market_spells.groupBy("property_group", "days_on_market").agg(
        F.count_if(~F.col("is_open")).alias("ended_count"),
        F.count_if("is_open").alias("censored_count"),
    )
    group_window = Window.partitionBy("property_group")
    at_risk = F.sum(F.expr("ended_count + censored_count")).over(
        group_window.orderBy(F.desc("days_on_market"))
    )
    # The log is undefined when every at-risk spell ends, which can only happen at a group's longest duration.
    survival = F.exp(
        F.sum(F.log1p(F.expr("-ended_count / at_risk"))).over(
            group_window.orderBy("days_on_market")
        )
    )
    return duration_counts.withColumn("at_risk", at_risk).select(
        *(
            "property_group",
            "days_on_market",
            "at_risk",
            "ended_count",
            "censored_count",
        ),
        F.when(F.expr("ended_count = at_risk"), 0.0)
        .otherwise(survival)
        .alias("survival"),
    )


def compare_exit_rates_by_price_cut(
    daily: DataFrame, max_gap_days: int = MAX_GAP_DAYS
) -> DataFrame:
    """Compare exit rates with and without a prior price cut, per property group and week on the market.

    An exit is the last observation of a spell. ``exit_ratio`` is the ratio of the two rates within a week, and
    ``pooled_ratio`` is the Mantel-Haenszel ratio over all weeks of the group. Observations within
    ``max_gap_days`` of the last load are excluded because their spell could still continue.
    """
    spell_window = Window.partitionBy("listing_id", "spell_no").orderBy("full_date")
    with_cut_flag = _with_spell_number(daily, max_gap_days).withColumn(
        "cuts", F.col("rent") < F.lag("rent").over(spell_window)
    )
    observations = with_cut_flag.select(
        F.first("property_group").over(spell_window).alias("property_group"),
        F.floor(F.datediff("full_date", F.first("full_date").over(spell_window)) / 7)
        .cast("int")
        .alias("weeks_listed"),
        "full_date",
        (F.count_if("cuts").over(spell_window) > 0).alias("is_cut"),
        F.lead("full_date").over(spell_window).isNull().alias("is_exit"),
    )
    daily_counts = materialize(
        observations.groupBy(*observations.columns).count(), "exits"
    )
    uncensored = daily_counts.filter(
        F.datediff(daily_counts.agg(F.max("full_date")).scalar(), "full_date")
        > max_gap_days
    )

    count_conditions = {
        "cut_count": "is_cut",
        "cut_exits": "is_cut AND is_exit",
        "uncut_count": "NOT is_cut",
        "uncut_exits": "NOT is_cut AND is_exit",
    }
    weekly_counts = uncensored.groupBy("property_group", "weeks_listed").agg(
        *(
            F.expr(f"sum(if({condition}, count, 0)) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
    weighted_cut_exits = F.expr(
        "double(cut_exits) * uncut_count / (cut_count + uncut_count)"
    )
    weighted_uncut_exits = F.expr(
        "double(uncut_exits) * cut_count / (cut_count + uncut_count)"
    )
    group_window = Window.partitionBy("property_group")
    return weekly_counts.select(
        "*",
        F.try_divide(weighted_cut_exits, weighted_uncut_exits).alias("exit_ratio"),
        F.try_divide(
            F.sum(weighted_cut_exits).over(group_window),
            F.sum(weighted_uncut_exits).over(group_window),
        ).alias("pooled_ratio"),
    )


def _with_spell_number(daily: DataFrame, max_gap_days: int) -> DataFrame:
    listing_window = Window.partitionBy("listing_id").orderBy("full_date")
    is_gap = (
        F.datediff("full_date", F.lag("full_date").over(listing_window)) > max_gap_days
    )
    return daily.withColumn(
        "spell_no", (F.count_if(is_gap).over(listing_window) + 1).cast("int")
    )


def _with_adjacent_load_presence(daily: DataFrame) -> DataFrame:
    """Add columns describing each listing's presence in the previous and next loads.

    ``is_first`` marks its first observation, ``was_there`` is true if it was in the previous load, and
    ``gone_on`` is the next load date if it is absent from that load.
    """
    listing_window = Window.partitionBy("listing_id").orderBy("full_date")
    adjacent_dates = {
        "seen_before": F.lag("full_date").over(listing_window),
        "seen_next": F.lead("full_date").over(listing_window),
    }
    observations = materialize(daily.withColumns(adjacent_dates), "sightings")
    # One row per load date, so both the collected set and the broadcast table stay small.
    load_dates = (
        observations.agg(F.sort_array(F.collect_set("full_date")).alias("dates"))
        .select("dates", F.posexplode("dates").alias("load_no", "full_date"))
        .selectExpr(
            "full_date",
            "get(dates, load_no - 1) AS last_load",
            "get(dates, load_no + 1) AS next_load",
        )
    )
    return observations.join(F.broadcast(load_dates), "full_date").selectExpr(
        *daily.columns,
        "seen_before IS NULL AS is_first",
        "coalesce(seen_before = last_load, false) AS was_there",
        "if(seen_next <=> next_load, NULL, next_load) AS gone_on",
    )
