"""Tests for physical plan properties that affect performance at scale but are not visible in query results."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.market import dashboards, jobs, trends
from rentloom.market.data import MarketData
from rentloom.operators.joins import null_safe_join
from rentloom.operators.polygons import with_containing_polygon
from rentloom.plans.ingest import deduplicate_crawl_listings, flatten_pages
from rentloom.plans.jobs import rent_summary_preview
from rentloom.session import session_settings
from tests.comparing import assert_same_table


@pytest.fixture(scope="module")
def data(spark, tiny_dir) -> MarketData:
    return MarketData(spark, tiny_dir)


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_staging_avoids_shuffles_and_pushes_down_time_filters(data, plan_of):
    recent_df = data.staged.filter("loaded_at >= TIMESTAMP_NTZ '2025-01-01'")
    assert count_shuffles(plan_of(recent_df)) == 0
    assert "Python" not in plan_of(recent_df)
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(loaded_at",
        plan_of(recent_df, "formatted"),
    )


def test_summary_uses_one_shuffle_and_prunes_unused_columns(spark, tiny_dir, plan_of):
    summary_df = rent_summary_preview(spark, tiny_dir)
    assert count_shuffles(plan_of(summary_df)) == 1
    assert "created_date" not in plan_of(summary_df, "formatted")


def test_pages_are_parsed_once_and_bodies_are_not_shuffled(data, plan_of):
    plan = plan_of(
        deduplicate_crawl_listings(flatten_pages(data.table("listing_pages")))
    )
    # Two of the three from_json calls are the fallback for pages whose edges do not match the schema.
    assert plan.count("from_json") == 3
    assert count_shuffles(plan) == 1
    assert "body" not in plan.partition("Generate")[0]


def test_per_listing_steps_share_one_shuffle_after_daily_deduplication(data, plan_of):
    for df in (data.monthly, data.latest, trends.detect_price_changes(data.daily)):
        assert count_shuffles(plan_of(df)) == 2


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, data, plan_of, tmp_path):
    raw_df = data.table("raw_listings")
    duplicates_df = (
        raw_df.limit(1)
        .withColumn("copy", F.explode(F.expr("sequence(1, 20000)")))
        .drop("copy")
    )
    raw_df.union(duplicates_df).write.parquet(str(tmp_path / "raw_listings.parquet"))
    skewed_data = MarketData(spark, str(tmp_path))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(skewed_data.daily).partition("Exchange ")[2],
    )
    assert_same_table(skewed_data.latest, data.latest)


def test_cheapest_listings_applies_top_ten_limit_before_shuffle(
    spark, tiny_dir, plan_of
):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        plan_of(jobs.cheapest_listings(spark, tiny_dir)),
    )


def test_cube_shuffles_only_subtotals_after_explode(data, plan_of):
    plan = plan_of(dashboards.build_rent_cube(data.with_city(data.daily)))
    post_explode_plan = plan.partition("Generate")[0]
    assert (count_shuffles(plan), count_shuffles(post_explode_plan)) == (3, 1)
    assert not re.search(r"Exchange .*listing_id", post_explode_plan)


def test_cube_does_not_aggregate_by_listing_after_explode(data, plan_of):
    post_explode_plan = plan_of(
        dashboards.build_rent_cube(data.with_city(data.daily))
    ).partition("Generate")[0]
    assert "HashAggregate" in post_explode_plan
    assert "listing_id" not in post_explode_plan


def test_point_in_polygon_join_does_not_shuffle_points(data, plan_of):
    joined_df = with_containing_polygon(
        data.table("short_stay_listings"), data.areas, "postal_fsa"
    )
    assert count_shuffles(plan_of(joined_df).partition("BroadcastExchange")[0]) == 0


def test_skew_join_splits_hot_key_when_aggregate_is_too_large_to_broadcast(
    spark, plan_of
):
    large_cluster_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    with session_settings(spark, large_cluster_conf):
        joined_df = null_safe_join(
            skewed_df, skewed_df.groupBy("key").agg(F.count("*")), ["key"]
        )
        joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)
