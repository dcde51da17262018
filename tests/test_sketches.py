"""Tests for sketch-based estimates against exact counts."""

from __future__ import annotations

from rentloom.market import sketches
from tests.comparing import rows_of


def test_distinct_count_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    daily_df = spark.range(900_000).selectExpr(
        "date_add(DATE '2024-01-01', int(id % 3)) AS full_date",
        "1L AS city_id",
        "string(id div 2) AS listing_id",
    )
    sketches_df = sketches.build_daily_sketches(daily_df)
    assert all(
        len(sketch) < 20_000 for (sketch,) in rows_of(sketches_df.select("listings"))
    )
    (year_row,) = (
        sketches.estimate_distinct_listings_by_period(sketches_df)
        .filter("grain = 'year'")
        .collect()
    )
    assert abs(year_row.approx_listings / 450_000 - 1) < 0.03


def test_finds_frequent_address_when_cardinality_exceeds_sketch_capacity(spark):
    street = "CASE WHEN id % 200 = 0 THEN '1 Busy St' WHEN id % 500 = 1 THEN '2 Quiet St' ELSE string(id) END"
    addresses_df = spark.range(400_000).selectExpr(
        f"{street} AS street", "'M5V1A1' AS postal_code"
    )
    ((street, postal_code, approx_count, total_count),) = rows_of(
        sketches.find_frequent_addresses(addresses_df)
    )
    assert (street, postal_code, total_count) == ("1 Busy St", "M5V1A1", 400_000)
    assert abs(approx_count - 2000) <= 0.0025 * total_count
