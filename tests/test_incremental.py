"""Tests for incremental table merges and SCD Type 2 listing history."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from rentloom.plans import history, incremental, marts, warehouse
from rentloom.session import session_settings
from tests.builders import make_listing, staged
from tests.comparing import assert_same_rows, rows_of


def make_timestamp(day: int, hour: int = 6) -> datetime:
    return datetime(2025, 1, day, hour)


def test_listing_upsert_preserves_surrogate_key_and_ignores_stale_loads(spark, store):
    first_batch = [
        make_listing("m", name="m1", verified=True, loaded_at=make_timestamp(5)),
        make_listing("n", name="n0", loaded_at=None),
    ]
    second_batch = [
        make_listing("a", name="a1", loaded_at=make_timestamp(9)),
        make_listing("m", name="m2", loaded_at=make_timestamp(9)),
    ]
    late_batch = [
        make_listing("a", name="a0", loaded_at=None),
        make_listing("m", name="m0", loaded_at=make_timestamp(1)),
        make_listing("n", name="n1", loaded_at=make_timestamp(1)),
    ]
    for batch in (first_batch, second_batch, late_batch, second_batch):
        merged_df = incremental.merge_dimension(
            warehouse.LISTING, staged(spark, batch), store
        )
    assert_same_rows(
        merged_df.select("listing_key", "listing_name", "verified"),
        [(1, "m2", None), (2, "n1", None), (3, "a1", None)],
    )


def test_location_with_null_fields_is_inserted_once(spark, store):
    partial_listing = make_listing("a", street=None, longitude=None)
    for batch in (
        [partial_listing],
        [partial_listing, make_listing("b"), make_listing("c", street="1 KING ST")],
    ):
        merged_df = incremental.merge_dimension(
            warehouse.LOCATION, staged(spark, batch), store
        )
    assert_same_rows(
        merged_df.select("location_key", "street"),
        [(1, None), (2, "1 KING ST"), (3, "1 King St")],
    )


def test_merge_star_appends_new_facts_and_preserves_existing_facts(spark, store):
    duplicate = make_listing("m", loaded_at=make_timestamp(2))
    incremental.merge_star(
        staged(
            spark,
            [make_listing("m", loaded_at=make_timestamp(1)), duplicate, duplicate],
        ),
        store,
    )
    facts_before = rows_of(store.read(warehouse.FACT))
    updated_listing = make_listing("m", name="Renamed", loaded_at=make_timestamp(2, 18))
    new_listing = make_listing(
        "a", street=None, property_type="loft", loaded_at=make_timestamp(3)
    )
    incremental.merge_star(
        staged(spark, [duplicate, duplicate, updated_listing, new_listing]), store
    )

    assert set(facts_before) < set(rows_of(store.read(warehouse.FACT)))
    enriched_df = marts.enrich_facts(warehouse.read_star(store))
    assert_same_rows(
        enriched_df.select("snapshot_key"), [(key,) for key in range(1, 6)]
    )
    expected = [("Renamed", "1 King St", "apartment", day) for day in (1, 2, 2, 2)] + [
        ("Unit", None, "other", 3)
    ]
    assert_same_rows(
        enriched_df.selectExpr(
            "listing_name", "street", "property_group", "day(full_date)"
        ),
        expected,
    )


def test_merge_summary_is_idempotent_and_rewrites_only_affected_dates(spark, store):
    incremental.merge_summary(
        staged(
            spark,
            [
                make_listing("a", loaded_at=make_timestamp(1)),
                make_listing("a", size=None, loaded_at=make_timestamp(2)),
            ],
        ),
        1,
        store,
    )
    files_before = set(store.read(marts.SUMMARY).inputFiles())
    updated_listing = make_listing(
        "a", rent=4000, size=800, loaded_at=make_timestamp(2, 18)
    )
    second_batch_df = staged(
        spark,
        [
            updated_listing,
            updated_listing,
            make_listing("a", loaded_at=make_timestamp(3)),
        ],
    )
    for _ in range(2):
        affected_dates_df = incremental.merge_summary(second_batch_df, 2, store)

    assert_same_rows(affected_dates_df, [(date(2025, 1, 2),), (date(2025, 1, 3),)])
    summary_df = store.read(marts.SUMMARY).selectExpr(
        "day(full_date)", "listing_count", "avg_rent", "avg_size"
    )
    assert_same_rows(
        summary_df,
        [(1, 1, 1000.0, 500.0), (2, 3, 3000.0, 800.0), (3, 1, 1000.0, 500.0)],
    )
    files_after = set(store.read(marts.SUMMARY).inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(*files_after - files_before)
        .filter("day(full_date) = 1")
        .isEmpty()
    )


def test_reverting_to_previous_values_creates_new_version(spark):
    rent_by_day = {
        1: 1000,
        2: 1000,
        3: (1, 900),
        4: (None, 900),
        20: 1000,
        21: 1000,
        22: 1000,
    }
    loads = [
        make_listing("a", rent=rent, loaded_at=make_timestamp(day))
        for day, rent in rent_by_day.items()
    ]
    rows = [
        *loads,
        loads[0],
        make_listing("a", rent=5, loaded_at=None),
        make_listing("b", loaded_at=make_timestamp(2)),
    ]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        versions_df = history.build_listing_versions(staged(spark, rows))
    expected = [
        ("a", 1, make_timestamp(1), make_timestamp(3), False, 2),
        ("a", 2, make_timestamp(3), make_timestamp(20), False, 2),
        ("a", 3, make_timestamp(20), None, True, 3),
        ("b", 1, make_timestamp(2), None, True, 1),
    ]
    assert_same_rows(versions_df.drop(*history.VERSIONED_COLUMNS), expected)
