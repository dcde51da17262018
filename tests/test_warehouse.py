"""Test building the star schema and data marts from raw rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from rentloom.operators.constraints import ConstraintViolation
from rentloom.operators.scratch import materialize
from rentloom.plans import dimensions, jobs, marts, warehouse
from rentloom.plans.facts import build_fact_rows
from rentloom.quality.loads import get_rejected_rows
from rentloom.sources.store import TableStore
from tests.builders import make_input_df, make_listing, staged
from tests.comparing import assert_same_rows, rows_of

NULL_LOCATION = {
    "street": None,
    "postal_code": None,
    "longitude": None,
    "latitude": None,
}
FACT_ROWS = [
    make_listing("range", rent=(2000, 3000), beds=(1, 3), bath=(1, 2), size=(400, 600)),
    make_listing("studio", rent=(1, 1800), beds=0, size=None),
    make_listing(
        "half_known",
        rent=(1700, 1),
        beds=(-1, 2),
        size=(0, 850),
        property_type=" Apartment ",
    ),
    make_listing(
        "no_street",
        rent=(None, 2400),
        street="  ",
        longitude=None,
        property_type="condo",
    ),
    make_listing("luxury", rent=(25000, 30000), property_type="condo_community"),
    make_listing(
        "blank_code",
        rent=(900, None),
        property_type="",
        **NULL_LOCATION | {"postal_code": " "},
    ),
    make_listing("free", rent=0, postal_code="m5", property_type="Unknown"),
]
REJECTED_ROWS_BY_REASON = {
    ("warehouse", "invalid_rent_range"): make_listing(
        "r1", rent=(3000, 2000), beds=(3, 1), property_type="house"
    ),
    ("warehouse", "invalid_beds_range"): make_listing("r2", beds=(3, 1)),
    ("warehouse", "invalid_bath_range"): make_listing("r3", bath=(2, 1)),
    ("warehouse", "invalid_size_range"): make_listing("r4", size=(900, 500)),
    ("warehouse", "no_location"): make_listing("r5", loaded_at=None, **NULL_LOCATION),
    ("warehouse", "no_load_date"): make_listing("r6", loaded_at=None),
    ("staging", "placeholder_rent"): make_listing("r7", rent=(1, None)),
    ("staging", "no_rent"): make_listing("r8", rent=None),
    ("staging", "no_name"): make_listing("r9", rent=None, name="  "),
    ("staging", "no_id"): make_listing(None),
}
ROWS = [*FACT_ROWS, *REJECTED_ROWS_BY_REASON.values()]


@pytest.fixture(scope="module")
def built(spark) -> TableStore:
    store = TableStore.scratch(spark)
    warehouse.rebuild_star(staged(spark, ROWS), store)
    return store


def test_dimensions_include_rows_excluded_from_fact_table(built):
    expected = [
        ("dim_listing", 13, 13, 1, 13, 7),
        ("dim_location", 4, 4, 1, 4, 4),
        ("dim_property", 6, 6, 1, 6, 5),
        ("dim_date", 1, 1, 20241230, 20241230, 1),
        ("fact_rental_listing_snapshot", 7, 7, 1, 7, 7),
    ]
    assert_same_rows(warehouse.profile_keys(warehouse.read_star(built)), expected)
    assert rows_of(built.read(warehouse.DATE.table)) == [
        (20241230, date(2024, 12, 30), 2024, 12, 30, 4, "December", "Monday")
    ]


def test_summary_matches_hand_calculated_values(built):
    marts.publish_enriched(built)
    actual = [row[4:] for row in rows_of(marts.publish_summary(built))]
    assert actual == [
        pytest.approx(
            (
                "M5V",
                "apartment",
                3,
                2000,
                1700,
                2500,
                4 / 3,
                7 / 6,
                675,
                1050,
                3.5,
                2,
                2,
                1,
                1,
            )
        ),
        pytest.approx(
            ("M5V", "condo", 2, 14950, 2400, 27500, 1, 1, 500, 14950, 29.9, 2, 2, 1, 1)
        ),
        pytest.approx((None, "other", 1, 0, 0, 0, 1, 1, 500, 0, 0, 1, 1, 1, 0)),
        pytest.approx(
            (None, "unknown", 1, 900, 900, 900, 1, 1, 500, 900, 1.8, 1, 1, 0, 0)
        ),
    ]


def test_rejected_rows_report_first_matching_reason(spark):
    rejected_df = get_rejected_rows(make_input_df(spark, "raw_listings", ROWS)).select(
        "layer", "reason", "listing_id", "name"
    )
    assert_same_rows(
        rejected_df,
        [
            (*reason, row["listing_id"], row["name"])
            for reason, row in REJECTED_ROWS_BY_REASON.items()
        ],
    )


def test_listing_attributes_come_from_latest_staged_load(spark):
    loads = [
        make_listing("a", name="old", verified=True, loaded_at=datetime(2024, 1, 1)),
        make_listing("a", name="new", loaded_at=datetime(2024, 1, 2)),
        make_listing("a", name="undated", loaded_at=None),
        make_listing("a", name="not staged", rent=1, loaded_at=datetime(2024, 1, 3)),
    ]
    result_df = dimensions.latest_listing_rows(staged(spark, loads))
    assert rows_of(result_df.select("listing_name", "verified")) == [("new", None)]


def test_constraint_violation_leaves_published_star_schema_unchanged(spark, built):
    previous_run_id = warehouse.get_star_run_id(built)
    builder = warehouse.StarBuilder(staged(spark, [make_listing("other")]), built)
    listing_draft, location_draft, *other_drafts = builder.draft_dimensions()
    fact_draft = builder.draft_fact([listing_draft, location_draft, *other_drafts])
    duplicated_listing_draft = built.write_draft(
        listing_draft.table, listing_draft.rows.union(listing_draft.rows)
    )
    empty_location_draft = built.write_draft(
        location_draft.table, location_draft.rows.limit(0)
    )
    with pytest.raises(ConstraintViolation) as exc_info:
        warehouse.publish_star(
            [duplicated_listing_draft, empty_location_draft, *other_drafts, fact_draft],
            built,
        )
    assert set(exc_info.value.violations) == {
        "dim_listing: repeated listing_id",
        "dim_listing: repeated listing_key",
        "fact_rental_listing_snapshot: unknown location_key",
    }
    assert warehouse.get_star_run_id(built) == previous_run_id
    assert built.read(warehouse.FACT).count() == len(FACT_ROWS)


def test_facts_without_matching_dimension_row_are_dropped(spark, built):
    matched_row = FACT_ROWS[0]
    unmatched_values = {
        "listing_id": "new",
        "street": "new",
        "property_type": "new",
        "loaded_at": datetime(2030, 1, 1),
    }
    fact_df = build_fact_rows(
        staged(
            spark,
            [
                matched_row,
                *(
                    matched_row | {column: value}
                    for column, value in unmatched_values.items()
                ),
            ],
        )
    )
    assert (
        fact_df.count(),
        warehouse.attach_dimension_keys(fact_df, warehouse.read_star(built)).count(),
    ) == (5, 1)


def test_surrogate_keys_are_contiguous_when_skewed_date_with_duplicate_rows_is_split(
    spark, store
):
    rows = [make_listing("hot")] * 200 + [
        make_listing(f"l{n}", loaded_at=datetime(2025, 1, 1 + n % 3 * 7))
        for n in range(100)
    ]
    builder = warehouse.StarBuilder(
        materialize(staged(spark, rows).repartition(8), "staged"),
        store,
        facts_per_bucket=25,
    )
    fact_df = builder.draft_fact(builder.draft_dimensions()).rows
    assert_same_rows(
        fact_df.select("snapshot_key"), [(index + 1,) for index in range(300)]
    )
    assert (
        fact_df.filter("date_key = 20241230").select("listing_key").distinct().count()
        == 1
    )


def test_star_schema_build_stays_within_spark_job_limit(spark, tiny_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "star")
    try:
        jobs.fact_rental_listing_snapshot(spark, tiny_dir).write.format("noop").mode(
            "append"
        ).save()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("star")) <= 33
