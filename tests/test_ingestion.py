"""From pages to the hand-off, and the audits of pages and crawls."""

from __future__ import annotations

from datetime import date

from rentloom.plans.ingest import ingest_pages
from rentloom.quality import crawls
from tests.builders import (
    make_response_body,
    crawl,
    make_input_df,
    make_listing_node,
    page,
)
from tests.comparing import assert_same_rows


def test_first_occurrence_wins_and_a_bad_page_voids_its_crawl(spark, store):
    first = page(
        1,
        1,
        make_response_body(
            [
                make_listing_node("A", 100),
                make_listing_node("B", 200),
                make_listing_node("A", 300),
                make_listing_node(None, 400),
            ]
        ),
    )
    pages = [
        page(
            1,
            2,
            make_response_body(
                [make_listing_node("B", 500), make_listing_node("b", 600), None]
            ),
        ),
        first,
        first,
        page(1, 4, make_response_body([])),
        page(2, 1, make_response_body([make_listing_node("A", 700)])),
        page(3, 1, make_response_body([make_listing_node("A", 800), None])),
        page(3, 2, '{"errors": []}'),
        page(3, 3, None),
    ]
    ingestion = ingest_pages(make_input_df(spark, "listing_pages", pages), store)
    expected = [
        (1, "A", 100.0),
        (1, "B", 200.0),
        (1, None, 400.0),
        (1, "b", 600.0),
        (2, "A", 700.0),
    ]
    assert_same_rows(
        ingestion.listings.select("crawl_id", "listing_id", "rent_min"), expected
    )
    assert_same_rows(ingestion.bad_pages, [(3, 2), (3, 3)])


def test_missing_parts_of_a_document_become_null(spark, store):
    nodes = [
        {"id": "absent"},
        make_listing_node("null", rentRange=None, location=None, address=None),
        make_listing_node("empty", rentRange=[], location=[], address={}),
        make_listing_node(
            "short", rentRange=[1500], location=[-79.5], address={"street": " kept "}
        ),
    ]
    listings = ingest_pages(
        make_input_df(spark, "listing_pages", [page(1, 1, make_response_body(nodes))]),
        store,
    ).listings
    expected = [(name, *[None] * 5) for name in ("absent", "null", "empty")]
    expected.append(("short", 1500.0, None, -79.5, None, " kept "))
    assert_same_rows(
        listings.select(
            "listing_id", "rent_min", "rent_max", "longitude", "latitude", "street"
        ),
        expected,
    )


def test_page_audit_counts_new_listings_across_a_long_crawl(spark):
    far = 3 * crawls.PAGES_PER_BLOCK
    contents = {1: ["A", "B", "A"], 2: ["B", "C", None], 3: [], far: ["C", None, "D"]}
    pages = [
        page(1, number, make_response_body([make_listing_node(name) for name in ids]))
        for number, ids in contents.items()
    ]
    audit = crawls.audit_pages(
        make_input_df(spark, "listing_pages", [*pages, pages[1], page(1, 4, "oops")])
    )
    expected = [
        (1, False, 3, 2, 2),
        (2, False, 3, 2, 4),
        (3, False, 0, 0, 4),
        (4, True, 0, 0, 4),
        (far, False, 3, 1, 5),
    ]
    assert_same_rows(
        audit.select("page_no", "is_bad", "rows_returned", "new_rows", "unique_so_far"),
        expected,
    )


def test_broken_crawls_resume_after_their_last_unbroken_page(spark):
    def good(crawl_id, number, has_next=True, total=1):
        return page(
            crawl_id,
            number,
            make_response_body(
                [make_listing_node("A")], total, has_next, cursor=f"after-{number}"
            ),
        )

    pages = [
        *(good(2, 1), page(2, 2, "oops"), good(2, 3, False)),
        *(good(3, 1), good(3, 2), good(3, 4, False)),
        good(4, 2, False),
        good(5, 1),
        good(6, 1, False, total=9),
        *(good(7, 1), good(7, 2, False)),
        good(99, 1),
    ]
    judged = crawls.compute_crawl_statuses(
        make_input_df(spark, "listing_pages", pages),
        make_input_df(spark, "crawl_runs", map(crawl, range(1, 8))),
        make_input_df(spark, "cities", []),
    )
    expected = [
        (1, "no_pages", 1, None),
        (2, "bad_page", 2, "after-1"),
        (3, "missing_page", 3, "after-2"),
        (4, "missing_page", 1, None),
        (5, "unfinished", 2, "after-1"),
        (6, "count_mismatch", None, None),
        (7, "complete", None, None),
    ]
    assert_same_rows(
        judged.select("crawl_id", "status", "resume_page", "resume_cursor"), expected
    )


def test_census_tells_json_types_apart_and_counts_copies_once(spark):
    values = {
        "null": None,
        "boolean": False,
        "number": -1.5,
        "string": "null",
        "array": [1],
        "object": {"y": 1},
    }
    landed = page(
        1,
        1,
        make_response_body(
            [
                *({"X.y": value} for value in values.values()),
                {"X.y": "12", "z": 1},
                {},
                None,
            ]
        ),
    )
    census = crawls.count_fields(
        make_input_df(spark, "listing_pages", [landed, landed, page(1, 2, "oops")])
    )
    counts = {("X.y", kind): 1 for kind in values} | {
        ("X.y", "string"): 2,
        ("z", "number"): 1,
    }
    assert_same_rows(
        census,
        [
            (date(2024, 12, 1), *field, count, count / 8)
            for field, count in counts.items()
        ],
    )
