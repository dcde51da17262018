"""Generate a small synthetic market dataset with many ties, nulls, duplicates and boundary values."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from tests.builders import (
    make_response_body,
    crawl,
    make_input_df,
    make_listing,
    make_feed_message,
    make_listing_node,
    page,
)

# The house emoji sorts last by code point, but would sort before the "fi" ligature in UTF-16.
ID_PREFIXES = ("a", "A", "a ", "é", "ﬁ", "🏠")
NAMES = ("Cozy loft", " COZY cozy Rénové ", "近地铁 studio", "\t", "x", "  ", None)
STREETS = ("1 Elm", "1 ELM", " 2 Oak ", " ", None)
POSTAL_CODES = ("a1a 1a1", "A1A1A1", "b2b 2b2", "C3C", "Z9Z 9Z9", "a1", " ", None)
TYPES = (
    "apartment",
    "apartment",
    " Apartment",
    "room",
    "Unknown",
    "town house",
    "",
    None,
)
RENTS = (
    800,
    950,
    1000,
    1000,
    1250,
    (1, 1000),
    (1000, None),
    (-200, 700),
    (750, 25_000),
    20_000,
    0,
    1,
    (9, 5),
    None,
)
ROOMS = (1, 1, 1, 1, 0, (1, 2), 5, (-1, 1), (2, 1), None)
SIZES = (500, 500, 500, (400, 800), (0, 500), (9, 5), None)
# Width in degrees of each of three square postal areas in a row. Many points lie on their edges and corners.
AREA_WIDTH = 1 / 128


def write_edge_case_market(spark: SparkSession, output_dir: str, seed: int = 0) -> str:
    """Write all input tables as Parquet to `output_dir` and return that path."""
    rng = random.Random(seed)
    tables = {
        "raw_listings": _with_duplicates(rng, _generate_raw_listings(rng)),
        "listing_extracts": _generate_extracts(rng),
        "listing_pages": _with_duplicates(rng, _generate_pages(rng)),
        "crawl_runs": [crawl(crawl_number) for crawl_number in range(1, 22)],
        "listing_feed": _with_duplicates(rng, _generate_feed(rng)),
        "short_stay_listings": _with_duplicates(rng, _generate_stays(rng)),
        "postal_areas": _areas(),
        "cities": [
            {
                "city_id": 1,
                "city_name": "Oddton",
                "named_area": "oddton",
                "longitude": -80,
                "latitude": 44,
            }
        ],
    }
    for table_name, rows in tables.items():
        make_input_df(spark, table_name, rows).repartition(3).write.parquet(
            f"{output_dir}/{table_name}.parquet"
        )
    return output_dir


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)


def _make_listing_id(number: int) -> str:
    return f"{ID_PREFIXES[number % len(ID_PREFIXES)]}{number // len(ID_PREFIXES)}"


def _generate_point(rng: random.Random) -> dict:
    grid_point = (
        -80 + rng.randrange(-1, 14) * AREA_WIDTH / 4,
        44 + rng.randrange(5) * AREA_WIDTH / 4,
    )
    edge_cases = [
        (0, 0),
        (None, 44),
        (None, None),
        grid_point[::-1],
        (180, 85),
        (-180, 85),
        (200, 44),
    ]
    return dict(
        zip(
            ("longitude", "latitude"),
            grid_point if rng.random() < 0.8 else rng.choice(edge_cases),
        )
    )


def _generate_listing(rng: random.Random, listing_id: str | None) -> dict:
    return make_listing(
        listing_id,
        *map(rng.choice, (RENTS, ROOMS, ROOMS, SIZES)),
        name=rng.choice(NAMES),
        street=rng.choice(STREETS),
        postal_code=rng.choice(POSTAL_CODES),
        property_type=rng.choice(TYPES),
        images_count=rng.choice((0, 3, 3, None)),
        verified=rng.choice((True, False, None)),
        **_generate_point(rng),
    )


def _generate_raw_listings(rng: random.Random) -> list[dict]:
    weekly_times = [datetime(2024, 1, 3) + timedelta(weeks=week) for week in range(64)]
    reload_times = [
        timestamp + timedelta(days=1, microseconds=-1)
        for timestamp in weekly_times[::4]
    ]
    load_times = [*sorted(weekly_times + reload_times), None]
    rows = []
    for number in range(500):
        listing = _generate_listing(rng, _make_listing_id(number))
        start_index = rng.randrange(len(load_times))
        for loaded_at in load_times[start_index : start_index + 14]:
            listing = (
                _generate_listing(rng, _make_listing_id(number))
                if rng.random() < 0.2
                else listing
            )
            if rng.random() < 0.5:
                rows.append(listing | {"loaded_at": loaded_at})
    return rows


def _generate_extracts(rng: random.Random) -> list[dict]:
    created_dates = [
        None,
        "2024-02-29",
        "2024-12-31 23:59:59.999999-05:00",
        "2024-01-01T00:00Z",
    ] * 8 + ["", "2024-02-30"]
    listing_ids = [*map(_make_listing_id, range(60)), None]
    return [
        _generate_listing(rng, rng.choice(listing_ids))
        | {
            "extract_id": rng.randrange(-20, 40),
            "created_date": rng.choice(created_dates),
        }
        | {"images_count": rng.choice((0.5, -1.5, 2.4, float("nan"), None))}
        for _ in range(200)
    ]


def _generate_pages(rng: random.Random) -> list[dict]:
    def generate_body() -> str:
        nodes = [
            make_listing_node(
                _make_listing_id(rng.randrange(12)),
                rentRange=rng.choice(([], [900], [1, 950.5], None)),
            )
            for _ in range(rng.randrange(5))
        ]
        body = make_response_body(
            nodes + [None] * (rng.random() < 0.1), rng.randrange(5), rng.random() < 0.3
        )
        return body if rng.random() < 0.9 else body[:-2]

    return [
        page(crawl_number, page_no, generate_body())
        for crawl_number in range(20)
        for page_no in (1, 2, 3)
        if rng.random() < 0.8
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    timestamps = [
        datetime(2024, 1, 1) + timedelta(days=15 * step) for step in range(24)
    ]
    parking_options = [
        None,
        {"parking_type": " Garage", "monthly_rate": 0},
        {"parking_type": "", "monthly_rate": 50},
        {},
    ]
    return [
        make_feed_message(
            number,
            rng.choice([*map(_make_listing_id, range(150)), None]),
            rng.choice([*timestamps, None]),
            rent=rng.choice((640, 760, 800, 950, 1000, 1, 0, None)),
            beds_range=rng.choice(([1], [1, 1.5], [1], [None, 9], [2, 1], [], None)),
            address={
                "postal_code": rng.choice(POSTAL_CODES),
                "neighbourhood": {
                    "path": rng.choice(
                        ("oddton/east", "oddton/west/end", "oddton", None)
                    )
                },
            },
            pet_options=rng.choice(
                ([" Cats "], [None, "small_dogs"], [None], [], None)
            ),
            parking={"parking_types": rng.choices(parking_options, k=rng.randrange(3))},
            building={
                field: rng.choice((1799, 2009, 2010, 2030, 2031))
                for field in ("year_built", "year_renovated")
            },
        )
        for number in range(700)
    ]


def _generate_stays(rng: random.Random) -> list[dict]:
    return [
        {
            "stay_id": stay_id,
            "snapshot_date": date(2023, 12, 20) + timedelta(days=stay_id + day_offset),
            "host_id": rng.choice((1, 2, 3, None)),
            "room_type": rng.choice(
                ("entire_home", " Entire_Home ", "private_room", None)
            ),
            "bedrooms": rng.choice((1, 1, 1, 0, 7, -1, None)),
            "price": rng.choice(
                ("$99.50", "$1,250", " 80 ", "$0.00", "on request", None)
            ),
            **_generate_point(rng),
        }
        for stay_id in range(400)
        for day_offset in rng.sample(range(120), 5)
    ]


def _areas() -> list[dict]:
    attributes_by_fsa = {
        "B2B": (1, 100, 40_000),
        "A1A": (1, 250, 0),
        "C3C": (2, 0, None),
    }
    corners = [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]
    return [
        {
            "postal_fsa": fsa,
            **dict(
                zip(("city_id", "dwellings", "median_income"), attributes_by_fsa[fsa])
            ),
            "boundary": [
                {
                    "longitude": -80 + (position + x) * AREA_WIDTH,
                    "latitude": 44 + y * AREA_WIDTH,
                }
                for x, y in corners
            ],
        }
        for position, fsa in enumerate(attributes_by_fsa)
    ]
