"""Builders for small test input tables. All listings, addresses and pages are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rentloom.market.listings import get_daily_observations, get_latest_observations
from rentloom.plans.staging import stage_listings
from rentloom.schemas import INPUT_SCHEMAS, as_ddl

LOAD_TIME = datetime(2024, 12, 30, 9)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    struct_type = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, Mapping) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the given input table."""
    return make_df(spark, as_ddl(INPUT_SCHEMAS[table_name]), rows)


def make_listing(
    listing_id: str | None, rent=1000, beds=1, bath=1, size=500, **overrides
) -> dict:
    """Build a valid raw listing row. Each measure is a ``(min, max)`` tuple or one value for both bounds."""
    row = {
        "listing_id": listing_id,
        "name": "Unit",
        "street": "1 King St",
        "postal_code": "m5v 1a1",
        "longitude": -79.5,
        "latitude": 43.5,
        "property_type": "apartment",
        "loaded_at": LOAD_TIME,
    }
    for measure, bounds in {
        "rent": rent,
        "beds": beds,
        "bath": bath,
        "size": size,
    }.items():
        row[f"{measure}_min"], row[f"{measure}_max"] = (
            bounds if isinstance(bounds, tuple) else (bounds, bounds)
        )
    return row | overrides


def staged(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build staged listings from raw rows."""
    return stage_listings(make_input_df(spark, "raw_listings", rows))


def daily(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build daily observations from raw rows."""
    return get_daily_observations(staged(spark, rows))


def latest(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Build the latest observation for each listing from raw rows."""
    return get_latest_observations(daily(spark, rows))


def make_response_body(
    nodes: Sequence[Mapping | None],
    total: int | None = None,
    has_next: bool = False,
    cursor: str = "end",
) -> str:
    """Build the JSON body of a valid response page."""
    result = {
        "meta": {"totalCount": total},
        "pageInfo": {"hasNextPage": has_next, "endCursor": cursor},
        "edges": [{"node": node} for node in nodes],
    }
    return json.dumps({"data": {"rentalListings": result}})


def make_listing_node(listing_id: str | None, rent: float = 1000, **overrides) -> dict:
    """Build a valid listing node for a response page."""
    address = {"street": "1 King St", "postalCode": "M5V 1A1"}
    return {
        "id": listing_id,
        "name": "Unit",
        "type": "apartment",
        "rentRange": [rent, rent],
        "address": address,
    } | overrides


def page(
    crawl_id: int, page_no: int, body: str | None, fetched_at: datetime = LOAD_TIME
) -> dict:
    """Build a row for a landed page."""
    return {
        "crawl_id": crawl_id,
        "page_no": page_no,
        "fetched_at": fetched_at,
        "body": body,
    }


def crawl(crawl_id: int, started_at: datetime = LOAD_TIME) -> dict:
    """Build a row for a crawler run."""
    return {
        "crawl_id": crawl_id,
        "city_id": 1,
        "page_size": 10,
        "started_at": started_at,
    }


def make_feed_message(
    message_id: int,
    listing_id: str | None,
    modified_at: datetime | None,
    rent: float | None = 1000,
    **overrides,
) -> dict:
    """Build a feed message."""
    return {
        "message_id": message_id,
        "received_at": LOAD_TIME,
        "listing_id": listing_id,
        "modified_date": modified_at,
        "rent_range": [rent, rent],
        "beds_range": [1, 1],
        "address": {"postal_code": "m5v 1a1"},
    } | overrides
