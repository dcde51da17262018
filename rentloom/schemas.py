"""Input table schemas, declared as mappings of column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

# A flattened listing, with the column types of the raw table.
LISTING_SCHEMA = {
    "name": "string",
    "listing_id": "string",
    "street": "string",
    "postal_code": "string",
    "longitude": "double",
    "latitude": "double",
    "rent_min": "double",
    "rent_max": "double",
    "beds_min": "double",
    "beds_max": "double",
    "bath_min": "double",
    "bath_max": "double",
    "size_min": "double",
    "size_max": "double",
    "created_date": "timestamp_ntz",
    "modified_date": "timestamp_ntz",
    "highlight_status": "string",
    "images_count": "int",
    "property_type": "string",
    "verified": "boolean",
}

# A listing in a handoff file, before the loader validates and casts its dates and image count.
HANDOFF_SCHEMA = {
    **LISTING_SCHEMA,
    "created_date": "string",
    "modified_date": "string",
    "images_count": "double",
}

INPUT_SCHEMAS = {
    "raw_listings": {**LISTING_SCHEMA, "loaded_at": "timestamp_ntz"},
    "listing_extracts": {
        "extract_id": "bigint",
        **HANDOFF_SCHEMA,
        "rent_min": "bigint",
        "rent_max": "bigint",
    },
    "crawl_runs": {
        "crawl_id": "bigint",
        "city_id": "bigint",
        "page_size": "int",
        "started_at": "timestamp_ntz",
    },
    "listing_pages": {
        "crawl_id": "bigint",
        "page_no": "int",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    "listing_feed": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "listing_id": "string",
        "name": "string",
        "created_date": "timestamp_ntz",
        "modified_date": "timestamp_ntz",
        "highlight_status": "string",
        "images_count": "int",
        "listing_type": "string",
        "property_type": "string",
        "verified": "boolean",
        "pet_options": "array<string>",
        "lon_lat": "array<double>",
        "rent_range": "array<double>",
        "beds_range": "array<double>",
        "baths_range": "array<double>",
        "size_range": "array<double>",
        "address": """struct<
            postal_code: string, street: string, neighbourhood: struct<name: string, path: string>>""",
        "parking": """struct<
            parking_types: array<struct<parking_type: string, monthly_rate: double>>,
            parking_spots_per_rental: double, visitor_parking: boolean>""",
        "building": """struct<
            year_built: int, year_renovated: int, stories: int, total_units: int, is_certified: boolean>""",
    },
    "short_stay_listings": {
        "stay_id": "bigint",
        "snapshot_date": "date",
        "host_id": "bigint",
        "title": "string",
        "room_type": "string",
        "longitude": "double",
        "latitude": "double",
        "bedrooms": "int",
        "price": "string",
        "minimum_nights": "int",
    },
    "postal_areas": {
        "postal_fsa": "string",
        "city_id": "bigint",
        "dwellings": "int",
        "median_income": "double",
        "boundary": "array<struct<longitude: double, latitude: double>>",
    },
    "cities": {
        "city_id": "bigint",
        "city_name": "string",
        "named_area": "string",
        "province": "string",
        "longitude": "double",
        "latitude": "double",
    },
}


def as_ddl(schema: Mapping[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
