"""Traces of the ingestion steps from landed pages and extract files to the raw table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.plans import load
from rentloom.plans.ingest import deduplicate_crawl_listings, flatten_pages
from rentloom.plans.jobs import DEFAULT_LOAD_TIME
from rentloom.plans.staging import MEASURES
from rentloom.sources import pages
from rentloom.sources.inputs import read_input
from rentloom.traces.tally import count_by_columns

_POSITION_COLUMNS = ("crawl_id", "page_no", "edge_no")
_BOUND_COLUMNS = tuple(
    f"{measure}_{bound}" for measure in MEASURES for bound in ("min", "max")
)


def read_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed page after parsing, including duplicates."""
    parsed_df = pages.parse_pages(read_input(spark, data_dir, "listing_pages"))
    return parsed_df.withColumn("edge_count", F.array_size("edges")).drop("edges")


def explode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing ID at each position of each page, with the number of times the page landed."""
    return count_by_columns(
        _read_listing_nodes(spark, data_dir), *_POSITION_COLUMNS, "listing_id"
    )


def flatten_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every listing document as a flat row, before listings are deduplicated."""
    return _read_listing_nodes(spark, data_dir).drop("is_bad").distinct()


def extract_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the scalar and address fields extracted from listing documents."""
    fields_df = _read_listing_nodes(spark, data_dir).drop(
        *_POSITION_COLUMNS, "is_bad", "longitude", "latitude", *_BOUND_COLUMNS
    )
    return count_by_columns(fields_df, *fields_df.columns)


def unpack_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the coordinates extracted from location arrays, including short and missing arrays."""
    return count_by_columns(
        _read_listing_nodes(spark, data_dir), "longitude", "latitude"
    )


def unpack_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by the bounds extracted from the four range arrays, including short and missing arrays."""
    return count_by_columns(_read_listing_nodes(spark, data_dir), *_BOUND_COLUMNS)


def dedup_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the crawl position of the occurrence that deduplication keeps for each listing."""
    return deduplicate_crawl_listings(_read_listing_nodes(spark, data_dir)).select(
        *_POSITION_COLUMNS, "listing_id"
    )


def conform_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every extract row cast to the raw table's schema, with a flag for failed casts."""
    return load.type_listings(read_input(spark, data_dir, "listing_extracts"))


def stamp_loaded_at(
    spark: SparkSession, data_dir: str, loaded_at: datetime = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Count rows by extract file and the load timestamp they would be assigned."""
    return count_by_columns(
        load.stamp_load_time(conform_raw(spark, data_dir), loaded_at),
        "extract_id",
        "loaded_at",
    )


def load_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and rows that a load would accept, and those it would reject for each reason."""
    load_status_df = load.load_verdicts(conform_raw(spark, data_dir))
    return load_status_df.groupBy("status").agg(
        F.count("*").alias("file_count"), F.sum("rows_offered").alias("row_count")
    )


def _read_listing_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_pages(read_input(spark, data_dir, "listing_pages")).filter(
        "NOT is_bad"
    )
