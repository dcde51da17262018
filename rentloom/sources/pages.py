"""Read and parse raw listing search API responses: JSON text, one row per page."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentloom.folders import list_input_files
from rentloom.functions.ranges import unpack_pair

# Schema of the listing fields needed for the flattened output. The parser ignores all other fields.
LISTING_NODE = """struct<
    id: string, name: string, type: string, highlightStatus: string, created: string, modified: string,
    imagesCount: int, verified: boolean, location: array<double>, rentRange: array<double>,
    bedsRange: array<double>, bathsRange: array<double>, sizeRange: array<double>,
    address: struct<postalCode: string, street: string>>"""

# Maps each two-element array field of a listing document to its flattened column names.
_PAIR_FIELD_COLUMNS = {
    "location": ("longitude", "latitude"),
    "rentRange": ("rent_min", "rent_max"),
    "bedsRange": ("beds_min", "beds_max"),
    "bathsRange": ("bath_min", "bath_max"),
    "sizeRange": ("size_min", "size_max"),
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``<input_dir>/crawl-<id>/page-<number>.json`` files as ``listing_pages`` rows.

    Spark's file scans skip zero-byte files, so those pages are added back with an empty body and a null timestamp.
    """
    reader = spark.read.option("pathGlobFilter", "page-*.json")
    crawl_glob = f"{input_dir}/crawl-*"
    non_empty_keys = (
        reader.format("binaryFile").load(crawl_glob).select(*_parse_page_path("path"))
    )
    files = reader.text(crawl_glob, wholetext=True)
    pages = files.select(
        *_parse_page_path("_metadata.file_path"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )
    empty_pages = (
        list_input_files(files)
        .select(*_parse_page_path("uri"))
        .exceptAll(non_empty_keys)
        .withColumn("body", F.lit(""))
    )
    return pages.unionByName(empty_pages, allowMissingColumns=True)


def parse_pages(pages: DataFrame, node_type: str = LISTING_NODE) -> DataFrame:
    """Parse ``body`` and replace it with ``is_bad``, the pagination fields and the ``edges`` array.

    A page is flagged as bad unless its body is exactly one JSON value containing an array of edges. The other
    new columns are null for bad pages. ``node_type`` is the schema used to read each listing document.

    Each page is parsed once unless its edges do not match the schema. In that case it is validated with untyped
    edges, which are then parsed individually, so a non-object edge only results in a null node.
    """
    edge_type = f"struct<node: {node_type}>"

    def parse_edges(result: Column) -> Column:
        edges = F.transform(
            result["edges"],
            lambda edge: F.from_json(edge, edge_type, _STRICT_JSON_OPTIONS),
        )
        return result.withField("edges", edges)

    fallback = F.transform(_parse_search_results("string"), parse_edges)
    result = F.coalesce(F.get(_parse_search_results(edge_type), 0), F.get(fallback, 0))
    # Use a generator so the optimizer does not duplicate the parsing expression in each downstream filter.
    return pages.select(
        "*", F.explode_outer(F.array(result)).alias("result")
    ).selectExpr(
        *(name for name in pages.columns if name != "body"),
        "result IS NULL AS is_bad",
        "result.meta.totalCount AS total_count",
        "result.pageInfo.hasNextPage AS has_next_page",
        "result.pageInfo.endCursor AS end_cursor",
        "result.edges AS edges",
    )


def explode_edges(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per ``node`` with its zero-based ``edge_no``. Each bad page yields one row with both null."""
    nodes = parsed_pages.select(
        "*", F.posexplode_outer("edges.node").alias("edge_no", "node")
    ).drop("edges")
    return nodes.filter("is_bad OR edge_no IS NOT NULL")


def flat_listing_columns() -> list[Column]:
    """Return the twenty flattened columns of the listing document in ``node``, without cleaning or parsing."""
    return [
        F.col("node.name").alias("name"),
        F.col("node.id").alias("listing_id"),
        F.col("node.address.street").alias("street"),
        F.col("node.address.postalCode").alias("postal_code"),
        *(
            item.alias(name)
            for key, names in _PAIR_FIELD_COLUMNS.items()
            for item, name in zip(unpack_pair(f"node.{key}"), names)
        ),
        F.col("node.created").alias("created_date"),
        F.col("node.modified").alias("modified_date"),
        F.col("node.highlightStatus").alias("highlight_status"),
        F.col("node.imagesCount").alias("images_count"),
        F.col("node.type").alias("property_type"),
        F.col("node.verified").alias("verified"),
    ]


def _parse_page_path(path_col: str) -> list[Column]:
    pattern = r"/crawl-(\d+)/page-(\d+)\.json$"
    return [
        F.regexp_extract(path_col, pattern, 1).cast("bigint").alias("crawl_id"),
        F.regexp_extract(path_col, pattern, 2).cast("int").alias("page_no"),
    ]


def _parse_search_results(edge_type: str) -> Column:
    """Parse the search result in ``body`` into a single-element array.

    The element is null unless the body is exactly one JSON value whose edges match ``edge_type``.

    Spark ignores content after the first JSON value. To detect it, the body is parsed as the first element of a
    two-element array. The second is a random sentinel (``seal``) that the body cannot predict or forge.
    """
    schema = f"""array<struct<seal: string, data: struct<rentalListings: struct<
        meta: struct<totalCount: bigint>,
        pageInfo: struct<hasNextPage: boolean, endCursor: string>,
        edges: array<{edge_type}>>>>>"""
    sentinel = uuid4().hex
    items = F.from_json(
        F.concat(F.lit("["), "body", F.lit(f',{{"seal":"{sentinel}"}}]')),
        schema,
        _STRICT_JSON_OPTIONS,
    )

    def extract_result(parsed: Column) -> Column:
        result = F.get(parsed, 0)["data"]["rentalListings"]
        return F.when(
            (F.get(parsed, 1)["seal"] == sentinel) & result["edges"].isNotNull(), result
        )

    return F.transform(F.array(items), extract_result)
