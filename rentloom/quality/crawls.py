"""Data quality audits of the raw pages ingested by the crawler."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentloom.functions.dates import month_start
from rentloom.functions.rules import first_rejection_reason, passes_all_rules
from rentloom.operators.ordered import with_running_sums
from rentloom.operators.scratch import materialize
from rentloom.operators.selection import first_per_key
from rentloom.sources.pages import parse_pages

PAGES_PER_BLOCK = 10_000

# Conditions under which a crawl must be resumed, in order of precedence.
_CRAWL_FAILURE_RULES = {
    "no_pages": "page_count = 0",
    "bad_page": "has_bad_page <=> true",
    "missing_page": "(numbered_pages < last_page) <=> true",
    "unfinished": "has_next_page <=> true",
}
# Maps Spark type names to JSON types. Spark has several numeric types, so any unlisted type is a number.
_JSON_TYPES = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's reported total, row count, new listing count and running distinct count within its crawl."""
    return _compute_page_progress(pages).selectExpr(
        *("crawl_id", "page_no", "is_bad", "total_count", "rows_returned", "new_rows"),
        "running_new_rows AS unique_so_far",
        *("has_next_page", "end_cursor"),
    )


def compute_crawl_statuses(
    pages: DataFrame, crawls: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return each crawl's completion status and, for failed crawls, the page and cursor to resume from."""
    # A page is in its crawl's valid prefix if it and all preceding pages are present and valid.
    in_valid_prefix = F.expr("good_pages = 1 AND running_good_pages = page_no")
    valid_prefix_page_no = F.when(in_valid_prefix, F.col("page_no"))
    page_progress = _compute_page_progress(pages)
    page_stats = page_progress.groupBy("crawl_id").agg(
        F.count("*").alias("page_count"),
        F.sum("new_rows").alias("unique_listings"),
        F.max_by("total_count", F.when(~F.col("is_bad"), F.col("page_no"))).alias(
            "advertised_total"
        ),
        F.bool_or("is_bad").alias("has_bad_page"),
        F.count_if(F.col("page_no") >= 1).alias("numbered_pages"),
        F.max("page_no").alias("last_page"),
        F.max_by("has_next_page", "page_no").alias("has_next_page"),
        F.max(valid_prefix_page_no).alias("unbroken_pages"),
        F.max_by("end_cursor", valid_prefix_page_no).alias("unbroken_cursor"),
    )
    crawls_with_stats = (
        crawls.join(page_stats, "crawl_id", "left")
        .join(cities.select("city_id", "named_area"), "city_id", "left")
        .fillna(0, ["page_count", "unique_listings", "unbroken_pages"])
    )
    status_rules = {
        **_CRAWL_FAILURE_RULES,
        "count_mismatch": "NOT advertised_total <=> unique_listings",
    }
    needs_resume = ~passes_all_rules(_CRAWL_FAILURE_RULES)
    return crawls_with_stats.select(
        "crawl_id",
        "named_area",
        F.coalesce(first_rejection_reason(status_rules), F.lit("complete")).alias(
            "status"
        ),
        "page_count",
        "unique_listings",
        "advertised_total",
        F.when(needs_resume, F.col("unbroken_pages") + 1).alias("resume_page"),
        F.when(needs_resume, F.col("unbroken_cursor")).alias("resume_cursor"),
    )


def count_fields(pages: DataFrame) -> DataFrame:
    """Count listing documents by month, top-level key and JSON type.

    Duplicate pages are not dropped up front. Their counts are divided by the number of copies instead,
    so page bodies are parsed without being shuffled.
    """
    page_keys = ["crawl_id", "page_no"]
    nodes = (
        parse_pages(pages, node_type="map<string, variant>")
        .select(
            *page_keys,
            month_start("fetched_at").alias("month_start"),
            F.explode("edges.node").alias("node"),
        )
        .filter("node IS NOT NULL")
    )
    fields = nodes.select(
        *page_keys,
        "month_start",
        F.posexplode_outer("node").alias("position", "field_name", "value"),
    )
    spark_type = F.substring_index(
        F.coalesce(F.schema_of_variant("value"), F.lit("VOID")), "<", 1
    )
    type_map = F.create_map(
        *(F.lit(type_name) for pair in _JSON_TYPES.items() for type_name in pair)
    )
    json_type = F.coalesce(F.try_element_at(type_map, spark_type), F.lit("number"))
    page_counts = fields.groupBy(
        *page_keys, "month_start", "field_name", json_type.alias("json_type")
    ).agg(
        F.count("*").alias("nodes"),
        F.count_if(F.expr("coalesce(position, 0) = 0")).alias("first_fields"),
    )
    copy_counts = pages.groupBy(*page_keys).agg(F.count("*").alias("copies"))
    monthly_counts = (
        page_counts.join(copy_counts, page_keys)
        .groupBy("month_start", "field_name", "json_type")
        .agg(
            F.expr("sum(nodes div copies) AS node_count"),
            F.expr("sum(first_fields div copies) AS first_fields"),
        )
    )
    monthly_counts = materialize(monthly_counts, "field-counts")
    document_counts = monthly_counts.groupBy("month_start").agg(
        F.sum("first_fields").alias("documents")
    )
    return (
        monthly_counts.filter("field_name IS NOT NULL")
        .join(document_counts, "month_start")
        .selectExpr(
            "month_start",
            "field_name",
            "json_type",
            "node_count",
            "node_count / documents AS node_share",
        )
    )


def _compute_page_progress(pages: DataFrame) -> DataFrame:
    """Return one row per page with its metrics and the running sums of ``new_rows`` and ``good_pages``.

    Each page is exploded into a header row plus one row per node, so a single parse and shuffle both
    deduplicates the pages and finds the first page on which each listing appears.
    """
    rows_returned = (
        F.coalesce(F.array_size("edges"), F.lit(0))
        .cast("bigint")
        .alias("rows_returned")
    )
    header = F.struct(
        "is_bad", "total_count", rows_returned, "has_next_page", "end_cursor"
    )
    ids_with_sentinel = F.expr(
        "concat(array(string(NULL)), coalesce(edges.node.id, array()))"
    )
    is_header = F.col("position") == 0
    exploded = (
        parse_pages(pages, node_type="struct<id: string>")
        .withColumns({"header": header, "ids": ids_with_sentinel})
        .select(
            "crawl_id", "page_no", "header", F.posexplode("ids").alias("position", "id")
        )
        .withColumns(
            {
                "own_page": F.when(is_header, F.col("page_no")),
                "header": F.when(is_header, F.col("header")),
            }
        )
    )
    page_stats = (
        first_per_key(exploded, ["crawl_id", "id", "own_page"], ["page_no"])
        .groupBy("crawl_id", "page_no")
        .agg(
            F.max("header").alias("header"),
            F.count_if(F.isnull("own_page")).alias("new_rows"),
        )
        .select("crawl_id", "page_no", "header.*", "new_rows")
        .withColumn("good_pages", F.expr("int(NOT is_bad AND page_no >= 1)"))
    )
    block = F.floor(F.col("page_no") / PAGES_PER_BLOCK)
    return with_running_sums(
        materialize(page_stats, "pages"),
        ["crawl_id"],
        "page_no",
        ["new_rows", "good_pages"],
        block,
    )
