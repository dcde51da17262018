-- uses: page_audit
WITH totals AS (
    SELECT
        crawl_id, any_value(city_id) AS city_id, count(page_no) AS page_count,
        coalesce(sum(new_rows), 0)::bigint AS unique_listings,
        arg_max_null(total_count, page_no) FILTER (NOT is_bad) AS advertised_total,
        CASE
            WHEN count(page_no) = 0 THEN 'no_pages'
            WHEN bool_or(is_bad) THEN 'bad_page'
            WHEN NOT list_has_all(list(page_no), generate_series(1, max(page_no))) THEN 'missing_page'
            WHEN arg_max_null(has_next_page, page_no) THEN 'unfinished'
        END AS breakage,
        coalesce(list(page_no) FILTER (NOT is_bad), []) AS good_pages
    FROM crawl_runs LEFT JOIN page_audit USING (crawl_id)
    GROUP BY crawl_id),
resumed AS (
    SELECT
        *,
        if(breakage IS NULL, NULL,
           list_min([n FOR n IN generate_series(1, page_count + 1) IF NOT list_contains(good_pages, n)]))::int
               AS resume_page
    FROM totals)
SELECT
    resumed.crawl_id, named_area,
    coalesce(breakage, if(advertised_total = unique_listings, 'complete', 'count_mismatch')) AS status,
    page_count, unique_listings, advertised_total, resume_page, end_cursor AS resume_cursor
FROM resumed
LEFT JOIN cities USING (city_id)
LEFT JOIN page_audit ON page_audit.crawl_id = resumed.crawl_id AND page_no = resume_page - 1 AND page_no > 0
