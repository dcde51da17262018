-- uses: page_audit
SELECT
    crawl_id, page_no, fetched_at, is_bad, total_count, has_next_page, end_cursor,
    if(is_bad, NULL, rows_returned)::int AS edge_count
FROM listing_pages JOIN page_audit USING (crawl_id, page_no)
