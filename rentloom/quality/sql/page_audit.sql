-- uses: parsed_pages, page_nodes
WITH firsts AS (
    SELECT crawl_id, page_no, count(*) AS listings
    FROM (SELECT crawl_id, min(page_no) AS page_no FROM page_nodes GROUP BY crawl_id, listing_id)
    GROUP BY ALL)
SELECT
    crawl_id, page_no, result IS NULL AS is_bad, (result ->> '$.meta.totalCount')::bigint AS total_count,
    coalesce(json_array_length(result, '$.edges'), 0)::bigint AS rows_returned,
    coalesce(listings, 0) AS new_rows,
    (sum(coalesce(listings, 0)) OVER (PARTITION BY crawl_id ORDER BY page_no))::bigint AS unique_so_far,
    (result ->> '$.pageInfo.hasNextPage')::boolean AS has_next_page,
    result ->> '$.pageInfo.endCursor' AS end_cursor
FROM parsed_pages LEFT JOIN firsts USING (crawl_id, page_no)
