-- uses: parsed_pages, page_nodes
SELECT DISTINCT ON (crawl_id, listing_id) * EXCLUDE (page_no, edge_no)
FROM page_nodes
WHERE crawl_id NOT IN (SELECT crawl_id FROM parsed_pages WHERE result IS NULL)
ORDER BY page_no, edge_no
