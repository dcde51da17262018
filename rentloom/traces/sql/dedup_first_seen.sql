-- uses: page_nodes
SELECT DISTINCT ON (crawl_id, listing_id) crawl_id, page_no, edge_no, listing_id
FROM page_nodes ORDER BY page_no, edge_no
