-- uses: page_nodes
SELECT DISTINCT ON (crawl_id, listing_id) * FROM page_nodes WHERE listing_id IS NOT NULL ORDER BY page_no, edge_no
