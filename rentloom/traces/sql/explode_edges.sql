-- uses: landed_nodes
SELECT crawl_id, page_no, edge_no, listing_id, count(*) AS row_count FROM landed_nodes GROUP BY ALL
