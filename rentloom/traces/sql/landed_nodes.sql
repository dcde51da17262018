-- Every node once for each time that its page landed.
-- uses: page_nodes
SELECT page_nodes.* FROM page_nodes JOIN listing_pages USING (crawl_id, page_no)
