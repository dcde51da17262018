-- uses: page_nodes
SELECT * FROM page_nodes
