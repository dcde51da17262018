-- uses: landed_nodes
SELECT longitude, latitude, count(*) AS row_count FROM landed_nodes GROUP BY ALL
