-- uses: landed_nodes
SELECT rent_min, rent_max, beds_min, beds_max, bath_min, bath_max, size_min, size_max, count(*) AS row_count
FROM landed_nodes
GROUP BY ALL
