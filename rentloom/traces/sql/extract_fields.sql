-- uses: landed_nodes
SELECT
    name, listing_id, street, postal_code, created_date, modified_date, highlight_status, images_count,
    property_type, verified, count(*) AS row_count
FROM landed_nodes
GROUP BY ALL
