SELECT 'street' AS column_name, street AS typed, nullif(trim(street, ' '), '') AS cleaned, count(*) AS row_count
FROM raw_listings
GROUP BY ALL
