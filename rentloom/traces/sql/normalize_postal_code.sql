SELECT 'postal_code' AS column_name, postal_code AS typed, upper(replace(postal_code, ' ', '')) AS cleaned,
    count(*) AS row_count
FROM raw_listings
GROUP BY ALL
