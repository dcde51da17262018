SELECT extract_id, TIMESTAMP '2025-04-07 06:00:00' AS loaded_at, count(*) AS row_count
FROM listing_extracts GROUP BY ALL
