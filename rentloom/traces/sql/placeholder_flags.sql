SELECT
    rent_min IS NOT DISTINCT FROM 1 AS rent_min_placeholder_flag,
    rent_max IS NOT DISTINCT FROM 1 AS rent_max_placeholder_flag, count(*) AS row_count
FROM raw_listings
GROUP BY ALL
