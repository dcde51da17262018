-- uses: stg_rental_listings, fact_rows
SELECT
    loaded_at::date AS load_date,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(DISTINCT listing_id) AS raw_listing_ids,
    count(*) FILTER (layer = 'staging') AS staged_rows,
    count(*) FILTER (layer = 'fact') AS fact_rows,
    count(*) FILTER (rent_min_placeholder_flag OR rent_max_placeholder_flag) AS placeholder_rows,
    count(*) FILTER (invalid_rent_range OR invalid_beds_range OR invalid_bath_range OR invalid_size_range)
        AS invalid_range_rows,
    count(*) FILTER (NOT has_location) AS no_point_rows,
    count(*) FILTER (NOT has_size) AS no_size_rows,
    count(*) FILTER (rent_min > 20000 OR rent_max > 20000) AS luxury_rows
FROM (
    SELECT 'raw' AS layer, listing_id, loaded_at FROM raw_listings
    UNION ALL BY NAME SELECT 'staging' AS layer, * FROM stg_rental_listings
    UNION ALL BY NAME SELECT 'fact' AS layer, loaded_at FROM fact_rows)
GROUP BY ALL
