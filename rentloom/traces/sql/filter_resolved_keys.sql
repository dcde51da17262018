-- uses: stg_rental_listings
SELECT
    loaded_at,
    CASE
        WHEN coalesce(street, postal_code, longitude::text, latitude::text) IS NULL THEN 'no_location'
        WHEN loaded_at IS NULL THEN 'no_load_date'
    END AS reason,
    count(*) AS row_count
FROM stg_rental_listings
GROUP BY ALL
