-- uses: stg_rental_listings
SELECT loaded_at, coalesce(street, postal_code, longitude::text, latitude::text) IS NOT NULL AS is_kept,
    count(*) AS row_count
FROM stg_rental_listings
GROUP BY ALL
