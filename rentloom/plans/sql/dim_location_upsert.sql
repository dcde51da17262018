-- New keys are given month by month, in order of address and coordinates.
-- uses: classified_listings
SELECT
    row_number() OVER (
        ORDER BY first_batch, street NULLS FIRST, postal_code NULLS FIRST, longitude NULLS FIRST, latitude NULLS FIRST
    ) AS location_key,
    street, postal_code, postal_fsa, longitude, latitude, first_batch >= '2025-01-01' AS is_new
FROM (
    SELECT
        street, postal_code, postal_fsa, longitude, latitude,
        min(if(loaded_at >= '2025-01-01', date_trunc('month', loaded_at), '-infinity')) AS first_batch
    FROM classified_listings
    WHERE coalesce(street, postal_code, longitude::text, latitude::text) IS NOT NULL
    GROUP BY ALL)
