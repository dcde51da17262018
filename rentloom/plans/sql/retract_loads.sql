-- uses: stg_rental_listings, dim_listing, fact_rows
WITH remaining_loads AS (
    SELECT DISTINCT loaded_at AS kept_at
    FROM stg_rental_listings
    WHERE (loaded_at >= TIMESTAMP '2024-12-30 12:00:00' AND loaded_at < TIMESTAMP '2025-01-21') IS NOT TRUE),
restored AS (
    SELECT DISTINCT ON (listing_id) *
    FROM (SELECT *, max(loaded_at) OVER (PARTITION BY listing_id) AS last_load FROM stg_rental_listings)
    SEMI JOIN remaining_loads ON loaded_at IS NOT DISTINCT FROM kept_at
    ORDER BY loaded_at DESC NULLS LAST),
in_mart AS (
    SELECT listing_id, count(*) AS mart_rows, mean(rent_representative) AS avg_rent
    FROM fact_rows SEMI JOIN remaining_loads ON loaded_at = kept_at
    GROUP BY listing_id)
SELECT
    listing_id,
    CASE
        WHEN restored.listing_id IS NULL THEN 'removed'
        ELSE if(loaded_at IS DISTINCT FROM last_load, 'reverted', 'kept')
    END AS outcome,
    dim_listing.listing_key AS old_key, if(outcome = 'removed', NULL, old_key) AS listing_key,
    restored.listing_name, restored.modified_date, restored.verified, coalesce(mart_rows, 0) AS mart_rows, avg_rent
FROM dim_listing LEFT JOIN restored USING (listing_id) LEFT JOIN in_mart USING (listing_id)
