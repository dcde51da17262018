-- uses: stg_rental_listings
WITH loads AS (
    SELECT DISTINCT listing_id, loaded_at, listing_name, property_type, rent_min_clean, rent_max_clean, verified
    FROM stg_rental_listings
    WHERE loaded_at IS NOT NULL),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY listing_id ORDER BY loaded_at) - row_number() OVER (
            PARTITION BY listing_id, listing_name, property_type, rent_min_clean, rent_max_clean, verified
            ORDER BY loaded_at) AS run
    FROM loads),
versions AS (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS valid_from, count(*) AS load_count FROM runs GROUP BY ALL)
SELECT
    listing_id, (row_number() OVER history)::int AS version_no,
    listing_name, property_type, rent_min_clean, rent_max_clean, verified, valid_from,
    lead(valid_from) OVER history AS valid_to, lead(valid_from) OVER history IS NULL AS is_current, load_count
FROM versions
WINDOW history AS (PARTITION BY listing_id ORDER BY valid_from)
