-- New keys are given month by month, in order of listing id.
-- uses: stg_rental_listings
WITH loads AS (
    SELECT
        listing_id, loaded_at, coalesce(loaded_at, '-infinity') AS age,
        {'listing_name': listing_name, 'created_date': created_date, 'modified_date': modified_date,
         'verified': verified} AS state
    FROM stg_rental_listings),
listings AS (
    SELECT
        listing_id, max(loaded_at) AS loaded_at, arg_max(state, age) AS now,
        arg_max(state, age) FILTER (age < '2025-01-01') AS earlier,
        if(min(age) < '2025-01-01', NULL, date_trunc('month', min(age))) AS first_batch
    FROM loads
    GROUP BY listing_id)
SELECT
    row_number() OVER (ORDER BY first_batch NULLS FIRST, listing_id) AS listing_key,
    now.listing_name, listing_id, now.created_date, now.modified_date, now.verified, loaded_at,
    CASE
        WHEN first_batch IS NOT NULL THEN 'inserted'
        WHEN now IS DISTINCT FROM earlier THEN 'updated'
        ELSE 'unchanged'
    END AS merge_result
FROM listings
