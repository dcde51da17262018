-- uses: daily_listings
SELECT
    listing_id, min(full_date) OVER listing AS first_seen, full_date AS last_seen, count(*) OVER listing AS dates_seen,
    arg_min(rent, full_date) OVER listing AS first_rent, full_date = max(full_date) OVER () AS is_active,
    * EXCLUDE (listing_id, full_date)
FROM daily_listings
WINDOW listing AS (PARTITION BY listing_id)
QUALIFY full_date = max(full_date) OVER listing
