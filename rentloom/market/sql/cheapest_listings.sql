-- uses: daily_listings
SELECT
    full_date, city_id, bedrooms,
    (row_number() OVER (PARTITION BY full_date, city_id, bedrooms ORDER BY rent, listing_id))::int AS price_rank,
    listing_id, postal_fsa, property_group, rent
FROM daily_listings
WHERE city_id IS NOT NULL AND bedrooms IS NOT NULL
QUALIFY price_rank <= 10
