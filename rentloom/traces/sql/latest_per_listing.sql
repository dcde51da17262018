-- uses: stg_rental_listings
SELECT DISTINCT ON (listing_id) listing_name, listing_id, created_date, modified_date, verified, loaded_at
FROM stg_rental_listings
ORDER BY loaded_at DESC NULLS LAST
