-- uses: classified_listings
SELECT
    property_type, count(*) AS row_count, count(DISTINCT listing_id) AS listing_count,
    count(*) / (SELECT count(*) FROM classified_listings) AS row_share,
    min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM classified_listings
WHERE property_group = 'other'
GROUP BY property_type
