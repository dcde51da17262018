-- uses: classified_listings
SELECT property_type, property_group, count(*) AS row_count FROM classified_listings GROUP BY ALL
