-- uses: classified_listings
SELECT property_type, stored_type, count(*) AS row_count FROM classified_listings GROUP BY ALL
