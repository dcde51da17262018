-- uses: classified_listings
SELECT postal_code, postal_fsa, count(*) AS row_count FROM classified_listings GROUP BY ALL
