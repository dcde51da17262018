-- uses: keyed_facts, dim_listing
SELECT listing_id, count(*) AS row_count, listing_key FROM keyed_facts JOIN dim_listing USING (listing_key) GROUP BY ALL
