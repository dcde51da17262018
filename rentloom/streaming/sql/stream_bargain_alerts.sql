-- uses: flatten_listing_feed, rent_percentiles
SELECT message_id, listing_id, modified_date, postal_fsa, bedrooms, rent, p50 AS benchmark_rent,
    1 - rent / p50 AS discount
FROM flatten_listing_feed JOIN rent_percentiles USING (postal_fsa, bedrooms)
WHERE month_start + INTERVAL 1 MONTH = date_trunc('month', modified_date) AND listing_count >= 3 AND 5 * rent <= 4 * p50
