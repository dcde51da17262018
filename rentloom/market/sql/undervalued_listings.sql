-- uses: monthly_listings
SELECT
    month_start, listing_id, postal_fsa, property_group, bedrooms, rent,
    count(*) OVER peers AS peer_count, median(rent) OVER peers AS peer_median, 1 - rent / peer_median AS discount
FROM monthly_listings
WHERE postal_fsa IS NOT NULL AND bedrooms IS NOT NULL
WINDOW peers AS (PARTITION BY month_start, postal_fsa, property_group, bedrooms)
QUALIFY peer_count >= 3 AND 5 * rent <= 4 * peer_median
