-- uses: flatten_listing_feed
SELECT
    message_id, listing_id, modified_date,
    lag(rent) OVER (PARTITION BY listing_id ORDER BY modified_date, message_id) AS old_rent,
    rent AS new_rent, 1 - rent / old_rent AS drop_share
FROM flatten_listing_feed
WHERE modified_date IS NOT NULL AND rent IS NOT NULL
QUALIFY 20 * new_rent <= 19 * old_rent
