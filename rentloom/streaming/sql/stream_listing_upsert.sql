-- uses: flatten_listing_feed
SELECT listing_id, message_id, modified_date, name, images_count, verified, rent, bedrooms, postal_fsa
FROM flatten_listing_feed
JOIN (SELECT DISTINCT message_id, name, images_count, verified FROM listing_feed) USING (message_id)
WHERE is_latest
