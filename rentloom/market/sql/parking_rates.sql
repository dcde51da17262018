-- uses: flatten_listing_feed
WITH offers AS (
    SELECT listing_id, postal_fsa, unnest(parking.parking_types) AS offer
    FROM flatten_listing_feed JOIN (SELECT DISTINCT message_id, parking FROM listing_feed) USING (message_id)
    WHERE is_latest)
SELECT
    postal_fsa, coalesce(nullif(lower(trim(offer.parking_type, ' ')), ''), 'unknown') AS parking_type,
    count(*) AS offer_count, count(DISTINCT listing_id) AS listing_count,
    count(*) FILTER (offer.monthly_rate = 0) AS free_count, count(*) FILTER (offer.monthly_rate > 0) AS paid_count,
    avg(offer.monthly_rate) FILTER (offer.monthly_rate > 0) AS avg_paid_rate,
    max(offer.monthly_rate) FILTER (offer.monthly_rate > 0) AS max_paid_rate
FROM offers
WHERE offer IS NOT NULL
GROUP BY ALL
