-- uses: daily_listings, flatten_listing_feed
SELECT
    full_date, count(*) AS listing_count, count(feed_rent) AS compared_count,
    count(*) FILTER (rent > feed_rent) AS above_feed_count, count(*) FILTER (rent < feed_rent) AS below_feed_count,
    count(*) FILTER (rent = feed_rent) / nullif(count(feed_rent), 0) AS agreement_share
FROM (
    SELECT DISTINCT ON (seen.listing_id, full_date) full_date, seen.rent, edit.rent AS feed_rent
    FROM daily_listings AS seen
    LEFT JOIN flatten_listing_feed AS edit
      ON edit.listing_id = seen.listing_id AND modified_date < full_date AND edit.rent IS NOT NULL
    ORDER BY modified_date DESC, message_id DESC)
GROUP BY full_date
