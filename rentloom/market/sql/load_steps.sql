-- Each listing on each load date on which it is present or has just gone, beside the load before.
-- uses: daily_listings
WITH loads AS (
    SELECT full_date, lead(full_date) OVER (ORDER BY full_date) AS next_date FROM daily_listings GROUP BY full_date),
states AS (
    SELECT
        listing_id, full_date, next_date, postal_fsa, min(full_date) OVER (PARTITION BY listing_id) AS first_seen,
        struct_pack(rent, beds_avg, bath_avg, size_avg, property_group, postal_code) AS state
    FROM daily_listings JOIN loads USING (full_date))
SELECT
    coalesce(now.full_date, earlier.next_date) AS full_date, coalesce(now.listing_id, earlier.listing_id) AS listing_id,
    now.listing_id IS NOT NULL AS is_there, earlier.listing_id IS NOT NULL AS was_there, now.first_seen,
    if(now.listing_id IS NULL, earlier.postal_fsa, now.postal_fsa) AS postal_fsa,
    if(now.listing_id IS NULL, earlier.state, now.state) AS state,
    now.state IS DISTINCT FROM earlier.state AS differs
FROM states AS now
FULL JOIN (SELECT * FROM states WHERE next_date IS NOT NULL) AS earlier
  ON now.listing_id = earlier.listing_id AND now.full_date = earlier.next_date
