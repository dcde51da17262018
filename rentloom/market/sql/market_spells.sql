-- uses: daily_listings
WITH gaps AS (
    SELECT *, coalesce(full_date - lag(full_date) OVER (PARTITION BY listing_id ORDER BY full_date) > 21, true)
        AS starts
    FROM daily_listings)
SELECT
    listing_id, spell_no, first(property_group ORDER BY full_date) AS property_group,
    min(full_date) AS first_date, max(full_date) AS last_date,
    (max(full_date) - min(full_date) + 1)::int AS days_on_market, count(*) AS dates_seen,
    first(rent ORDER BY full_date) AS first_rent, last(rent ORDER BY full_date) AS last_rent,
    max(full_date) + 21 >= (SELECT max(full_date) FROM daily_listings) AS is_open
FROM (SELECT *, (sum(starts::int) OVER (PARTITION BY listing_id ORDER BY full_date))::int AS spell_no FROM gaps)
GROUP BY listing_id, spell_no
