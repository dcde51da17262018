-- uses: daily_listings
WITH calendar AS (
    SELECT postal_fsa AS area, unnest(days)::date AS calendar_date
    FROM (
        SELECT DISTINCT
            postal_fsa,
            (SELECT generate_series(min(full_date), max(full_date), INTERVAL 1 DAY) FROM daily_listings) AS days
        FROM (SELECT DISTINCT postal_fsa FROM daily_listings WHERE postal_fsa IS NOT NULL)))
SELECT
    area AS postal_fsa, calendar_date, count(listing_id) AS observation_count,
    count(DISTINCT listing_id) AS listing_count, avg(rent) AS avg_rent, max(full_date) AS last_load_date
FROM calendar LEFT JOIN daily_listings ON postal_fsa = area AND full_date BETWEEN calendar_date - 27 AND calendar_date
GROUP BY area, calendar_date
