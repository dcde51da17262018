-- uses: daily_listings
SELECT
    listing_id, full_date, (row_number() OVER changes)::int AS change_no, old_rent, rent AS new_rent,
    rent / old_rent AS change_ratio, rent / first_rent AS ratio_to_first,
    (full_date - coalesce(lag(full_date) OVER changes, first_date))::int AS days_at_old_rent
FROM (
    SELECT *, lag(rent) OVER days AS old_rent, first(rent) OVER days AS first_rent,
        first(full_date) OVER days AS first_date
    FROM daily_listings
    WINDOW days AS (PARTITION BY listing_id ORDER BY full_date))
WHERE rent != old_rent
WINDOW changes AS (PARTITION BY listing_id ORDER BY full_date)
