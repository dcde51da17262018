-- Each listing's last daily row of each month.
-- uses: daily_listings
SELECT *, date_trunc('month', full_date)::date AS month_start
FROM daily_listings
QUALIFY full_date = max(full_date) OVER (PARTITION BY listing_id, date_trunc('month', full_date))
