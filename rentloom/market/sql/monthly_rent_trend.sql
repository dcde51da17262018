-- uses: monthly_listings
WITH medians AS (
    SELECT city_id, bedrooms, month_start, count(*) AS listing_count, median(rent) AS median_rent
    FROM monthly_listings
    WHERE city_id IS NOT NULL AND bedrooms IS NOT NULL
    GROUP BY ALL)
SELECT
    city_id, city_name, bedrooms, now.month_start, now.listing_count, now.median_rent,
    max(now.median_rent / past.median_rent) FILTER (past.month_start + INTERVAL 1 MONTH = now.month_start)
        AS month_ratio,
    max(now.median_rent / past.median_rent) FILTER (past.month_start + INTERVAL 1 YEAR = now.month_start) AS year_ratio
FROM medians AS now JOIN medians AS past USING (city_id, bedrooms) LEFT JOIN cities USING (city_id)
GROUP BY ALL
