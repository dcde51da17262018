-- uses: short_stay_months, monthly_listings
WITH months AS (SELECT month_start FROM short_stay_months UNION SELECT month_start FROM monthly_listings),
panel AS (
    SELECT postal_fsa, dwellings, unnest((SELECT list(month_start) FROM months)) AS month_start
    FROM postal_areas),
stays AS (
    SELECT
        postal_fsa, month_start, count(stay_id) AS stay_count, count(*) FILTER (is_entire_home) AS entire_home_count,
        1000 * count(stay_id) / any_value(if(dwellings > 0, dwellings, NULL)) AS stays_per_1000
    FROM panel LEFT JOIN short_stay_months USING (postal_fsa, month_start)
    GROUP BY ALL)
SELECT stays.*, count(listing_id) AS listing_count, median(rent) AS median_rent
FROM stays LEFT JOIN monthly_listings USING (postal_fsa, month_start)
GROUP BY ALL
