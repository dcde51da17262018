-- uses: monthly_listings
SELECT
    month_start, postal_fsa, bedrooms, count(*) AS listing_count,
    quantile_cont(rent, 0.1) AS p10, quantile_cont(rent, 0.25) AS p25, quantile_cont(rent, 0.5) AS p50,
    quantile_cont(rent, 0.75) AS p75, quantile_cont(rent, 0.9) AS p90
FROM monthly_listings
GROUP BY ALL
