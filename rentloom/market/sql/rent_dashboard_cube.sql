-- uses: daily_listings
SELECT
    grouping(month_start, city_id, property_group, bedrooms)::int AS total_mask,
    month_start, city_id, property_group, bedrooms,
    count(*) AS observation_count, count(DISTINCT listing_id) AS listing_count,
    avg(rent) AS avg_rent, avg(rent / size_avg) AS avg_rent_per_sqft
FROM (SELECT *, date_trunc('month', full_date)::date AS month_start FROM daily_listings)
GROUP BY CUBE (month_start, city_id, property_group, bedrooms)
HAVING count(*) > 0
