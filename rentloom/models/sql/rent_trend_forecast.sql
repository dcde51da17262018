-- A month weighs as much as its listings, so it is repeated once for each of them.
-- uses: monthly_rent_trend
WITH points AS (
    SELECT
        *, date_diff('month', (SELECT max(month_start) FROM monthly_rent_trend), month_start) AS x,
        unnest(range(listing_count))
    FROM monthly_rent_trend),
lines AS (
    SELECT
        city_id, bedrooms, count(DISTINCT month_start)::int AS month_count,
        regr_slope(ln(median_rent), x) AS slope, regr_intercept(ln(median_rent), x) AS intercept
    FROM points
    GROUP BY ALL
    HAVING month_count >= 6)
SELECT
    city_id, bedrooms, ((SELECT max(month_start) FROM monthly_rent_trend) + to_months(ahead))::date AS month_start,
    month_count, exp(intercept + slope * ahead) AS forecast_rent, exp(slope) AS monthly_growth
FROM (SELECT *, unnest([1, 2, 3]) AS ahead FROM lines)
