-- uses: monthly_listings
WITH strata AS (
    SELECT city_id, postal_fsa, property_group, bedrooms, month_start, count(*) AS listings, avg(rent) AS rent
    FROM monthly_listings
    WHERE city_id IS NOT NULL AND bedrooms IS NOT NULL
    GROUP BY ALL),
base AS (
    SELECT *, listings / sum(listings) OVER (PARTITION BY city_id, month_start) AS share
    FROM strata
    QUALIFY month_start = min(month_start) OVER (PARTITION BY city_id))
SELECT
    city_id, strata.month_start, count(base.rent) AS matched_strata,
    100 * sum(base.listings * strata.rent) / sum(base.listings * base.rent) AS rent_index,
    coalesce(sum(share), 0) AS base_coverage
FROM strata LEFT JOIN base USING (city_id, postal_fsa, property_group, bedrooms)
GROUP BY ALL
