-- uses: latest_listings
WITH centred AS (
    SELECT *, median(rent) OVER peers AS group_median
    FROM latest_listings
    WHERE city_id IS NOT NULL AND bedrooms IS NOT NULL
    WINDOW peers AS (PARTITION BY city_id, property_group, bedrooms)
    QUALIFY count(*) OVER peers >= 10)
SELECT
    listing_id, rent, group_median,
    median(abs(rent - group_median)) OVER (PARTITION BY city_id, property_group, bedrooms) AS group_mad,
    0.6745 * (rent - group_median) / nullif(group_mad, 0) AS robust_score,
    coalesce(rent_min > 20000 OR rent_max > 20000, false) AS is_luxury
FROM centred
QUALIFY abs(robust_score) > 3.5
