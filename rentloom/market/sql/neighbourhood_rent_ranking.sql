-- uses: flatten_listing_feed
SELECT
    *,
    (rank() OVER (PARTITION BY city_slug, bedrooms ORDER BY median_rent DESC))::int AS rent_rank,
    count(*) OVER (PARTITION BY city_slug, bedrooms) AS ranked_count
FROM (
    SELECT
        split_part(neighbourhood, '/', 1) AS city_slug, neighbourhood, bedrooms,
        count(*) AS listing_count, median(rent) AS median_rent
    FROM flatten_listing_feed
    WHERE is_latest AND rent IS NOT NULL AND bedrooms IS NOT NULL AND neighbourhood IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3)
