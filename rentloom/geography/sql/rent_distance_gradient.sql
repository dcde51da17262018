-- uses: latest_listings
SELECT
    city_id, bedrooms, least(floor(metres / 1000), 30)::int AS ring_km, count(*) AS listing_count,
    median(rent) AS median_rent,
    median(rent) / first(median(rent)) OVER (PARTITION BY city_id, bedrooms ORDER BY min(metres)) AS ratio_to_centre
FROM (
    SELECT
        city_id, bedrooms, rent,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        ))) AS metres
    FROM latest_listings AS a JOIN cities AS b USING (city_id))
WHERE metres IS NOT NULL AND bedrooms IS NOT NULL
GROUP BY city_id, bedrooms, ring_km
