-- uses: latest_listings
WITH pairs AS (
    SELECT
        a.listing_id, b.listing_id AS other_id, b.rent AS other_rent,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        )))::int AS metres
    FROM latest_listings AS a JOIN latest_listings AS b USING (property_group, bedrooms)
    WHERE a.listing_id != b.listing_id AND metres <= 1000
    QUALIFY row_number() OVER (PARTITION BY a.listing_id ORDER BY metres, other_id) <= 10)
SELECT
    listing_id, rent, count(other_id)::int AS comparable_count, first(other_id ORDER BY metres, other_id) AS nearest_id,
    max(metres) AS farthest_m, median(other_rent) AS comparable_rent, rent / median(other_rent) AS rent_ratio
FROM latest_listings LEFT JOIN pairs USING (listing_id)
WHERE longitude IS NOT NULL AND bedrooms IS NOT NULL
GROUP BY listing_id, rent
