-- uses: short_stay_months, latest_listings
SELECT
    listing_id, a.month_start, rent, count(stay_id) FILTER (metres <= 500) AS stay_count,
    count(stay_id) FILTER (metres <= 500 AND is_entire_home) AS entire_home_count,
    min(metres) FILTER (metres <= 500) AS nearest_m
FROM (
    SELECT
        listing_id, month_start, rent, stay_id, is_entire_home,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        )))::int AS metres
    FROM (
        SELECT *, date_trunc('month', last_seen)::date AS month_start
        FROM latest_listings
        WHERE longitude IS NOT NULL) AS a
    LEFT JOIN short_stay_months AS b USING (month_start)) AS a
GROUP BY ALL
