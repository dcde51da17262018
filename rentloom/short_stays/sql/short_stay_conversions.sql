-- uses: short_stay_months, latest_listings
WITH pairs AS (
    SELECT
        stay_id, snapshot_date, listing_id,
        round(2 * 6371000 * asin(sqrt(
            sin(radians(a.latitude - b.latitude) / 2) ** 2
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
        )))::int AS distance_m,
        (snapshot_date - last_seen)::int AS gap_days, rent AS last_rent
    FROM (SELECT DISTINCT ON (stay_id) * FROM short_stay_months ORDER BY month_start) AS a
    JOIN latest_listings AS b USING (bedrooms)
    WHERE is_entire_home AND gap_days BETWEEN 1 AND 60 AND distance_m <= 150)
SELECT *, count(*) OVER (PARTITION BY stay_id) AS candidate_count
FROM pairs
QUALIFY row_number() OVER (PARTITION BY stay_id ORDER BY distance_m, gap_days, listing_id) = 1
