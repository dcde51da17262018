-- uses: located_points
WITH snapshots AS (
    SELECT DISTINCT ON (stay_id, month_start)
        *, date_trunc('month', snapshot_date)::date AS month_start,
        regexp_replace(price, '[$, ]', '', 'g') AS amount,
        abs(longitude) <= 180 AND abs(latitude) <= 85 AND NOT (longitude = 0 AND latitude = 0) AS on_map
    FROM short_stay_listings
    ORDER BY snapshot_date DESC),
cleaned AS (
    SELECT
        stay_id, month_start, snapshot_date, host_id,
        lower(trim(room_type, ' ')) IS NOT DISTINCT FROM 'entire_home' AS is_entire_home,
        if(bedrooms >= 0, least(bedrooms, 4), NULL) AS bedrooms,
        nullif(if(regexp_full_match(amount, '[0-9]+(\.[0-9]+)?'), amount, NULL)::double, 0) AS nightly_price,
        if(on_map, longitude, NULL) AS longitude, if(on_map, latitude, NULL) AS latitude
    FROM snapshots)
SELECT cleaned.*, located_fsa AS postal_fsa, city_id FROM cleaned LEFT JOIN located_points USING (longitude, latitude)
