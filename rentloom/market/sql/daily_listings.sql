-- uses: fact_rows, dim_listing
SELECT
    listing_id, full_date, dim_listing.listing_name, street, postal_code, postal_fsa, city_id,
    if(on_map, longitude, NULL) AS longitude, if(on_map, latitude, NULL) AS latitude, property_group,
    if(beds_avg > 4, 4, floor(beds_avg))::int AS bedrooms, beds_avg, bath_avg, size_avg,
    rent_representative AS rent, rent_min, rent_max, images_count, highlight_status, last_of_day.verified
FROM (
    SELECT DISTINCT ON (listing_id, full_date)
        *, longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85 AND 85 AND NOT (longitude = 0 AND latitude = 0)
            AS on_map
    FROM fact_rows
    ORDER BY loaded_at DESC) AS last_of_day
JOIN dim_listing USING (listing_id)
LEFT JOIN postal_areas USING (postal_fsa)
WHERE rent_representative > 0
