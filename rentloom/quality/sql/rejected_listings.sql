-- uses: cleaned_raw_rows
SELECT
    listing_id, loaded_at, rent_min, rent_max,
    if(reason IN ('no_name', 'no_rent', 'placeholder_rent'), 'staging', 'warehouse') AS layer, reason
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(listing_name, '') = '' THEN 'no_name'
            WHEN coalesce(rent_min, rent_max) IS NULL THEN 'no_rent'
            WHEN list_count(rent) = 0 THEN 'placeholder_rent'
            WHEN invalid_rent_range THEN 'invalid_rent_range'
            WHEN invalid_beds_range THEN 'invalid_beds_range'
            WHEN invalid_bath_range THEN 'invalid_bath_range'
            WHEN invalid_size_range THEN 'invalid_size_range'
            WHEN coalesce(street, postal_code, longitude::text, latitude::text) IS NULL THEN 'no_location'
            WHEN loaded_at IS NULL THEN 'no_load_date'
        END AS reason
    FROM cleaned_raw_rows)
WHERE reason IS NOT NULL
