-- Hand-off rows in the raw table's types, and whether each value fitted.
WITH without_nan AS (
    SELECT
        extract_id, name, listing_id, street, postal_code, created_date, modified_date, highlight_status,
        property_type, verified,
        if(isnan(COLUMNS('tude|_min|_max|_count')), NULL, COLUMNS('tude|_min|_max|_count'))
    FROM listing_extracts),
unzoned AS (
    SELECT
        *,
        [try_cast(regexp_extract(
             text, '^(\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?)(Z|[+-]\d\d(:?\d\d)?)?$', 1) AS timestamp)
         FOR text IN [created_date, modified_date]] AS times,
        try_cast(round(images_count) AS int) AS photos
    FROM without_nan)
SELECT
    extract_id, name, listing_id, street, postal_code,
    longitude, latitude,
    rent_min::double AS rent_min, rent_max::double AS rent_max,
    beds_min, beds_max,
    bath_min, bath_max,
    size_min, size_max,
    times[1] AS created_date, times[2] AS modified_date, highlight_status, photos AS images_count,
    property_type, verified,
    list_count(times) < list_count([unzoned.created_date, unzoned.modified_date])
        OR (photos IS NULL AND unzoned.images_count IS NOT NULL) AS has_bad_value
FROM unzoned
