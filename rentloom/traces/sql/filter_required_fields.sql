SELECT
    loaded_at,
    CASE
        WHEN listing_id IS NULL THEN 'no_id'
        WHEN coalesce(trim(name, ' '), '') = '' THEN 'no_name'
        WHEN coalesce(rent_min, rent_max) IS NULL THEN 'no_rent'
    END AS reason,
    count(*) AS row_count
FROM raw_listings
GROUP BY ALL
