-- uses: keyed_facts, dim_listing, dim_location, dim_property, dim_date
SELECT
    'dim_listing' AS table_name, count(*) AS row_count, count(DISTINCT listing_key) AS distinct_keys,
    min(listing_key) AS min_key, max(listing_key) AS max_key,
    (SELECT count(DISTINCT listing_key) FROM keyed_facts) AS used_keys
FROM dim_listing
UNION ALL
SELECT
    'dim_location', count(*), count(DISTINCT location_key), min(location_key), max(location_key),
    (SELECT count(DISTINCT location_key) FROM keyed_facts)
FROM dim_location
UNION ALL
SELECT
    'dim_property', count(*), count(DISTINCT property_key), min(property_key), max(property_key),
    (SELECT count(DISTINCT property_key) FROM keyed_facts)
FROM dim_property
UNION ALL
SELECT
    'dim_date', count(*), count(DISTINCT date_key), min(date_key), max(date_key),
    (SELECT count(DISTINCT date_key) FROM keyed_facts)
FROM dim_date
UNION ALL
SELECT 'fact_rental_listing_snapshot', count(*), count(*), min(1), nullif(count(*), 0), count(*) FROM keyed_facts
