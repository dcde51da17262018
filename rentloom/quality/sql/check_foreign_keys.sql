-- uses: classified_listings, fact_rows
WITH keyed AS (
    SELECT
        is_fact, full_date, unnest(['dim_listing', 'dim_location', 'dim_property', 'dim_date']) AS dimension_name,
        unnest([json_array(listing_id), json_array(street, postal_code, longitude + 0, latitude + 0),
                json_array(stored_type, property_group), json_array(full_date)])::text AS value
    FROM (
        SELECT true AS is_fact, * FROM fact_rows
        UNION ALL BY NAME
        SELECT false AS is_fact, * FROM classified_listings WHERE loaded_at < '2025-01-01'))
SELECT
    full_date, dimension_name, count(*) AS checked_rows,
    count(*) FILTER (is_orphan) AS orphan_rows, count(DISTINCT value) FILTER (is_orphan) AS orphan_values
FROM (SELECT *, bool_and(is_fact) OVER (PARTITION BY dimension_name, value) AS is_orphan FROM keyed)
WHERE is_fact
GROUP BY ALL
