SELECT
    'raw_listings' AS table_name, NULL::bigint AS extract_id, loaded_at, listing_id,
    count(*) AS row_count, count(DISTINCT raw_listings) AS variant_count
FROM raw_listings
WHERE listing_id IS NOT NULL
GROUP BY loaded_at, listing_id
HAVING count(*) > 1
UNION ALL
SELECT 'listing_extracts', extract_id, NULL, listing_id, count(*), count(DISTINCT listing_extracts)
FROM listing_extracts
WHERE listing_id IS NOT NULL
GROUP BY extract_id, listing_id
HAVING count(*) > 1
