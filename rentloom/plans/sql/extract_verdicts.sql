-- Each hand-off file judged on its own.
-- uses: typed_extracts
SELECT
    extract_id,
    CASE
        WHEN count(listing_id) < count(*) THEN 'null_id'
        WHEN count(DISTINCT listing_id) < count(*) THEN 'repeated_id'
        WHEN bool_or(has_bad_value) THEN 'bad_value'
        ELSE 'loaded'
    END AS status,
    count(*) AS rows_offered
FROM typed_extracts
GROUP BY extract_id
