-- uses: typed_extracts, extract_verdicts
SELECT * EXCLUDE (has_bad_value), TIMESTAMP '2025-04-07 06:00:00' AS loaded_at
FROM typed_extracts
WHERE extract_id IN (SELECT extract_id FROM extract_verdicts WHERE status = 'loaded')
