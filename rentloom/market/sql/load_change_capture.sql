-- uses: load_steps
SELECT
    full_date, listing_id,
    CASE WHEN NOT was_there THEN 'insert' WHEN NOT is_there THEN 'delete' ELSE 'update' END AS change_type, state.*
FROM load_steps
WHERE differs
