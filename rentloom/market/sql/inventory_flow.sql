-- uses: load_steps
SELECT
    full_date, postal_fsa, count(*) FILTER (is_there) AS active_count,
    count(*) FILTER (first_seen = full_date) AS new_count,
    count(*) FILTER (first_seen < full_date AND NOT was_there) AS returned_count,
    count(*) FILTER (NOT is_there) AS removed_count
FROM load_steps
GROUP BY ALL
