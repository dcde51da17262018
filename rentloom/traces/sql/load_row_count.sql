-- uses: extract_verdicts
SELECT status, count(*) AS file_count, sum(rows_offered)::bigint AS row_count FROM extract_verdicts GROUP BY ALL
