-- uses: fact_rows
SELECT loaded_at, full_date, count(*) AS row_count FROM fact_rows GROUP BY ALL
