-- uses: keyed_facts, dim_date
SELECT full_date, count(*) AS row_count, date_key FROM keyed_facts JOIN dim_date USING (date_key) GROUP BY ALL
