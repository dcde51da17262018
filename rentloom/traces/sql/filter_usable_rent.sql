-- uses: cleaned_raw_rows
SELECT loaded_at, list_count(rent) > 0 AS is_kept, count(*) AS row_count FROM cleaned_raw_rows GROUP BY ALL
