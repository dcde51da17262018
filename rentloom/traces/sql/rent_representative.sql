-- uses: cleaned_raw_rows
SELECT rent_min, rent_max, if(invalid_rent_range, NULL, list_avg(rent)) AS rent_avg, count(*) AS row_count
FROM cleaned_raw_rows
GROUP BY ALL
