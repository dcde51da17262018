-- uses: cleaned_raw_rows
SELECT invalid_rent_range, invalid_beds_range, invalid_bath_range, invalid_size_range, count(*) AS row_count
FROM cleaned_raw_rows
GROUP BY ALL
