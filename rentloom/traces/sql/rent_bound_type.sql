-- uses: cleaned_raw_rows
SELECT
    rent_min, rent_max,
    CASE list_count(rent)
        WHEN 1 THEN if(rent[1] IS NULL, 'upper_bound_only', 'lower_bound_only')
        ELSE if(rent[1] <= rent[2], 'range', 'unknown')
    END AS rent_bound_type,
    count(*) AS row_count
FROM cleaned_raw_rows
GROUP BY ALL
