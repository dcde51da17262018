-- uses: cleaned_raw_rows
SELECT
    list_count(rent) > 0 AS has_rent, list_count([longitude, latitude]) = 2 AS has_location,
    list_count(size) > 0 AS has_size, list_count(beds) > 0 AS has_beds, list_count(bath) > 0 AS has_baths,
    count(*) AS row_count
FROM cleaned_raw_rows
GROUP BY ALL
