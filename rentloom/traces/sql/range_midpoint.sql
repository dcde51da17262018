-- uses: cleaned_raw_rows
SELECT measure, low, high, if(usable[1] > usable[2], NULL, list_avg(usable)) AS midpoint, count(*) AS row_count
FROM (
    SELECT
        unnest(['beds', 'bath', 'size']) AS measure, unnest([beds_min, bath_min, size_min]) AS low,
        unnest([beds_max, bath_max, size_max]) AS high, unnest([beds, bath, size]) AS usable
    FROM cleaned_raw_rows)
GROUP BY ALL
