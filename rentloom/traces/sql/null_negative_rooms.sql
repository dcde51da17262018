SELECT column_name, typed, if(typed < 0, NULL, typed) AS cleaned, count(*) AS row_count
FROM raw_listings UNPIVOT INCLUDE NULLS (typed FOR column_name IN (beds_min, beds_max, bath_min, bath_max))
GROUP BY ALL
