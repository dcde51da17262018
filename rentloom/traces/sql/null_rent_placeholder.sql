SELECT column_name, typed, nullif(typed, 1) AS cleaned, count(*) AS row_count
FROM raw_listings UNPIVOT INCLUDE NULLS (typed FOR column_name IN (rent_min, rent_max))
GROUP BY ALL
