SELECT column_name, typed, nullif(lower(trim(typed, ' ')), '') AS cleaned, count(*) AS row_count
FROM raw_listings UNPIVOT INCLUDE NULLS (typed FOR column_name IN (property_type, highlight_status))
GROUP BY ALL
