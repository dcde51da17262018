SELECT name AS typed, trim(name, ' ') AS cleaned, count(*) AS row_count FROM raw_listings GROUP BY ALL
